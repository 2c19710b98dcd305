"""Stored tables: snapshots, working tables and keyed upserts.

A snapshot is plain Parquet that is written once.  It counts as present only
when its ``_SUCCESS`` marker exists, so a crashed write is rebuilt rather than
read half-written.  Tables that change by upserts are kept in versions, so a
crash leaves the version before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import work_dir
from paddock.sources.versions import append_rows, current_table, replace_rows


def committed(spark: SparkSession, path: str) -> bool:
    """True when a completed write left its ``_SUCCESS`` marker at ``path``."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def working_table(df: DataFrame, what: str) -> DataFrame:
    """``df`` written to a folder of its own and read back.

    Several plans can then read the same rows in the same partitions, and
    results of one call stay readable after the next one.
    """
    path = f"{work_dir(df.sparkSession)}/paddock/work/{what}-{uuid.uuid4().hex}"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def snapshot_table(spark: SparkSession, build: Callable[[], DataFrame], path: str,
                   refresh: bool = False, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``build()`` at ``path`` once; later calls read the stored copy.

    With ``refresh`` the table is rebuilt from its inputs.  The returned
    DataFrame always reads the stored files, which also cuts the lineage
    of whatever produced them.
    """
    if refresh or not committed(spark, path):
        write_table(build(), path, partition_by)
    return spark.read.parquet(path)


def keyed_upsert(spark: SparkSession, incoming: DataFrame, path: str, key: list[str],
                 skip: bool = True, partition_by: list[str] | None = None,
                 keys: DataFrame | None = None) -> DataFrame:
    """Merge ``incoming`` rows into the versioned table at ``path`` by ``key``.

    With ``skip`` keys already stored keep their rows and only new keys
    are appended (``left_anti`` then append, no rewrite).  Without it,
    every stored row of an incoming key is replaced by that key's
    incoming rows; only the partitions holding incoming keys are
    rewritten.  ``keys`` names the replaced keys when some of them have
    no incoming rows (their stored rows are then only removed); it must
    carry the ``partition_by`` columns too.  Running the same upsert twice
    leaves the table as after the first run, and one that is broken off
    leaves it as it was.
    """
    incoming = incoming.persist()
    try:
        stored = current_table(spark, path, incoming.schema)
        if stored is None:
            return append_rows(incoming, path, partition_by)
        part_cols = list(partition_by or [])
        if keys is None:
            keys = incoming.select(*key, *[c for c in part_cols if c not in key]).distinct()
        if skip:
            fresh = incoming.join(stored.select(*key).distinct(), key, "left_anti")
            return append_rows(fresh.select(*stored.columns), path, partition_by)
        touched = keys.select(*part_cols).distinct() if part_cols else None
        scope = in_partitions(stored, touched) if part_cols else stored
        merged = scope.join(keys.select(*key).distinct(), key, "left_anti").unionByName(incoming.select(*stored.columns))
        return replace_rows(merged, path, partition_by, touched)
    finally:
        incoming.unpersist()


def in_partitions(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """Rows of ``stored`` in the partitions whose values ``touched`` lists; null is a value too."""
    return stored.alias("s").join(touched.alias("t"), reduce(
        and_, (F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in touched.columns)), "left_semi")


def with_year_from_race_id(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.substring("race_id", 1, 4).try_cast("int"))

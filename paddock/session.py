"""Session construction and the shared working folder.

Jobs that materialise tables (snapshots, staged upserts, models, stream
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage; only a local session without the setting gets a private
temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def make_session(master: str = "local[*]", shuffle_partitions: int = 8,
                 app: str = "paddock", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, Arrow transfer and a fixed time zone.

    Race times are naive local clock times; pinning the session time zone
    keeps ``timestamp_ntz`` to ``timestamp`` casts stable across machines.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def full_rounds(tasks: int, cores: int) -> int:
    """``tasks`` rounded up to a multiple of ``cores``.

    One task more than there are cores takes as long as a second round of them, while the
    other cores wait.
    """
    return -(-tasks // cores) * cores


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialised tables, from ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a private
    temporary folder is created and registered; on a cluster the setting
    is required, since executors cannot share a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder on this cluster")
    path = tempfile.mkdtemp(prefix="paddock-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def dataset_dir(spark: SparkSession, base: str, *parts: str) -> str:
    """A folder for tables derived from the source tables under ``base``.

    The folder name carries a digest of ``base`` so that two datasets never
    share a stored table.
    """
    digest = hashlib.sha1(os.path.abspath(base).encode() if "://" not in base
                          else base.encode()).hexdigest()[:12]
    return "/".join([work_dir(spark), "paddock", digest, *parts])

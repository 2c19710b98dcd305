"""Stored snapshots: written once per prefix, reused until a refresh is asked."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paddock.plans import cleaning
from paddock.session import dataset_dir
from paddock.sources.store import keyed_upsert
from paddock.sources.tables import read_table


def _copy_inputs(spark, source: str, target: str, odd_races_only: bool = False) -> None:
    for name in ("race_results", "race_info", "horse_history"):
        df = read_table(spark, source, name)
        if odd_races_only and name == "race_results":
            df = df.where(F.substring("race_id", -1, 1).isin("1", "3", "5", "7", "9"))
        df.write.mode("overwrite").parquet(os.path.join(target, f"{name}.parquet"))


def _files(folder: str) -> dict[str, int]:
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(root, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def _counts(df) -> dict[str, int]:
    return {r["name"]: r["rows"] for r in df.collect()}


def test_snapshot_is_reused_until_refreshed(spark, tiny_dir, tmp_path):
    base = str(tmp_path / "tables")
    _copy_inputs(spark, tiny_dir, base)
    expected = {
        "racing_results": cleaning.clean_race_results(spark, base).count(),
        "racing_info": cleaning.cleaned_info(spark, base).count(),
        "racing_history": cleaning.clean_history(spark, base).count(),
    }
    first = cleaning.snapshot_consolidated_tables(spark, base, "racing")
    assert first.schema.simpleString() == "struct<name:string,rows:bigint>"
    assert _counts(first) == expected

    stored = dataset_dir(spark, base, "snapshots")
    before = _files(stored)
    assert before

    # Fewer result rows in the inputs: only a refresh may show them.
    _copy_inputs(spark, tiny_dir, base, odd_races_only=True)
    changed = cleaning.clean_race_results(spark, base).count()
    assert changed < expected["racing_results"]

    again = cleaning.snapshot_consolidated_tables(spark, base, "racing")
    assert _counts(again) == expected
    assert _files(stored) == before

    refreshed = _counts(cleaning.snapshot_consolidated_tables(spark, base, "racing", refresh=True))
    assert refreshed == {**expected, "racing_results": changed}


def test_snapshot_prefixes_are_separate_tables(spark, tiny_dir, tmp_path):
    base = str(tmp_path / "tables")
    _copy_inputs(spark, tiny_dir, base)
    a = _counts(cleaning.snapshot_consolidated_tables(spark, base, "a"))
    b = _counts(cleaning.snapshot_consolidated_tables(spark, base, "b"))
    assert sorted(a) == ["a_history", "a_info", "a_results"]
    assert sorted(b) == ["b_history", "b_info", "b_results"]
    assert sorted(a.values()) == sorted(b.values())


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)

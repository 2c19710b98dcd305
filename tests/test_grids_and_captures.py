"""Table grids, page files, captures to fetch again and pedigree trees, on small inputs made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from paddock.operators import lineage
from paddock.plans import pages as J
from paddock.session import dataset_dir

SCHEMA = "kind string, page_key string, captured_at timestamp_ntz, body binary"
DAYS = [dt.datetime(2025, 4, day) for day in range(1, 8)]


def page(html: str) -> bytes:
    return f'<html><head><meta charset="utf-8"></head><body>{html}</body></html>'.encode()


def captures(spark, tmp_path, main, season):
    base = str(tmp_path / "tables")
    for name, rows in (("race_pages", main), ("season_pages", season)):
        spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_all_rows_of_a_stored_table_are_equally_wide(spark, small_dir):
    grid = J.html_table_grid(spark, small_dir)
    rows = grid.groupBy("kind", "page_key", "captured_at", "table_pos", "row_pos").agg(F.count("*").alias("n"), F.max("col_pos").alias("last"))
    tables = rows.groupBy("kind", "page_key", "captured_at", "table_pos").agg(F.countDistinct("n").alias("widths"), F.max(F.col("last") + 1 - F.col("n")).alias("gaps"))
    assert tables.count() > 0 and tables.where("widths != 1 or gaps != 0").count() == 0


def test_page_files_hold_the_newest_capture(spark, tmp_path):
    main = [("race", "001", DAYS[0], b"old"), ("race", "001", DAYS[2], b"new"), ("horse", "001", DAYS[0], b"\xff\x00"), ("race", "7", DAYS[1], b"")]
    season = [("race", "001", DAYS[2], b"other, longer"), ("race", "7", DAYS[0], b"x"), ("race", "8", DAYS[0], b"y")]
    base = captures(spark, tmp_path, main, season)
    want = [("horse", "001", b"\xff\x00"), ("race", "001", b"new"), ("race", "7", b""), ("race", "8", b"y")]
    for _ in range(2):
        assert sorted((r.kind, r.page_key, bytes(r.body)) for r in J.page_files(spark, base).collect()) == want


def test_pages_to_fetch_again_keep_their_last_good_capture(spark, tmp_path):
    good, bad, cut = page("<table><tr><td>1</table>"), page("<p>error"), b"\xff"
    main = [("race", "1", DAYS[0], good), ("race", "1", DAYS[1], bad), ("race", "1", DAYS[3], cut), ("race", "2", DAYS[0], bad),
            ("race", "2", DAYS[1], good), ("race", "03", DAYS[0], bad), ("day", "4", DAYS[0], cut), ("race", "5", DAYS[1], good)]
    season = [("race", "1", DAYS[2], bad), ("race", "5", DAYS[1], bad)]
    base = captures(spark, tmp_path, main, season)
    found = {r.page_key: tuple(r)[2:] for r in J.pages_to_refetch(spark, base).collect()}
    url = "https://db.example.test/race/{}/"
    assert found == {"1": ("undecodable", DAYS[3], 3, DAYS[0], url.format("1")), "03": ("no_table", DAYS[0], 1, None, url.format("03")),
                     "4": ("undecodable", DAYS[0], 1, None, None)}
    kept = spark.read.parquet(dataset_dir(spark, base, "last_good_pages")).collect()
    assert [(r.page_key, r.captured_at, bytes(r.body)) for r in kept] == [("1", DAYS[0], good)]


def test_paths_and_crosses_equal_a_walk_of_the_tree(spark):
    def walk(generation, path=""):
        for side in "FM":
            yield path + side
            if generation > 1:
                yield from walk(generation - 1, path + side)

    paths = list(walk(5))
    assert lineage.ancestor_paths() == paths and len(paths) == lineage.TREE_SIZE
    draw = random.Random(8)
    trees = {f"h{i}": [draw.choice([None, *"abcdefghijklmnopqrst"[:6 + 2 * i]]) for _ in paths] for i in range(8)}
    rows = [*trees.items(), ("h0", trees["h0"]), ("short", ["a"] * 61), ("none", None)]
    pedigree = spark.createDataFrame(rows, "horse_id string, ancestors array<string>")
    wide = {r.horse_id: r for r in lineage.pedigree_by_path(pedigree).collect()}
    want = {}
    for horse, names in trees.items():
        at = dict(zip(paths, names, strict=True))
        assert {path: wide[horse][path] for path in paths} == at
        for a, b in itertools.product((p for p in paths if p[0] == "F"), (p for p in paths if p[0] == "M")):
            lines = [{at[p[:n]] for n in range(1, len(p))} - {None} for p in (a, b)]
            if at[a] is not None and at[a] == at[b] and not lines[0] & lines[1]:
                want.setdefault((horse, at[a]), []).append((len(a), len(b)))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in lineage.inbreeding(pedigree).collect()}
    assert found.keys() == want.keys() and len(wide) == len(trees)
    for key, crosses in want.items():
        assert found[key] == (len(crosses), min(a for a, _ in crosses), min(b for _, b in crosses),
                              pytest.approx(sum(0.5 ** (a + b - 1) for a, b in crosses)))

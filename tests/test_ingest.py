"""Crawl-batch ingestion: five keyed tables and a quarantine, stable on a repeated batch."""

from __future__ import annotations

import os

from paddock.plans import pages as J
from paddock.sources.tables import read_table


def _summary(df) -> dict[str, tuple[int, int]]:
    return {r["table"]: (r["batch_rows"], r["stored_rows"]) for r in df.collect()}


def test_rows_of_a_batch_are_extracted_once(spark, tiny_dir, tmp_path, monkeypatch):
    """The upsert and the summary read the same stored rows, so pages aren't taken apart again for the count."""
    base = str(tmp_path / "tables")
    read_table(spark, tiny_dir, "race_pages").write.parquet(os.path.join(base, "race_pages.parquet"))
    merged = {}
    upsert = J.keyed_upsert
    monkeypatch.setattr(J, "keyed_upsert", lambda spark, incoming, path, *a, **k: merged.update(
        {os.path.basename(path): incoming}) or upsert(spark, incoming, path, *a, **k))
    found = _summary(J.ingest_crawl_batch(spark, base))
    assert {t: rows.count() for t, rows in merged.items()} == {t: batch for t, (batch, _) in found.items()}
    assert all("/batch-" in file for rows in merged.values() for file in rows.inputFiles())

"""Jobs over stored pages: decoding, extraction, auditing and upserts.

Every job filters pages by kind before the Python decode and walk (the
filter reaches the Parquet scan; it cannot pass through the Python
stages), and walks only the element tags its rules need.

The extraction rules join several subsets of a page's elements (rows,
cells, links, table summaries).  To run the Python walk once per job
rather than once per subset, a job writes its element rows to a table of
its own and every rule reads that table.  The written table also cuts the
lineage: a lost executor re-reads element rows instead of walking pages again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import extract as X
from paddock.operators.schedule import broken_pages
from paddock.session import dataset_dir
from paddock.sources import pages as P
from paddock.sources.grids import table_grids
from paddock.sources.page_files import read_page_files, write_page_files
from paddock.sources.store import keyed_upsert, working_table, write_table
from paddock.sources.tables import HISTORY_COLUMNS, RESULT_COLUMNS, read_table
from paddock.sources.versions import append_rows, current_table


# Session setting for the number of tasks that stored pages are dealt out to.
# Unset, pages are read as the files are split; a few large files of small
# pages are worth dealing out before the walk.
PAGE_TASKS = "spark.paddock.pageTasks"


def stored_pages(spark: SparkSession, base: str, kinds: list[str] | None = None) -> DataFrame:
    """Stored pages of the given kinds, dealt out to PAGE_TASKS tasks if that is set."""
    pages = read_table(spark, base, "race_pages")
    if kinds:
        pages = pages.where(F.col("kind").isin(*kinds))
    tasks = spark.conf.get(PAGE_TASKS, None)
    return pages.repartition(int(tasks), "kind", "page_key", "captured_at") if tasks else pages


def newest_pages(pages: DataFrame) -> DataFrame:
    """The latest capture of every page; of two at one instant, the larger body.

    Each task keeps one body per page before the shuffle, however often a
    page was captured.
    """
    newest = F.max(F.struct("captured_at", F.octet_length("body").alias("bytes"), "body")).alias("newest")
    return pages.groupBy("kind", "page_key").agg(newest).select(
        "kind", "page_key", "newest.captured_at", "newest.body")


def walked(pages: DataFrame, tags, name: str) -> DataFrame:
    """Element rows of ``pages``, decoded and walked once and stored for this call."""
    return working_table(P.page_elements(pages, tags), f"elements-{name}")


def elements_of(spark: SparkSession, base: str, kinds: list[str]) -> DataFrame:
    tags = set().union(*[X.TAGS_FOR[k] for k in kinds])
    return walked(stored_pages(spark, base, kinds), tags, "-".join(sorted(kinds)))


def page_transcode(spark: SparkSession, base: str) -> DataFrame:
    """Every stored page as Unicode text from its declared charset, or flagged."""
    return P.decode_pages(stored_pages(spark, base))


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per kind and key, the most recent capture, with its size and capture count.

    One aggregation with partial (map-side) combining: each task keeps
    only the newest capture it has seen per key before the shuffle.  The
    maximum is taken over (capture time, size), so two captures at the
    same instant resolve to the larger page on every run.
    """
    sized = pages.select("kind", "page_key", "captured_at", F.octet_length("body").cast("long").alias("bytes"))
    newest = sized.groupBy("kind", "page_key").agg(
        F.max(F.struct("captured_at", "bytes")).alias("_n"),
        F.count(F.lit(1)).cast("long").alias("captures"))
    return newest.select("kind", "page_key", F.regexp_replace("page_key", r"[^0-9]", "").alias("key_digits"),
                         F.col("_n.captured_at").alias("captured_at"), F.col("_n.bytes").alias("bytes"),
                         "captures")


def latest_page_per_key(spark: SparkSession, base: str) -> DataFrame:
    return latest_pages(stored_pages(spark, base))


# Reference SQL (DuckDB): the newest capture of each page by a ranking window.
LATEST_PAGE_PER_KEY_SQL = """
WITH sized AS (
  SELECT kind, page_key, captured_at, CAST(octet_length(body) AS BIGINT) AS bytes FROM race_pages
),
ranked AS (
  SELECT *,
    count(*) OVER (PARTITION BY kind, page_key) AS captures,
    row_number() OVER (PARTITION BY kind, page_key
                       ORDER BY captured_at DESC NULLS LAST, bytes DESC NULLS LAST) AS rn
  FROM sized
)
SELECT kind, page_key, regexp_replace(page_key, '[^0-9]', '', 'g') AS key_digits,
       captured_at, bytes, CAST(captures AS BIGINT) AS captures
FROM ranked WHERE rn = 1
"""


def html_tables(spark: SparkSession, base: str) -> DataFrame:
    """Every table of every decodable page, row by row."""
    elements = walked(stored_pages(spark, base), {"table", "tr", "td", "th"}, "all-tables")
    return X.html_tables(elements)


def page_cells_by_header(spark: SparkSession, base: str) -> DataFrame:
    """Every cell of the pages' main tables, named by its column's header text."""
    pages = stored_pages(spark, base, ["race", "horse", "card"])
    return X.page_cells(walked(pages, {"table", "tr", "td", "th"}, "cells"))


def page_horse_links(spark: SparkSession, base: str) -> DataFrame:
    """Text and target of every link to a horse page, in document order."""
    elements = P.page_elements(stored_pages(spark, base), {"a"})
    return X.page_horse_links(elements)


def calendar_days(spark: SparkSession, base: str) -> DataFrame:
    return X.calendar_days(elements_of(spark, base, ["calendar"]))


# Race-day pages often declare another charset than the one they are written in.
DAY_CHARSETS = ("EUC-JP", "SHIFT_JIS")


def day_races(spark: SparkSession, base: str) -> DataFrame:
    """Races listed on race-day pages, with link and start-time text."""
    elements = P.page_elements(stored_pages(spark, base, ["day"]), X.TAGS_FOR["day"], DAY_CHARSETS)
    return X.day_races(working_table(elements, "elements-day"))


def race_day_programme(spark: SparkSession, base: str, date: str | None = None) -> DataFrame:
    """One day's races in starting order, by default those of the latest day on the calendar."""
    return X.race_day_programme(calendar_days(spark, base), day_races(spark, base), date)


def extract_results(spark: SparkSession, base: str) -> DataFrame:
    return X.extract_results(elements_of(spark, base, ["race"]))


def extract_race_info(spark: SparkSession, base: str) -> DataFrame:
    return X.extract_race_info(elements_of(spark, base, ["race"]))


def extract_payouts(spark: SparkSession, base: str) -> DataFrame:
    """Payout rows of race pages in the stored form: one row per bet type, items one per line."""
    return X.extract_payout_rows(elements_of(spark, base, ["race"]))


def extract_history(spark: SparkSession, base: str) -> DataFrame:
    return X.extract_history(elements_of(spark, base, ["horse"]))


def extract_card(spark: SparkSession, base: str) -> DataFrame:
    return X.extract_card(elements_of(spark, base, ["card"])).drop("captured_at")


def extract_pedigree(spark: SparkSession, base: str) -> DataFrame:
    """Complete pedigrees; pages with any other link count go to a quarantine table."""
    elements = elements_of(spark, base, ["ped"])
    write_table(X.pedigree_quarantine(elements), dataset_dir(spark, base, "quarantine", "pedigree"))
    return working_table(X.extract_pedigree(elements), "pedigree")


# Element tags the audit rules read: tables, their rows and cells, and links.
AUDIT_TAGS = {"table", "tr", "td", "th", "a"}


def extraction_audit(spark: SparkSession, base: str) -> DataFrame:
    """Status of every stored page; pages that are not usable are written to quarantine."""
    elements = walked(stored_pages(spark, base), AUDIT_TAGS, "audit")
    audit = working_table(X.extraction_audit(P.decode_status(elements), elements), "audit")
    write_table(audit.where(F.col("status") != "ok"), dataset_dir(spark, base, "quarantine", "pages"))
    return audit


def html_table_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every place in the grid of every table of the stored pages, spanning cells repeated."""
    return table_grids(stored_pages(spark, base))


# ---------------------------------------------------------------------------
# All captures, those of the season crawl included.

def all_captures(spark: SparkSession, base: str) -> DataFrame:
    """Stored pages of both crawls; ``main`` tells those of the main crawl, which count first at one instant."""
    season = read_table(spark, base, "season_pages")
    return stored_pages(spark, base).withColumn("main", F.lit(1)).unionByName(season.withColumn("main", F.lit(0)))


def stored_race_corrections(spark: SparkSession, base: str) -> DataFrame:
    """What the newest whole page of each race of the season says otherwise than its stored results.

    A page that was cut off lacks its last tag, which reads the same in all charsets of these pages.
    """
    ended = F.decode("body", "ISO-8859-1").rlike(r"(?i)</html\s*>")
    pages = read_table(spark, base, "season_pages").where((F.col("kind") == "race") & ended)
    elements = walked(pages, X.TAGS_FOR["race"], "season")
    return X.corrections(read_table(spark, base, "season_results"), elements)


def page_files(spark: SparkSession, base: str) -> DataFrame:
    """Store the newest capture of every page as a file of its own, and read the pages back from the files."""
    newest = F.max_by("body", F.struct("captured_at", "main", F.octet_length("body"), "body")).alias("body")
    folder = dataset_dir(spark, base, "page_files")
    write_page_files(all_captures(spark, base).groupBy("kind", "page_key").agg(newest), folder)
    return read_page_files(spark, folder)


def pages_to_refetch(spark: SparkSession, base: str) -> DataFrame:
    """Pages whose newest capture is broken, with the last good one, which is stored for extraction until then."""
    captures = all_captures(spark, base)
    newest_copy = F.max_by("body", F.struct("main", F.octet_length("body"), "body")).alias("body")
    captures = working_table(captures.groupBy("kind", "page_key", "captured_at").agg(newest_copy), "captures")
    elements = walked(captures, AUDIT_TAGS, "captures")
    audit = working_table(X.extraction_audit(P.decode_status(elements), elements), "captures-audit")
    listed = broken_pages(audit)
    good = listed.select("kind", "page_key", F.col("last_good_at").alias("captured_at"))
    write_table(captures.join(good, ["kind", "page_key", "captured_at"], "left_semi"), dataset_dir(spark, base, "last_good_pages"))
    return listed


# ---------------------------------------------------------------------------
# Upserts into stored tables.

def keyed_upsert_results(spark: SparkSession, base: str, skip: bool = True) -> DataFrame:
    """Merge freshly extracted result rows into the stored result table.

    The store starts as a copy of ``race_results`` partitioned by race
    year.  With ``skip`` races already stored keep their rows; without
    it every row of an incoming race is replaced.
    """
    path = dataset_dir(spark, base, "store", "race_results_skip" if skip else "race_results_replace")
    columns = ["race_id", "horse_id", "jockey_id"] + RESULT_COLUMNS
    year = F.substring("race_id", 1, 4).try_cast("int").alias("year")
    start = read_table(spark, base, "race_results").select(*columns, year)
    if current_table(spark, path, start.schema) is None:
        append_rows(start, path, ["year"])
    incoming = extract_results(spark, base).select(*columns, year)
    stored = keyed_upsert(spark, incoming, path, ["race_id"], skip=skip, partition_by=["year"])
    return stored.select(*columns)


def keyed_upsert_history(spark: SparkSession, base: str) -> DataFrame:
    """Replace the stored history of every horse whose page was fetched again.

    Only each horse's latest capture counts.  A page with a history table
    replaces all of that horse's stored rows, even with none (a header-only
    table); a page without one changes nothing.  The store is partitioned
    by the birth year in the horse ID, so a batch rewrites only the
    birth years it touches.
    """
    path = dataset_dir(spark, base, "store", "horse_history")
    columns = ["horse_id", "source_pos"] + HISTORY_COLUMNS
    born = F.substring("horse_id", 1, 4).alias("born")
    start = read_table(spark, base, "horse_history").select(*columns, born)
    if current_table(spark, path, start.schema) is None:
        append_rows(start, path, ["born"])
    elements = walked(newest_pages(stored_pages(spark, base, ["horse"])), X.TAGS_FOR["horse"], "horse-latest")
    keys = X.history_tables(elements).select(F.col("page_key").alias("horse_id")).distinct().select(
        "horse_id", born)
    incoming = X.extract_history(elements).select(*columns, born)
    stored = keyed_upsert(spark, incoming, path, ["horse_id"], skip=False,
                          partition_by=["born"], keys=keys)
    return stored.select(*columns)


def ingest_crawl_batch(spark: SparkSession, base: str) -> DataFrame:
    """Turn a batch of stored pages into the five extracted tables, upserted by key.

    Only the latest capture of a page counts.  Pages are decoded and walked
    once; the element rows are stored and every extractor reads them.  Unusable pages go to a quarantine table.
    Results, race info and payouts keep races already stored; histories
    and pedigrees replace the horse's stored rows.  Returns, per table,
    the rows this batch brought and the rows now stored.
    """
    pages = newest_pages(stored_pages(spark, base, ["race", "horse", "ped"]))
    elements = walked(pages, X.ALL_TAGS, "ingest")
    write_table(X.extraction_audit(P.decode_status(elements), elements).where(F.col("status") != "ok"),
                dataset_dir(spark, base, "ingest", "quarantine"))
    race_year = F.substring("race_id", 1, 4).try_cast("int").alias("year")
    born = F.substring("horse_id", 1, 4).alias("born")
    history_keys = X.history_tables(elements).select(
        F.col("page_key").alias("horse_id")).distinct().select("horse_id", born)
    batches = {
        "race_results": (X.extract_results(elements).drop("captured_at").select("*", race_year),
                         ["race_id"], True, ["year"], None),
        "race_info": (X.extract_race_info(elements).drop("captured_at").select("*", race_year),
                      ["race_id"], True, ["year"], None),
        "payouts": (X.extract_payout_rows(elements).drop("captured_at").select("*", race_year),
                    ["race_id"], True, ["year"], None),
        "horse_history": (X.extract_history(elements).drop("captured_at").select("*", born),
                          ["horse_id"], False, ["born"], history_keys),
        "pedigree": (X.extract_pedigree(elements).drop("captured_at").select("*", born), ["horse_id"], False, ["born"], None),
    }
    summary = None
    for name, (extracted, key, skip, parts, keys) in batches.items():
        path = dataset_dir(spark, base, "ingest", name)
        # The upsert and the summary both read these rows.
        incoming = working_table(extracted, f"batch-{name}")
        stored = keyed_upsert(spark, incoming, path, key, skip=skip, partition_by=parts, keys=keys)
        batch_rows = incoming.agg(F.count(F.lit(1)).cast("long").alias("batch_rows")).withColumn(
            "table", F.lit(name))
        stored_rows = stored.agg(F.count(F.lit(1)).cast("long").alias("stored_rows")).withColumn(
            "table", F.lit(name))
        row = batch_rows.join(stored_rows, "table").select("table", "batch_rows", "stored_rows")
        summary = row if summary is None else summary.unionByName(row)
    return summary

"""Jobs over the stored source tables: cleaning, scans and small lookups.

Each job takes a session and the folder holding the source tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import racing as R
from paddock.operators import clean
from paddock.operators.clean import CLEAN_INFO_CTE
from paddock.session import dataset_dir
from paddock.sources.store import snapshot_table, working_table
from paddock.sources.tables import read_table, year_range_scan

# The modelling window the breeding statistics look back from.
WINDOW_START, WINDOW_END = 2018, 2024


def cleaned_results(spark: SparkSession, base: str) -> DataFrame:
    return clean.clean_race_results(read_table(spark, base, "race_results"))


def cleaned_info(spark: SparkSession, base: str) -> DataFrame:
    return clean.clean_race_info(read_table(spark, base, "race_info"))


def cleaned_history(spark: SparkSession, base: str) -> DataFrame:
    return clean.clean_history(read_table(spark, base, "horse_history"))


def cleaned_runners(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned results joined to their race's conditions and date."""
    return clean.runners(cleaned_results(spark, base), cleaned_info(spark, base))


def clean_race_results(spark: SparkSession, base: str) -> DataFrame:
    """Typed training rows from raw result rows."""
    return cleaned_results(spark, base)


def clean_history(spark: SparkSession, base: str) -> DataFrame:
    """Finished past starts with numeric rank, date, central flag and prize."""
    return cleaned_history(spark, base)


def clean_card(spark: SparkSession, base: str) -> DataFrame:
    """Typed serving rows from card snapshots."""
    return clean.clean_card(read_table(spark, base, "race_cards"))


def card_conditions(spark: SparkSession, base: str) -> DataFrame:
    """Race conditions of each card snapshot."""
    return clean.card_conditions(read_table(spark, base, "race_cards"))


def central_starts(spark: SparkSession, base: str) -> DataFrame:
    """Past starts at the ten central venues."""
    return clean.central_starts(cleaned_history(spark, base))


def prior_year_window(spark: SparkSession, base: str, start: int = WINDOW_START,
                      end: int = WINDOW_END) -> DataFrame:
    """Central finished starts in the years before the modelling window."""
    return clean.prior_year_window(cleaned_history(spark, base), start, end)


def results_with_info(spark: SparkSession, base: str) -> DataFrame:
    """Each cleaned result row with its race's conditions and date."""
    return clean.results_with_info(cleaned_results(spark, base), cleaned_info(spark, base))


def incomplete_histories(spark: SparkSession, base: str) -> DataFrame:
    """Horses whose stored history lacks days on which they are known to have started.

    Rows move as (horse, day) pairs without repeats.  The joins are merge joins, since
    Spark takes a few columns of the compressed history for small enough to broadcast.
    """
    known = read_table(spark, base, "race_results").select("race_id", "horse_id").where(
        F.col("horse_id").isNotNull()).distinct()
    known = known.join(cleaned_info(spark, base).select("race_id", "race_date"), "race_id")
    history = read_table(spark, base, "horse_history")
    days = history.select("horse_id", R.slash_date("race_date").alias("race_date")).distinct()
    found = known.join(days.withColumn("_stored", F.lit(True)).hint("merge"), ["horse_id", "race_date"], "left")
    missing = F.when(F.col("_stored").isNull(), F.col("race_date"))
    horses = found.groupBy("horse_id").agg(
        F.count(F.lit(1)).alias("starts"), F.count(missing).alias("missing_starts"),
        F.min(missing).alias("first_missing"), F.max(missing).alias("last_missing")).where("missing_starts > 0")
    any_row = history.select("horse_id").distinct().withColumn("_any", F.lit(True)).hint("merge")
    return horses.join(any_row, "horse_id", "left").select(
        *horses.columns, F.coalesce("_any", F.lit(False)).alias("has_history"))


INCOMPLETE_HISTORIES_SQL = f"""WITH {CLEAN_INFO_CTE},
known AS (SELECT DISTINCT r.race_id, r.horse_id, i.race_date FROM race_results r JOIN clean_info i USING (race_id)),
missed AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM horse_history h WHERE h.horse_id = known.horse_id
                        AND CAST(try_strptime(h.race_date, '%Y/%m/%d') AS DATE) = known.race_date) AS missing
  FROM known WHERE horse_id IS NOT NULL
)
SELECT horse_id, count(*) AS starts, count(*) FILTER (missing) AS missing_starts,
  min(race_date) FILTER (missing) AS first_missing, max(race_date) FILTER (missing) AS last_missing,
  EXISTS (SELECT 1 FROM horse_history h WHERE h.horse_id = missed.horse_id) AS has_history
FROM missed GROUP BY horse_id HAVING count(*) FILTER (missing) > 0"""


def year_range(spark: SparkSession, base: str, start: int = WINDOW_START,
               end: int = WINDOW_END) -> DataFrame:
    """All result rows of races in an inclusive range of years."""
    return year_range_scan(read_table(spark, base, "race_results"), start, end)


def exclude_maiden_races(spark: SparkSession, base: str,
                         words: tuple[str, ...] = ("新馬", "未勝利")) -> DataFrame:
    """Races whose name marks neither a debut nor a maiden race."""
    info = read_table(spark, base, "race_info").dropDuplicates(["race_id"])
    keep = F.lit(True)
    for w in words:
        keep = keep & ~F.coalesce(F.col("race_name").contains(w), F.lit(False))
    return info.where(keep).select("race_id", "race_name")


def distinct_horse_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct horses of the stored races, numbered in ascending ID order.

    ``distinct`` shuffles by horse; the numbering is a global rank, which
    Spark computes as a range-partitioned sort followed by one pass of
    running counts, not by collecting keys on the driver.
    """
    ids = read_table(spark, base, "race_results").select("horse_id").where(
        F.col("horse_id").isNotNull()).distinct()
    return _global_row_number(ids, "horse_id", "seq")


def _global_row_number(df: DataFrame, order_col: str, name: str) -> DataFrame:
    """Position from 0 in ascending order of ``order_col``, without a one-task window.

    Rows are range-partitioned and sorted, each partition is counted,
    and a small running sum over the per-partition counts (one row per
    partition) gives every partition's offset.
    """
    ranged = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    tagged = working_table(ranged.withColumn("_part", F.spark_partition_id()), "ranged")
    local = tagged.withColumn(
        "_local", F.row_number().over(
            Window.partitionBy("_part").orderBy(order_col)) - 1)
    counts = tagged.groupBy("_part").count()
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("count").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return local.join(F.broadcast(offsets.select("_part", "_offset")), "_part").select(
        *[c for c in df.columns], (F.col("_local") + F.col("_offset")).cast("long").alias(name))


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every raw result column.

    One aggregation pass computes every column's null count; distinct
    counts are exact, computed by unpivoting to (column, value) pairs and
    counting distinct pairs, which spreads the work over all columns'
    values instead of building one huge set per column in one task.
    """
    results = read_table(spark, base, "race_results")
    cols = results.columns
    totals = results.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    nulls = totals.unpivot(["rows"], cols, "column_name", "nulls")
    pairs = results.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return nulls.join(distinct, "column_name", "left").select(
        "column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))


def month_spine(spark: SparkSession, base: str) -> DataFrame:
    """Every month between the earliest and latest race dates."""
    dates = read_table(spark, base, "race_info").select(R.kanji_date("date_text").alias("d"))
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
    months = bounds.select(F.explode(F.sequence(
        F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return months.select(
        F.date_format("m", "yyyy").alias("year"),
        F.date_format("m", "MM").alias("month"),
        F.date_format("m", "yyyyMM").alias("ym"),
    )


def history_for_card_horses(spark: SparkSession, base: str) -> DataFrame:
    """Past starts of exactly the horses declared on race cards.

    A left semi-join on the exact horse ID string; the card side is
    reduced to distinct IDs first, and Spark broadcasts it when its
    measured size allows.
    """
    history = read_table(spark, base, "horse_history").dropDuplicates(["horse_id", "source_pos"])
    declared = read_table(spark, base, "race_cards").select("horse_id").distinct()
    return history.join(declared, "horse_id", "left_semi").select(
        "horse_id", "source_pos", "race_date", "meeting", "finish_rank")


def snapshot_consolidated_tables(spark: SparkSession, base: str, prefix: str = "racing",
                                 refresh: bool = False) -> DataFrame:
    """Store the cleaned result, race-info and history tables under a prefix.

    Each table is written once per prefix and read back afterwards; a
    second call without ``refresh`` writes nothing and returns the stored
    counts even if the inputs changed.  Returns each stored table's name
    and row count.
    """
    builds = {
        f"{prefix}_results": lambda: cleaned_results(spark, base),
        f"{prefix}_info": lambda: cleaned_info(spark, base),
        f"{prefix}_history": lambda: cleaned_history(spark, base),
    }
    out = None
    for name, build in builds.items():
        stored = snapshot_table(spark, build, dataset_dir(spark, base, "snapshots", name), refresh=refresh)
        counted = stored.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("name"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

MONTH_SPINE_SQL = """
WITH d AS (SELECT try_strptime(date_text, '%Y年%m月%d日') AS d FROM race_info),
b AS (SELECT date_trunc('month', min(d)) AS lo, date_trunc('month', max(d)) AS hi FROM d)
SELECT strftime(m, '%Y') AS year, strftime(m, '%m') AS month, strftime(m, '%Y%m') AS ym
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) g(m) WHERE b.lo IS NOT NULL"""

DISTINCT_HORSE_IDS_SQL = """
SELECT horse_id, CAST(row_number() OVER (ORDER BY horse_id) - 1 AS BIGINT) AS seq
FROM (SELECT DISTINCT horse_id FROM race_results WHERE horse_id IS NOT NULL)"""

YEAR_RANGE_SCAN_SQL = """
SELECT *, CAST(substr(race_id, 1, 4) AS INTEGER) AS year FROM race_results
WHERE TRY_CAST(substr(race_id, 1, 4) AS INTEGER) BETWEEN 2018 AND 2024"""

EXCLUDE_MAIDEN_RACES_SQL = """
SELECT race_id, race_name FROM (SELECT DISTINCT * FROM race_info)
WHERE race_name IS NULL OR (NOT contains(race_name, '新馬') AND NOT contains(race_name, '未勝利'))"""

TABLE_PROFILE_SQL = """
WITH cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'race_results'),
t AS (SELECT count(*) AS n FROM race_results),
u AS (UNPIVOT race_results ON COLUMNS(*) INTO NAME column_name VALUE value),
k AS (SELECT column_name, count(*) AS nonnull, count(DISTINCT value) AS distinct_values
      FROM u GROUP BY column_name)
SELECT c.column_name, CAST(t.n AS BIGINT) AS rows, CAST(t.n - coalesce(k.nonnull, 0) AS BIGINT) AS nulls,
  CAST(coalesce(k.distinct_values, 0) AS BIGINT) AS distinct_values
FROM cols c CROSS JOIN t LEFT JOIN k USING (column_name)"""

HISTORY_FOR_CARD_HORSES_SQL = """
SELECT horse_id, source_pos, race_date, meeting, finish_rank
FROM (SELECT DISTINCT * FROM horse_history)
WHERE horse_id IN (SELECT horse_id FROM race_cards WHERE horse_id IS NOT NULL)"""

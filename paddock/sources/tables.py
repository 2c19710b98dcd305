"""Reading the racing source tables.

The crawler and extractors leave eight Parquet tables; every cell cut
from a page is still text.  ``read_table`` returns a lazy scan, so
Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_TABLES = (
    "race_results", "race_info", "payouts", "horse_history",
    "pedigree", "race_cards", "race_schedule", "race_pages",
)

# The 13 page columns of a result table, in page order.
RESULT_COLUMNS = [
    "finish_rank", "bracket_no", "horse_no", "horse_name", "sex_age",
    "carried_weight", "jockey", "finish_time", "margin", "win_odds",
    "popularity", "body_weight", "trainer",
]

# The 28 columns of a horse page's history table, in page order.
HISTORY_COLUMNS = [
    "race_date", "meeting", "weather", "race_no", "race_name", "video",
    "field_size", "bracket_no", "horse_no", "odds", "popularity",
    "finish_rank", "jockey", "carried_weight", "distance", "going",
    "track_index", "finish_time", "margin", "time_index", "passing", "pace",
    "last_3f", "body_weight", "stable_comment", "remarks", "winner", "prize",
]

# The cells of a race-card row, in page order.
CARD_COLUMNS = [
    "bracket_no", "horse_no", "horse_name", "sex_age", "carried_weight",
    "jockey", "body_weight", "odds", "popularity",
]


# The 24 model inputs, in the order the models expect them.
FEATURES = [
    "bracket_no", "horse_no", "carried_weight", "win_odds", "popularity",
    "distance", "weather", "surface", "going", "sex", "age", "weight",
    "weight_change", "prev_rank_1", "prev_rank_2", "prev_rank_3",
    "prev_rank_4", "prev_rank_5", "career_mean_rank", "prev_gap_1",
    "prev_gap_2", "prev_gap_3", "prev_gap_4", "prev_gap_5",
]
CATEGORIES = ["weather", "surface", "going", "sex"]
HISTORY_FEATURES = [f"prev_rank_{i}" for i in range(1, 6)] + ["career_mean_rank"] + [
    f"prev_gap_{i}" for i in range(1, 6)]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A lazy scan of one source table under ``base``."""
    return spark.read.parquet(table_path(base, name))


def year_range_scan(results: DataFrame, start: int, end: int) -> DataFrame:
    """All rows whose race ID year lies in ``start..end``, plus ``year``.

    The year is the first four characters of ``race_id``.  Written as a
    prefix comparison so the Parquet reader can skip row groups by their
    ``race_id`` statistics; on a table partitioned by ``year`` the same
    predicate prunes whole folders.
    """
    year = F.substring("race_id", 1, 4).try_cast("int")
    return results.where(
        (F.col("race_id") >= F.lit(f"{start:04d}"))
        & (F.col("race_id") < F.lit(f"{end + 1:04d}"))
        & year.between(start, end)
    ).withColumn("year", year)

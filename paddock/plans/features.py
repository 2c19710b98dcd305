"""Feature jobs: point-in-time form, prior-start pairs and the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import racing as R
from paddock.operators import clean, form
from paddock.plans.cleaning import cleaned_history, cleaned_info, cleaned_runners
from paddock.session import dataset_dir, full_rounds
from paddock.sources.store import snapshot_table, working_table
from paddock.sources.tables import CATEGORIES, FEATURES, HISTORY_FEATURES, read_table

# Year splits by race-ID year.
SPLITS = {"train": (2019, 2022), "valid": (2023, 2023), "test": (2024, 2024)}


def _tasks(spark: SparkSession, base: str) -> int | None:
    """Tasks for the form of all runners, from the row numbers that the files' footers hold."""
    tasks = form.form_tasks(spark, max(read_table(spark, base, name).count() for name in ("race_results", "horse_history")))
    return tasks and full_rounds(tasks, spark.sparkContext.defaultParallelism)


def _runners_and_history(spark: SparkSession, base: str, tasks: int | None) -> tuple[DataFrame, DataFrame]:
    """Cleaned runners and starts, which copies are dropped from in ``tasks`` tasks."""
    history = clean.clean_history(form.spread(read_table(spark, base, "horse_history"), tasks, "horse_id", "source_pos"))
    results = clean.clean_race_results(form.spread(read_table(spark, base, "race_results"), tasks, "race_id"))
    return clean.runners(results, cleaned_info(spark, base)), history


def _form(spark: SparkSession, base: str, n: int = form.N_LAST) -> DataFrame:
    tasks = _tasks(spark, base)
    return form.form_features(*_runners_and_history(spark, base, tasks), n, tasks=tasks)


def form_features(spark: SparkSession, base: str) -> DataFrame:
    """Last five central ranks, career mean rank and last five rest gaps per runner."""
    return _form(spark, base).drop("central_starts")


def last_central_ranks(spark: SparkSession, base: str) -> DataFrame:
    return _form(spark, base).select("race_id", "horse_id", *[f"prev_rank_{i}" for i in range(1, 6)])


def last_start_gaps(spark: SparkSession, base: str) -> DataFrame:
    return _form(spark, base).select("race_id", "horse_id", *[f"prev_gap_{i}" for i in range(1, 6)])


def career_mean_rank(spark: SparkSession, base: str) -> DataFrame:
    return _form(spark, base, 0).select(
        "race_id", "horse_id", F.col("central_starts").cast("long"), "career_mean_rank")


def prior_starts(spark: SparkSession, base: str) -> DataFrame:
    """Every earlier finished start of each runner's horse, as pairs."""
    return form.prior_starts(cleaned_runners(spark, base), cleaned_history(spark, base))


def start_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Each runner's earlier finished starts numbered from the newest."""
    return form.start_sequence(cleaned_runners(spark, base), cleaned_history(spark, base))


def jockey_form(spark: SparkSession, base: str) -> DataFrame:
    """Each runner's jockey's record before race day."""
    return form.jockey_form(cleaned_runners(spark, base))


def split_of(race_id) -> "F.Column":
    year = R.race_year(race_id)
    out = F.lit(None).cast("string")
    for name, (lo, hi) in reversed(SPLITS.items()):
        out = F.when(year.between(lo, hi), F.lit(name)).otherwise(out)
    return out


def training_rows(runner_rows: DataFrame, clean_hist: DataFrame, tasks: int | None = None) -> DataFrame:
    """Labelled feature rows: the 24 inputs, ``y`` and the year split.

    Null history features become -1, the sentinel the models were fitted
    with; category columns stay text until they are encoded.
    """
    carry = [c for c in FEATURES if c not in HISTORY_FEATURES] + ["finish_rank"]
    feats = form.form_features(runner_rows, clean_hist, carry=carry, tasks=tasks)
    return feats.na.fill(-1, HISTORY_FEATURES).select(
        "race_id", "horse_id",
        *[F.col(c) for c in FEATURES],
        (F.col("finish_rank") < 4).cast("int").alias("y"),
        split_of("race_id").alias("split"),
    )


def build_training_set(spark: SparkSession, base: str, refresh: bool = False) -> DataFrame:
    """The stored, labelled training table, partitioned by race year.

    Built once per dataset and reused by the model jobs; ``refresh``
    rebuilds it from the source tables.
    """
    path = dataset_dir(spark, base, "training_set")

    def build() -> DataFrame:
        tasks = _tasks(spark, base)
        runner_rows, history = _runners_and_history(spark, base, tasks)
        # Both are read more than once, and cleaning them takes longer than storing them.
        rows = training_rows(working_table(runner_rows, "runners"), working_table(history, "starts"), tasks)
        return rows.withColumn("year", R.race_year("race_id"))

    stored = snapshot_table(spark, build, path, refresh=refresh, partition_by=["year"])
    return stored.drop("year")


def labelled_rows(spark: SparkSession, base: str) -> DataFrame:
    """Training-set rows that belong to a split."""
    return build_training_set(spark, base).where(F.col("split").isNotNull())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the training set.

TRAINING_SET_SQL = f"""WITH {form.FORM_CTES}
SELECT r.race_id, r.horse_id, r.bracket_no, r.horse_no, r.carried_weight, r.win_odds, r.popularity,
  r.distance, r.weather, r.surface, r.going, r.sex, r.age, r.weight, r.weight_change,
  coalesce(f.prev_rank_1, -1) AS prev_rank_1, coalesce(f.prev_rank_2, -1) AS prev_rank_2,
  coalesce(f.prev_rank_3, -1) AS prev_rank_3, coalesce(f.prev_rank_4, -1) AS prev_rank_4,
  coalesce(f.prev_rank_5, -1) AS prev_rank_5, coalesce(f.career_mean_rank, -1) AS career_mean_rank,
  coalesce(f.prev_gap_1, -1) AS prev_gap_1, coalesce(f.prev_gap_2, -1) AS prev_gap_2,
  coalesce(f.prev_gap_3, -1) AS prev_gap_3, coalesce(f.prev_gap_4, -1) AS prev_gap_4,
  coalesce(f.prev_gap_5, -1) AS prev_gap_5,
  CAST(r.finish_rank < 4 AS INTEGER) AS y,
  CASE WHEN CAST(substr(r.race_id, 1, 4) AS INTEGER) BETWEEN 2019 AND 2022 THEN 'train'
       WHEN CAST(substr(r.race_id, 1, 4) AS INTEGER) = 2023 THEN 'valid'
       WHEN CAST(substr(r.race_id, 1, 4) AS INTEGER) = 2024 THEN 'test' END AS split
FROM runners r JOIN form f USING (race_id, horse_id)"""

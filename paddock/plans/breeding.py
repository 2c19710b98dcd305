"""Breeding jobs: pedigree lookups and yearly statistics by horse, sire and dam's sire."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import clean, lineage
from paddock.operators.clean import CLEAN_HISTORY_CTE, CLEAN_INFO_CTE, CLEAN_RESULTS_CTE, RUNNERS_CTE
from paddock.plans.cleaning import WINDOW_END, WINDOW_START, cleaned_history, cleaned_runners
from paddock.sources.tables import read_table


def _window(spark: SparkSession, base: str, start: int, end: int) -> DataFrame:
    return clean.prior_year_window(cleaned_history(spark, base), start, end)


def with_pedigree(spark: SparkSession, base: str) -> DataFrame:
    """Each result row's horse with its sire and dam's sire."""
    return lineage.with_pedigree(read_table(spark, base, "race_results"),
                                 read_table(spark, base, "pedigree"))


def pedigree_by_path(spark: SparkSession, base: str) -> DataFrame:
    """The 62 ancestors of each horse in columns named by their paths."""
    return lineage.pedigree_by_path(read_table(spark, base, "pedigree"))


def inbreeding_by_ancestor(spark: SparkSession, base: str) -> DataFrame:
    """Ancestors that a horse has on both sides, and how much each adds to its inbreeding."""
    return lineage.inbreeding(read_table(spark, base, "pedigree"))


def horse_year_record(spark: SparkSession, base: str, start: int = WINDOW_START,
                      end: int = WINDOW_END) -> DataFrame:
    """Central wins, finished starts and prize per year and horse."""
    return lineage.horse_year_record(_window(spark, base, start, end)).select(
        "year", "horse_id", "wins", "starts", "prize")


def sire_year_statistics(spark: SparkSession, base: str, start: int = WINDOW_START,
                         end: int = WINDOW_END) -> DataFrame:
    """Yearly central wins, starts and prize of each sire's offspring."""
    return lineage.ancestor_year_stats(_window(spark, base, start, end),
                                       read_table(spark, base, "pedigree"), "sire")


def damsire_year_statistics(spark: SparkSession, base: str, start: int = WINDOW_START,
                            end: int = WINDOW_END) -> DataFrame:
    """Yearly central wins, starts and prize of runners grouped by their dam's sire."""
    return lineage.ancestor_year_stats(_window(spark, base, start, end),
                                       read_table(spark, base, "pedigree"), "damsire")


def sire_year_win_rate(spark: SparkSession, base: str, start: int = WINDOW_START,
                       end: int = WINDOW_END) -> DataFrame:
    """Yearly record of sires and dams' sires in one table, with win and top-three rates per start."""
    stats = lineage.ancestor_records(_window(spark, base, start, end), read_table(spark, base, "pedigree"))
    return stats.select("year", "role", "name", "starts", "wins", "top3", "prize",
                        (F.col("wins") / F.col("starts")).alias("win_rate"),
                        (F.col("top3") / F.col("starts")).alias("top3_rate"))


def breeding_features(spark: SparkSession, base: str) -> DataFrame:
    """For every runner, last year's central record of its sire's and its dam's sire's descendants.

    A known name without starts that year gets 0, an unknown one null.
    """
    pedigree = read_table(spark, base, "pedigree")
    starts = cleaned_history(spark, base).where("central").withColumn("year", F.year("race_date"))
    stats = lineage.ancestor_records(starts, pedigree)
    rows = cleaned_runners(spark, base).select("race_id", "horse_id", "race_date")
    rows = rows.join(lineage.valid_pedigree(pedigree), "horse_id", "left").withColumn("_year", F.year("race_date") - 1)
    for role in lineage.ROLE_POSITIONS:
        own = stats.where(F.col("role") == role).select(
            F.col("year").alias("_year"), F.col("name").alias(role),
            *[F.col(c).alias(f"{role}_{c}") for c in ("starts", "wins", "prize")])
        rows = rows.join(own, ["_year", role], "left").withColumns({
            f"{role}_{c}": F.when(F.col(role).isNotNull(), F.coalesce(f"{role}_{c}", F.lit(0)))
            for c in ("starts", "wins", "prize")})
    return rows.select("race_id", "horse_id", "race_date", *[
        c for role in lineage.ROLE_POSITIONS for c in (role, f"{role}_starts", f"{role}_wins", f"{role}_prize")])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PED_CTE = """
ped AS (
  SELECT horse_id, ancestors[1] AS sire, ancestors[33] AS damsire
  FROM (SELECT DISTINCT * FROM pedigree) WHERE len(ancestors) = 62
)"""

_WINDOW_CTE = f"""{CLEAN_HISTORY_CTE},
win AS (SELECT *, CAST(year(race_date) AS INTEGER) AS year FROM clean_history
        WHERE central AND year(race_date) BETWEEN 2017 AND 2023)"""

WITH_PEDIGREE_SQL = f"""WITH {_PED_CTE}
SELECT r.race_id, r.horse_id, p.sire, p.damsire
FROM (SELECT DISTINCT race_id, horse_id FROM race_results) r LEFT JOIN ped p USING (horse_id)"""

HORSE_YEAR_RECORD_SQL = f"""WITH {_WINDOW_CTE}
SELECT year, horse_id, CAST(count(*) FILTER (WHERE rank = 1) AS BIGINT) AS wins,
  CAST(count(*) AS BIGINT) AS starts, CAST(coalesce(sum(prize), 0) AS DOUBLE) AS prize
FROM win GROUP BY year, horse_id"""


def _role_sql(role: str) -> str:
    return f"""WITH {_WINDOW_CTE}, {_PED_CTE}
SELECT w.year, p.{role}, CAST(count(*) FILTER (WHERE w.rank = 1) AS BIGINT) AS wins,
  CAST(count(*) AS BIGINT) AS starts, CAST(coalesce(sum(w.prize), 0) AS DOUBLE) AS prize
FROM win w JOIN ped p USING (horse_id) WHERE p.{role} IS NOT NULL
GROUP BY w.year, p.{role}"""


SIRE_YEAR_STATISTICS_SQL = _role_sql("sire")
DAMSIRE_YEAR_STATISTICS_SQL = _role_sql("damsire")


_ANCESTOR_STARTS_CTE = f"""{CLEAN_HISTORY_CTE},
trees AS (SELECT DISTINCT horse_id, ancestors[1] AS sire, ancestors[33] AS damsire FROM pedigree WHERE len(ancestors) = 62),
ancestor_starts AS (
  SELECT CAST(year(h.race_date) AS INTEGER) AS year, r.role,
    CASE r.role WHEN 'sire' THEN t.sire ELSE t.damsire END AS name, h.rank, h.prize
  FROM clean_history h JOIN trees t USING (horse_id), (VALUES ('sire'), ('damsire')) AS r(role) WHERE h.central
),
records AS (
  SELECT year, role, name, count(*) AS starts, count(*) FILTER (rank = 1) AS wins, count(*) FILTER (rank < 4) AS top3,
    coalesce(sum(prize), 0.0) AS prize
  FROM ancestor_starts WHERE name IS NOT NULL GROUP BY ALL
)"""

SIRE_YEAR_WIN_RATE_SQL = f"""WITH {_ANCESTOR_STARTS_CTE}
SELECT year, role, name, starts, wins, top3, prize, wins / starts AS win_rate, top3 / starts AS top3_rate
FROM records WHERE year BETWEEN 2017 AND 2023"""

BREEDING_FEATURES_SQL = f"""WITH {_ANCESTOR_STARTS_CTE}, {CLEAN_RESULTS_CTE}, {CLEAN_INFO_CTE}, {RUNNERS_CTE}
SELECT r.race_id, r.horse_id, r.race_date,
  t.sire, CASE WHEN t.sire IS NOT NULL THEN coalesce(a.starts, 0) END AS sire_starts,
  CASE WHEN t.sire IS NOT NULL THEN coalesce(a.wins, 0) END AS sire_wins,
  CASE WHEN t.sire IS NOT NULL THEN coalesce(a.prize, 0) END AS sire_prize,
  t.damsire, CASE WHEN t.damsire IS NOT NULL THEN coalesce(b.starts, 0) END AS damsire_starts,
  CASE WHEN t.damsire IS NOT NULL THEN coalesce(b.wins, 0) END AS damsire_wins,
  CASE WHEN t.damsire IS NOT NULL THEN coalesce(b.prize, 0) END AS damsire_prize
FROM runners r LEFT JOIN trees t USING (horse_id)
LEFT JOIN records a ON a.role = 'sire' AND a.name = t.sire AND a.year = year(r.race_date) - 1
LEFT JOIN records b ON b.role = 'damsire' AND b.name = t.damsire AND b.year = year(r.race_date) - 1"""

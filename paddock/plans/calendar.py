"""Schedule and crawl-bookkeeping jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import schedule as S
from paddock.sources.tables import read_table


def ordered_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Each day's races in start-time order, numbered from 0."""
    return S.ordered_schedule(read_table(spark, base, "race_schedule"))


def post_and_due_times(spark: SparkSession, base: str) -> DataFrame:
    """Start time of each scheduled race and when its card is due for scoring."""
    return S.post_and_due_times(read_table(spark, base, "race_schedule"))


def race_id_grid(spark: SparkSession, base: str) -> DataFrame:
    """Candidate race IDs for every year on the schedule."""
    return S.race_id_grid(S.schedule_years(read_table(spark, base, "race_schedule")))


def pending_race_keys(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled races missing from the result, race-info or payout tables."""
    return S.pending_race_keys(*[read_table(spark, base, t) for t in
                                 ("race_schedule", "race_results", "race_info", "payouts")])


def refresh_fetch_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Pages an outside fetcher must still obtain, with their addresses."""
    return S.fetch_manifest(*[read_table(spark, base, t) for t in
                              ("race_schedule", "race_results", "pedigree")])


def decode_race_id(spark: SparkSession, base: str) -> DataFrame:
    """Year, venue, meeting, day and race number of every stored race."""
    return S.decode_ids(read_table(spark, base, "race_info").select("race_id").distinct())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_VENUE_CASE = """CASE substr(race_id, 5, 2)
    WHEN '01' THEN '札幌' WHEN '02' THEN '函館' WHEN '03' THEN '福島' WHEN '04' THEN '新潟'
    WHEN '05' THEN '東京' WHEN '06' THEN '中山' WHEN '07' THEN '中京' WHEN '08' THEN '京都'
    WHEN '09' THEN '阪神' WHEN '10' THEN '小倉' END"""

DECODE_RACE_ID_SQL = f"""
SELECT race_id, TRY_CAST(substr(race_id, 1, 4) AS INTEGER) AS year, substr(race_id, 5, 2) AS venue_code,
  {_VENUE_CASE} AS venue,
  TRY_CAST(substr(race_id, 7, 2) AS INTEGER) AS meeting, TRY_CAST(substr(race_id, 9, 2) AS INTEGER) AS day,
  TRY_CAST(substr(race_id, 11, 2) AS INTEGER) AS race_no
FROM (SELECT DISTINCT race_id FROM race_info)"""

ORDERED_SCHEDULE_SQL = """
SELECT list_date, race_id, time_text,
  CAST(row_number() OVER (PARTITION BY list_date
       ORDER BY CASE WHEN time_text IS NULL OR trim(time_text) = '' THEN '23:59' ELSE trim(time_text) END, race_id) - 1
       AS INTEGER) AS seq
FROM (SELECT DISTINCT * FROM race_schedule)"""

POST_AND_DUE_TIMES_SQL = """
WITH s AS (SELECT DISTINCT * FROM race_schedule),
t AS (SELECT race_id, CASE WHEN regexp_full_match(list_date, '[0-9]{8}')
                            AND regexp_full_match(trim(time_text), '[0-9]{1,2}:[0-9]{2}')
                           THEN try_strptime(list_date || ' ' || trim(time_text), '%Y%m%d %H:%M') END AS post_time
      FROM s)
SELECT race_id, post_time, post_time - INTERVAL 3 MINUTE AS due_at FROM t"""

RACE_ID_GRID_SQL = """
WITH years AS (SELECT DISTINCT substr(race_id, 1, 4) AS y FROM race_schedule
               WHERE regexp_full_match(substr(race_id, 1, 4), '[0-9]{4}'))
SELECT y || lpad(v::VARCHAR, 2, '0') || lpad(m::VARCHAR, 2, '0') || lpad(d::VARCHAR, 2, '0')
         || lpad(r::VARCHAR, 2, '0') AS race_id
FROM years, range(1, 11) a(v), range(1, 6) b(m), range(1, 10) c(d), range(1, 13) e(r)"""

PENDING_RACE_KEYS_SQL = """
WITH ids AS (SELECT DISTINCT race_id FROM race_schedule),
f AS (
  SELECT race_id,
    race_id NOT IN (SELECT race_id FROM race_results WHERE race_id IS NOT NULL) AS missing_results,
    race_id NOT IN (SELECT race_id FROM race_info WHERE race_id IS NOT NULL) AS missing_info,
    race_id NOT IN (SELECT race_id FROM payouts WHERE race_id IS NOT NULL) AS missing_payouts
  FROM ids
)
SELECT * FROM f WHERE missing_results OR missing_info OR missing_payouts"""

REFRESH_FETCH_MANIFEST_SQL = """
WITH as_of AS (SELECT max(list_date) AS d FROM race_schedule),
races AS (
  SELECT DISTINCT race_id AS key FROM race_schedule, as_of
  WHERE list_date < as_of.d AND race_id NOT IN (SELECT race_id FROM race_results WHERE race_id IS NOT NULL)
),
horses AS (SELECT DISTINCT horse_id AS key FROM race_results WHERE horse_id IS NOT NULL),
peds AS (SELECT key FROM horses WHERE key NOT IN (SELECT horse_id FROM pedigree WHERE horse_id IS NOT NULL))
SELECT 'race' AS kind, key, 'https://db.example.test/race/' || key || '/' AS url FROM races
UNION ALL SELECT 'horse', key, 'https://db.example.test/horse/' || key || '/' FROM horses
UNION ALL SELECT 'ped', key, 'https://db.example.test/horse/ped/' || key || '/' FROM peds"""

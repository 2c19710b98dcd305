"""Report jobs: race headings and per-race prediction messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import racing as R
from paddock.operators import report
from paddock.sources.tables import read_table


def race_header_text(spark: SparkSession, base: str) -> DataFrame:
    """The report heading of every stored race."""
    return report.race_header_text(read_table(spark, base, "race_info"))


def due_cards(spark: SparkSession, base: str) -> DataFrame:
    """Per race, the runners of the card as captured when it falls due."""
    return report.due_snapshots(read_table(spark, base, "race_cards"),
                                read_table(spark, base, "race_schedule"))


def prediction_report(spark: SparkSession, base: str) -> DataFrame:
    """Per race, the message with the top five runners under two market scores.

    The scores stand in for the two models: ``1 / odds`` and
    ``1 / popularity`` of the due card.  ``score_race_cards`` produces
    the same message from the trained models.
    """
    due = report.card_runner_conditions(due_cards(spark, base))
    scored = due.withColumn("_a", R.inverse_score(F.col("odds").try_cast("double"))).withColumn(
        "_b", R.inverse_score(F.col("popularity").try_cast("double")))
    return report.prediction_messages(scored, "_a", "_b")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_HEAD_PARTS = """'==========' || chr(10) || coalesce(CAST(TRY_CAST(substr(race_id, 7, 2) AS INTEGER) AS VARCHAR), 'None')
  || '回 ' || {venue} || ' ' || coalesce(CAST(TRY_CAST(substr(race_id, 9, 2) AS INTEGER) AS VARCHAR), 'None')
  || '日目' || chr(10) || coalesce(CAST(TRY_CAST(substr(race_id, 11, 2) AS INTEGER) AS VARCHAR), 'None')
  || 'R ' || coalesce({name}, 'None') || chr(10) || coalesce({surface}, 'None') || coalesce({distance}, 'None')
  || ' 天気:' || coalesce({weather}, 'None') || ' 馬場:' || coalesce({going}, 'None') || chr(10) || '=========='"""

_VENUE = """CASE substr(race_id, 5, 2)
    WHEN '01' THEN '札幌' WHEN '02' THEN '函館' WHEN '03' THEN '福島' WHEN '04' THEN '新潟'
    WHEN '05' THEN '東京' WHEN '06' THEN '中山' WHEN '07' THEN '中京' WHEN '08' THEN '京都'
    WHEN '09' THEN '阪神' WHEN '10' THEN '小倉' END"""

RACE_HEADER_TEXT_SQL = f"""
SELECT race_id, {_HEAD_PARTS.format(venue=_VENUE, name='race_name', surface='surface',
                                    distance='course_len', weather='weather', going='going')} AS text
FROM (SELECT DISTINCT * FROM race_info)"""

DUE_CARDS_CTE = """
sched AS (SELECT DISTINCT * FROM race_schedule),
times AS (
  SELECT race_id, CASE WHEN regexp_full_match(list_date, '[0-9]{8}')
                        AND regexp_full_match(trim(time_text), '[0-9]{1,2}:[0-9]{2}')
                       THEN try_strptime(list_date || ' ' || trim(time_text), '%Y%m%d %H:%M') END AS post_time
  FROM sched
),
due_rows AS (
  SELECT c.*, t.post_time FROM (SELECT DISTINCT * FROM race_cards) c JOIN times t USING (race_id)
  WHERE t.post_time IS NOT NULL AND c.captured_at >= t.post_time - INTERVAL 3 MINUTE AND c.captured_at < t.post_time
),
firsts AS (SELECT race_id, min(captured_at) AS cap FROM due_rows GROUP BY race_id),
due AS (SELECT d.* FROM due_rows d JOIN firsts f ON d.race_id = f.race_id AND d.captured_at = f.cap)"""

_LINES = """
{name} AS (
  SELECT race_id, string_agg(line, chr(10) ORDER BY pos) AS lines FROM (
    SELECT race_id, row_number() OVER (PARTITION BY race_id ORDER BY {score} DESC, TRY_CAST(horse_no AS INTEGER)) AS pos,
      coalesce(horse_name, 'None') || '/' || coalesce(odds, 'None') || '/' || printf('%.4f', {score}) AS line
    FROM scored WHERE {score} IS NOT NULL)
  WHERE pos <= 5 GROUP BY race_id
)"""

PREDICTION_REPORT_SQL = f"""WITH {DUE_CARDS_CTE},
scored AS (
  SELECT *, CASE WHEN TRY_CAST(odds AS DOUBLE) > 0 THEN 1.0 / TRY_CAST(odds AS DOUBLE) END AS a,
    CASE WHEN TRY_CAST(popularity AS DOUBLE) > 0 THEN 1.0 / TRY_CAST(popularity AS DOUBLE) END AS b
  FROM due
),
{_LINES.format(name='la', score='a')},
{_LINES.format(name='lb', score='b')},
heads AS (
  SELECT race_id, regexp_replace(min(race_name), '^\\s+|\\s+$', '', 'g') AS rn,
    list_extract(string_split(min(race_data), '/'), 2) AS course,
    list_extract(string_split(min(race_data), '/'), 3) AS wpart,
    list_extract(string_split(min(race_data), '/'), 4) AS gpart
  FROM due GROUP BY race_id
),
conds AS (
  SELECT race_id, rn,
    CASE WHEN course LIKE '%障%' THEN '障害' WHEN course LIKE '%芝%' THEN '芝' WHEN course LIKE '%ダ%' THEN 'ダート' END AS surface,
    CAST(TRY_CAST(nullif(regexp_extract(course, '[0-9]+', 0), '') AS INTEGER) AS VARCHAR) AS distance,
    CASE WHEN wpart LIKE '%:%' THEN trim(substr(wpart, strpos(wpart, ':') + 1)) END AS weather,
    CASE WHEN gpart LIKE '%:%' THEN trim(substr(gpart, strpos(gpart, ':') + 1)) END AS g0
  FROM heads
)
SELECT c.race_id,
  {_HEAD_PARTS.format(venue=_VENUE.replace('race_id', 'c.race_id'), name='c.rn', surface='c.surface',
                      distance='c.distance', weather='c.weather',
                      going="CASE c.g0 WHEN '稍' THEN '稍重' WHEN '不' THEN '不良' ELSE c.g0 END").replace(
      'substr(race_id', 'substr(c.race_id')}
  || chr(10) || chr(10) || '【GBT予測結果】==========' || chr(10) || '馬名/単勝オッズ/予測値' || chr(10) || coalesce(la.lines, '')
  || chr(10) || chr(10) || '【NN予測結果】==========' || chr(10) || '馬名/単勝オッズ/予測値' || chr(10) || coalesce(lb.lines, '')
  AS text
FROM conds c LEFT JOIN la USING (race_id) LEFT JOIN lb USING (race_id)"""

"""Typing and cleaning the extracted tables.

Extraction leaves every cell as text.  These operators type the cells,
drop the rows a model cannot use and remove repeated extractions.  Each
result and history row is first filtered and typed, then de-duplicated as a
whole (repeated rows are copies of one another), so only the typed columns
are shuffled and no sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import racing as R


def clean_race_results(results: DataFrame) -> DataFrame:
    """Typed result rows: numeric rank, sex and age, body weight, odds.

    Repeated extractions count once.  Non-finishers (no digit in the
    rank) and unweighed runners (no digit in the body weight) are
    dropped; names, jockey, trainer, time and margin are not kept.
    """
    return results.where(R.has_digit(R.rank_text("finish_rank")) & R.has_digit("body_weight")).select(
        "race_id", "horse_id", "jockey_id",
        R.rank_number("finish_rank").alias("finish_rank"),
        F.col("bracket_no").try_cast("int").alias("bracket_no"),
        F.col("horse_no").try_cast("int").alias("horse_no"),
        R.sex_of("sex_age").alias("sex"),
        R.age_of("sex_age").alias("age"),
        R.truncated_int("carried_weight").alias("carried_weight"),
        F.col("win_odds").try_cast("double").alias("win_odds"),
        F.col("popularity").try_cast("int").alias("popularity"),
        R.body_weight_of("body_weight").alias("weight"),
        R.weight_change_of("body_weight").alias("weight_change"),
    ).distinct()


def clean_race_info(info: DataFrame) -> DataFrame:
    """One typed row per race: conditions, integer distance and the race date.

    Races whose date text does not parse are dropped, since no
    point-in-time feature can be placed without a date.
    """
    return info.dropDuplicates(["race_id"]).select(
        "race_id", "race_name", "surface",
        F.col("course_len").try_cast("int").alias("distance"),
        "going", "weather",
        R.kanji_date("date_text").alias("race_date"),
    ).where(F.col("race_date").isNotNull())


def clean_history(history: DataFrame) -> DataFrame:
    """Finished past starts: numeric rank, date, central flag, prize.

    A horse page loaded twice repeats all its rows; they count once.  Non-finishes and rows whose
    date does not parse are dropped.
    """
    return history.where(R.has_digit(R.rank_text("finish_rank"))).select(
        "horse_id", "source_pos",
        R.slash_date("race_date").alias("race_date"),
        "meeting",
        R.rank_number("finish_rank").alias("rank"),
        R.is_central("meeting").alias("central"),
        R.number_without_commas("prize").alias("prize"),
    ).where(F.col("race_date").isNotNull()).distinct()


def central_starts(clean_hist: DataFrame) -> DataFrame:
    """Past starts at the ten central venues only."""
    return clean_hist.where("central").select("horse_id", "source_pos", "race_date", "meeting", "rank")


def prior_year_window(clean_hist: DataFrame, start: int, end: int) -> DataFrame:
    """Central finished starts in years ``start-1 .. end-1``.

    The breeding statistics of a modelling window starting in ``start``
    use only the years before each season.
    """
    return clean_hist.where("central").withColumn("year", F.year("race_date")).where(
        F.col("year").between(start - 1, end - 1)
    ).select("horse_id", "source_pos", "year", "race_date", "meeting", "prize", "rank")


def runners(clean_results: DataFrame, clean_info: DataFrame) -> DataFrame:
    """Cleaned result rows with their race's conditions and date.

    A many-to-one merge join on ``race_id``.  Spark knows the measured size of race
    info but only guesses that of the typed results, which is far too low, so it would
    broadcast all runners and join them in the one task that holds race info.
    """
    return clean_results.join(clean_info.hint("merge"), "race_id", "inner")


def results_with_info(clean_results: DataFrame, clean_info: DataFrame) -> DataFrame:
    return runners(clean_results, clean_info).select(
        "race_id", "horse_id", "finish_rank", "race_date", "race_name",
        "surface", "distance", "going", "weather",
    )


def _trim_space(c):
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")


def card_conditions(cards: DataFrame) -> DataFrame:
    """Race conditions of each card snapshot, from its name and race-data line.

    The race-data line reads like ``15:45発走 / 芝1600m (右) / 天候:晴 /
    馬場:稍``: part 1 gives surface and distance, parts 2 and 3 weather
    and going, which only appear about an hour before the start.
    """
    snap = cards.groupBy("race_id", "captured_at").agg(
        F.min("race_name").alias("race_name"), F.min("race_data").alias("race_data"))
    return snap.select(
        "race_id", "captured_at", *_condition_columns("race_name", "race_data"))


def _condition_columns(name_col: str, data_col: str):
    parts = F.split(F.col(data_col), "/")
    course = F.get(parts, 1)
    return [
        _trim_space(name_col).alias("race_name"),
        R.card_surface(course).alias("surface"),
        R.first_digit_run(course).try_cast("int").alias("distance"),
        R.after_colon(F.get(parts, 2)).alias("weather"),
        R.expand_going(R.after_colon(F.get(parts, 3))).alias("going"),
    ]


def clean_card(cards: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed serving rows from card snapshots; no row is dropped.

    Unlike results, a card row without a body weight is kept with a null
    weight, and odds of ``---.-`` or ``取消`` become null.  Columns named
    in ``keep`` ride along unchanged.
    """
    rows = cards.dropDuplicates(["race_id", "captured_at", "horse_id"])
    conds = _condition_columns("race_name", "race_data")
    return rows.select(
        "race_id", "captured_at", "horse_id", "jockey_id",
        F.col("bracket_no").try_cast("int").alias("bracket_no"),
        F.col("horse_no").try_cast("int").alias("horse_no"),
        R.sex_of("sex_age").alias("sex"),
        R.age_of("sex_age").alias("age"),
        R.truncated_int("carried_weight").alias("carried_weight"),
        R.body_weight_of("body_weight").alias("weight"),
        R.weight_change_of("body_weight").alias("weight_change"),
        F.col("odds").try_cast("double").alias("win_odds"),
        F.col("popularity").try_cast("int").alias("popularity"),
        conds[2], conds[1], conds[3], conds[4],
        *(keep or []),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaning steps, over views named like the
# source tables.  Tests compare the operators above with these statements.

CLEAN_RESULTS_CTE = r"""
clean_results AS (
  SELECT race_id, horse_id, jockey_id,
    TRY_CAST(trunc(TRY_CAST(trim(finish_rank, '()降再') AS DOUBLE)) AS INTEGER) AS finish_rank,
    TRY_CAST(bracket_no AS INTEGER) AS bracket_no,
    TRY_CAST(horse_no AS INTEGER) AS horse_no,
    nullif(substr(sex_age, 1, 1), '') AS sex,
    TRY_CAST(nullif(regexp_extract(sex_age, '[0-9]+', 0), '') AS INTEGER) AS age,
    TRY_CAST(trunc(TRY_CAST(carried_weight AS DOUBLE)) AS INTEGER) AS carried_weight,
    TRY_CAST(win_odds AS DOUBLE) AS win_odds,
    TRY_CAST(popularity AS INTEGER) AS popularity,
    TRY_CAST(nullif(regexp_extract(split_part(body_weight, '(', 1), '[0-9]+', 0), '') AS INTEGER) AS weight,
    TRY_CAST(nullif(regexp_extract(body_weight, '\(\s*([+-]?[0-9]+)\s*\)', 1), '') AS INTEGER) AS weight_change
  FROM (SELECT DISTINCT * FROM race_results)
  WHERE regexp_matches(trim(finish_rank, '()降再'), '[0-9]') AND regexp_matches(body_weight, '[0-9]')
)"""

CLEAN_INFO_CTE = r"""
clean_info AS (
  SELECT race_id, race_name, surface, TRY_CAST(course_len AS INTEGER) AS distance, going, weather,
    CAST(try_strptime(date_text, '%Y年%m月%d日') AS DATE) AS race_date
  FROM (SELECT DISTINCT * FROM race_info)
  WHERE try_strptime(date_text, '%Y年%m月%d日') IS NOT NULL
)"""

CLEAN_HISTORY_CTE = r"""
clean_history AS (
  SELECT horse_id, source_pos,
    CAST(try_strptime(race_date, '%Y/%m/%d') AS DATE) AS race_date,
    meeting,
    TRY_CAST(trunc(TRY_CAST(trim(finish_rank, '()降再') AS DOUBLE)) AS INTEGER) AS rank,
    regexp_matches(meeting, '札幌|函館|福島|新潟|東京|中山|中京|京都|阪神|小倉') AS central,
    TRY_CAST(replace(prize, ',', '') AS DOUBLE) AS prize
  FROM (SELECT DISTINCT * FROM horse_history)
  WHERE regexp_matches(trim(finish_rank, '()降再'), '[0-9]')
    AND try_strptime(race_date, '%Y/%m/%d') IS NOT NULL
)"""

RUNNERS_CTE = r"""
runners AS (
  SELECT r.*, i.race_name, i.surface, i.distance, i.going, i.weather, i.race_date
  FROM clean_results r JOIN clean_info i USING (race_id)
)"""

CLEAN_RACE_RESULTS_SQL = f"WITH {CLEAN_RESULTS_CTE} SELECT * FROM clean_results"

CLEAN_HISTORY_SQL = f"WITH {CLEAN_HISTORY_CTE} SELECT * FROM clean_history"

CENTRAL_STARTS_SQL = f"""WITH {CLEAN_HISTORY_CTE}
SELECT horse_id, source_pos, race_date, meeting, rank FROM clean_history WHERE central"""

PRIOR_YEAR_WINDOW_SQL = f"""WITH {CLEAN_HISTORY_CTE}
SELECT horse_id, source_pos, CAST(year(race_date) AS INTEGER) AS year, race_date, meeting, prize, rank
FROM clean_history WHERE central AND year(race_date) BETWEEN 2017 AND 2023"""

RESULTS_WITH_INFO_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {CLEAN_INFO_CTE}, {RUNNERS_CTE}
SELECT race_id, horse_id, finish_rank, race_date, race_name, surface, distance, going, weather FROM runners"""

CARD_CONDITION_EXPRS = r"""
    CASE WHEN list_extract(string_split(race_data, '/'), 2) LIKE '%障%' THEN '障害'
         WHEN list_extract(string_split(race_data, '/'), 2) LIKE '%芝%' THEN '芝'
         WHEN list_extract(string_split(race_data, '/'), 2) LIKE '%ダ%' THEN 'ダート' END AS surface,
    TRY_CAST(nullif(regexp_extract(list_extract(string_split(race_data, '/'), 2), '[0-9]+', 0), '') AS INTEGER) AS distance,
    CASE WHEN list_extract(string_split(race_data, '/'), 3) LIKE '%:%'
         THEN trim(substr(list_extract(string_split(race_data, '/'), 3), strpos(list_extract(string_split(race_data, '/'), 3), ':') + 1)) END AS weather,
    CASE WHEN list_extract(string_split(race_data, '/'), 4) LIKE '%:%'
         THEN CASE trim(substr(list_extract(string_split(race_data, '/'), 4), strpos(list_extract(string_split(race_data, '/'), 4), ':') + 1))
              WHEN '稍' THEN '稍重' WHEN '不' THEN '不良'
              ELSE trim(substr(list_extract(string_split(race_data, '/'), 4), strpos(list_extract(string_split(race_data, '/'), 4), ':') + 1)) END
    END AS going"""

CARD_CONDITIONS_SQL = rf"""
SELECT race_id, captured_at, regexp_replace(race_name, '^\s+|\s+$', '', 'g') AS race_name,
  {CARD_CONDITION_EXPRS}
FROM (SELECT race_id, captured_at, min(race_name) AS race_name, min(race_data) AS race_data
      FROM race_cards GROUP BY race_id, captured_at)"""

CLEAN_CARD_SQL = f"""
WITH cards AS (SELECT DISTINCT * FROM race_cards),
conds AS (SELECT cards.*, {CARD_CONDITION_EXPRS} FROM cards)
SELECT race_id, captured_at, horse_id, jockey_id,
  TRY_CAST(bracket_no AS INTEGER) AS bracket_no, TRY_CAST(horse_no AS INTEGER) AS horse_no,
  nullif(substr(sex_age, 1, 1), '') AS sex,
  TRY_CAST(nullif(regexp_extract(sex_age, '[0-9]+', 0), '') AS INTEGER) AS age,
  TRY_CAST(trunc(TRY_CAST(carried_weight AS DOUBLE)) AS INTEGER) AS carried_weight,
  TRY_CAST(nullif(regexp_extract(split_part(body_weight, '(', 1), '[0-9]+', 0), '') AS INTEGER) AS weight,
  TRY_CAST(nullif(regexp_extract(body_weight, '\\(\\s*([+-]?[0-9]+)\\s*\\)', 1), '') AS INTEGER) AS weight_change,
  TRY_CAST(odds AS DOUBLE) AS win_odds, TRY_CAST(popularity AS INTEGER) AS popularity,
  distance, surface, weather, going
FROM conds"""

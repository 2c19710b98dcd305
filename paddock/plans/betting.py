"""Betting jobs: picks, payouts, settlement and backtests.

The stand-in score is the market's implied chance, ``1 / win_odds``.
Backtests settle with the result page's odds and drop non-finishers
before betting, so their profit is optimistic compared with live
betting, where odds move and a scratched horse's stake is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators import betting as B
from paddock.operators import clean
from paddock.operators.clean import CLEAN_INFO_CTE, CLEAN_RESULTS_CTE, RUNNERS_CTE
from paddock.plans.cleaning import cleaned_info, cleaned_results, cleaned_runners
from paddock.plans.features import build_training_set, training_rows
from paddock.plans.models import both_models
from paddock.plans.scoring import score_cards
from paddock.sources.store import working_table
from paddock.sources.tables import read_table

BACKTEST_YEAR = 2025


def scored_results(spark: SparkSession, base: str) -> DataFrame:
    return B.with_stand_in_score(cleaned_results(spark, base))


def threshold_picks(spark: SparkSession, base: str) -> DataFrame:
    """Runners whose stand-in score reaches the betting threshold."""
    return B.threshold_picks(scored_results(spark, base)).select("race_id", "horse_id", "horse_no", "score")


def top_n_picks(spark: SparkSession, base: str) -> DataFrame:
    """Per race, runners ranked within the top three, ties averaged."""
    return B.top_n_picks(scored_results(spark, base)).select(
        "race_id", "horse_id", "horse_no", "score", "pick_rank")


def top_k_per_race(spark: SparkSession, base: str) -> DataFrame:
    """The best five runners of each race by stand-in score."""
    return B.top_k_per_race(scored_results(spark, base)).select(
        "race_id", "pos", "horse_id", "horse_no", "score")


def expand_payouts(spark: SparkSession, base: str) -> DataFrame:
    """One row per winning selection and bet type."""
    return B.expand_payouts(read_table(spark, base, "payouts"))


def expand_payouts_by_type(spark: SparkSession, base: str) -> DataFrame:
    """The winning numbers of every bet type as lists, in finishing order where the bet asks for it."""
    return B.with_numbers(expand_payouts(spark, base))


def win_payouts(spark: SparkSession, base: str) -> DataFrame:
    return B.win_payouts(expand_payouts(spark, base))


def settle_win_bets(spark: SparkSession, base: str) -> DataFrame:
    """A fixed-return win bet on every finished runner, settled against win payouts."""
    bets = B.with_stake(cleaned_results(spark, base).where(F.col("win_odds") > 0))
    return B.settle(bets, win_payouts(spark, base)).select(
        "race_id", "horse_id", "horse_no", "win_odds", "stake", "payout_rate", "returned")


def backtest(spark: SparkSession, base: str, picks: DataFrame, rule: str) -> DataFrame:
    """Settle ``picks`` and store the settled bets and the daily profit table.

    Every call writes both tables to folders of its own, named after ``rule``.
    """
    settled = B.settle(B.with_stake(picks), win_payouts(spark, base))
    bets = working_table(settled.select("race_id", "horse_id", "horse_no", "race_date", "win_odds", "score",
                                        "stake", "payout_rate", "returned"), f"bets-{rule}")
    return working_table(B.daily_pnl(bets), f"daily-{rule}").select(
        "race_date", "stake", "returned", "profit", "cumulative_profit")


def _season_runners(spark: SparkSession, base: str, year: int) -> DataFrame:
    runners = cleaned_runners(spark, base).where(F.year("race_date") == year)
    return B.with_stand_in_score(runners)


def backtest_threshold_rule(spark: SparkSession, base: str, year: int = BACKTEST_YEAR) -> DataFrame:
    """Daily and cumulative profit of betting every runner scoring at least 0.5."""
    picks = B.threshold_picks(_season_runners(spark, base, year))
    return backtest(spark, base, picks, "threshold")


def backtest_top_n_rule(spark: SparkSession, base: str, year: int = BACKTEST_YEAR) -> DataFrame:
    """Daily and cumulative profit of betting each race's top three, ties averaged."""
    picks = B.top_n_picks(_season_runners(spark, base, year))
    return backtest(spark, base, picks, "top_n")


def backtest_model_scores(spark: SparkSession, base: str, year: int = BACKTEST_YEAR) -> DataFrame:
    """Both models' scores on a season they never saw, with each rule's picks and every bet settled.

    Stores the settled picks and the daily profit of each model and rule beside
    the result.  Runners without odds or popularity have no score and are
    never picked.
    """
    season = cleaned_info(spark, base).where(F.year("race_date") == year).select("race_id", "race_date")
    runners = build_training_set(spark, base).join(season, "race_id")
    scored = score_cards(runners, *both_models(spark, base)).withColumnsRenamed(
        {"pred_gbt": "gbt", "pred_mlp": "mlp"})
    scored = scored.unpivot(["race_id", "horse_id", "race_date", "horse_no", "win_odds"], ["gbt", "mlp"],
                            "model", "score")
    by_score = Window.partitionBy("model", "race_id").orderBy(F.desc("score"))
    ties = Window.partitionBy("model", "race_id", "score")
    rank = F.rank().over(by_score) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    ranked = scored.withColumn("score_rank", F.when(F.col("score").isNotNull(), rank))
    picked = ranked.withColumns({
        "pick_threshold": F.coalesce(F.col("score") >= B.THRESHOLD, F.lit(False)),
        "pick_top_n": F.coalesce(F.col("score_rank") <= 3, F.lit(False))})
    settled = B.settle(B.with_stake(picked), win_payouts(spark, base)).withColumn(
        "returned", F.when(F.col("stake").isNotNull(), F.col("returned")))
    bets = working_table(settled.select(
        "model", "race_id", "horse_id", "race_date", "horse_no", "win_odds", "score", "score_rank", "pick_threshold",
        "pick_top_n", "stake", "payout_rate", "returned"), "bets-models")
    rules = bets.unpivot(["model", "race_date", "stake", "returned"], ["pick_threshold", "pick_top_n"], "rule", "picked")
    daily = rules.where(F.col("picked") & F.col("stake").isNotNull()).groupBy("model", "rule", "race_date").agg(
        F.sum("stake").alias("stake"), F.sum("returned").alias("returned"))
    running = Window.partitionBy("model", "rule").orderBy("race_date").rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.withColumn("profit", F.col("returned") - F.col("stake"))
    working_table(daily.withColumn("cumulative_profit", F.sum("profit").over(running)), "daily-models")
    return bets


def settle_place_bets(spark: SparkSession, base: str) -> DataFrame:
    """Every place and quinella bet of the season, with both models' picks, settled for 100 yen.

    Stores the picked bets, and the stakes and returns of each model, picking rule and
    bet type, beside the result.
    """
    info = clean.clean_race_info(read_table(spark, base, "season_info"))
    runners = training_rows(clean.runners(clean.clean_race_results(read_table(spark, base, "season_results")), info),
                            clean.clean_history(read_table(spark, base, "season_history")))
    scored = score_cards(runners, *both_models(spark, base)).withColumnsRenamed(
        {"pred_gbt": "gbt", "pred_mlp": "mlp"}).join(info.select("race_id", "race_date"), "race_id")
    numbers = B.picked_numbers(scored.unpivot(["race_id", "race_date", "horse_no"], ["gbt", "mlp"], "model", "score"))
    payouts = B.with_numbers(B.expand_payouts(read_table(spark, base, "season_payouts")))
    bets = working_table(B.settle_numbers(B.place_and_quinella(numbers), payouts), "bets-places")
    rules = bets.unpivot(["model", "bet_type", "stake", "returned", "profit"], ["pick_threshold", "pick_top_n"], "rule", "picked")
    working_table(bets.where("pick_threshold or pick_top_n"), "picked-places")
    working_table(rules.where("picked").groupBy("model", "rule", "bet_type").agg(
        F.count("*").alias("bets"), *(F.sum(c).alias(c) for c in ("stake", "returned", "profit"))), "profit-places")
    return bets


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SCORED_CTE = f"""{CLEAN_RESULTS_CTE},
scored AS (SELECT *, CASE WHEN win_odds > 0 THEN 1.0 / win_odds END AS score FROM clean_results)"""

THRESHOLD_PICKS_SQL = f"""WITH {_SCORED_CTE}
SELECT race_id, horse_id, horse_no, score FROM scored WHERE score >= 0.5"""

TOP_N_PICKS_SQL = f"""WITH {_SCORED_CTE},
ranked AS (
  SELECT s.race_id, s.horse_id, s.horse_no, s.score,
    1 + (SELECT count(*) FROM scored o WHERE o.race_id = s.race_id AND o.score > s.score)
      + ((SELECT count(*) FROM scored o WHERE o.race_id = s.race_id AND o.score = s.score) - 1) / 2.0
      AS pick_rank
  FROM scored s WHERE s.score IS NOT NULL
)
SELECT race_id, horse_id, horse_no, score, CAST(pick_rank AS DOUBLE) AS pick_rank FROM ranked WHERE pick_rank <= 3"""

TOP_K_PER_RACE_SQL = f"""WITH {_SCORED_CTE},
ranked AS (
  SELECT race_id, CAST(row_number() OVER (PARTITION BY race_id ORDER BY score DESC, horse_no) AS INTEGER) AS pos,
    horse_id, horse_no, score
  FROM scored WHERE score IS NOT NULL
)
SELECT * FROM ranked WHERE pos <= 5"""

EXPAND_PAYOUTS_CTE = r"""
payout_rows AS (SELECT DISTINCT * FROM payouts),
payout_items AS (
  SELECT race_id, bet_type, CAST(i - 1 AS INTEGER) AS pos,
    trim(string_split(selection, chr(10))[i]) AS selection,
    TRY_CAST(trim(replace(string_split(payout, chr(10))[i], ',', '')) AS BIGINT) AS payout,
    TRY_CAST(trim(string_split(popularity, chr(10))[i]) AS INTEGER) AS popularity
  FROM payout_rows, range(1, len(string_split(selection, chr(10))) + 1) AS t(i)
),
expanded AS (SELECT *, payout / 100.0 AS payout_rate FROM payout_items),
wins AS (
  SELECT race_id, TRY_CAST(selection AS INTEGER) AS horse_no, max(payout) AS payout
  FROM expanded
  WHERE bet_type = '単勝' AND TRY_CAST(selection AS INTEGER) IS NOT NULL AND payout IS NOT NULL
  GROUP BY ALL
)"""

EXPAND_PAYOUTS_SQL = f"WITH {EXPAND_PAYOUTS_CTE} SELECT * FROM expanded"

EXPAND_PAYOUTS_BY_TYPE_SQL = f"""WITH {EXPAND_PAYOUTS_CTE},
found AS (SELECT *, CAST(regexp_extract_all(selection, '[0-9]+') AS INTEGER[]) AS numbers,
                 bet_type IN ('馬単', '三連単') AS ordered FROM expanded)
SELECT race_id, bet_type, pos, CASE WHEN ordered THEN numbers ELSE list_sort(numbers) END AS numbers, ordered, payout
FROM found"""

_STAKE = "CAST(ceil(5000.0 / win_odds / 100.0) * 100 AS BIGINT)"

SETTLE_WIN_BETS_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {EXPAND_PAYOUTS_CTE},
bets AS (SELECT *, {_STAKE} AS stake FROM clean_results WHERE win_odds > 0)
SELECT b.race_id, b.horse_id, b.horse_no, b.win_odds, b.stake,
  coalesce(w.payout / 100.0, 0.0) AS payout_rate,
  CAST(coalesce(b.stake * w.payout // 100, 0) AS BIGINT) AS returned
FROM bets b LEFT JOIN wins w ON w.race_id = b.race_id AND w.horse_no = b.horse_no"""


def _backtest_sql(pick_where: str, extra_cte: str = "") -> str:
    return f"""WITH {CLEAN_RESULTS_CTE}, {CLEAN_INFO_CTE}, {RUNNERS_CTE}, {EXPAND_PAYOUTS_CTE},
season AS (SELECT *, CASE WHEN win_odds > 0 THEN 1.0 / win_odds END AS score
           FROM runners WHERE year(race_date) = 2025){extra_cte},
picks AS (SELECT *, {_STAKE} AS stake FROM {pick_where}),
settled AS (
  SELECT p.race_date, p.stake, CAST(coalesce(p.stake * w.payout // 100, 0) AS BIGINT) AS returned
  FROM picks p LEFT JOIN wins w ON w.race_id = p.race_id AND w.horse_no = p.horse_no
),
daily AS (SELECT race_date, CAST(sum(stake) AS BIGINT) AS stake, CAST(sum(returned) AS BIGINT) AS returned
          FROM settled GROUP BY race_date)
SELECT race_date, stake, returned, returned - stake AS profit,
  CAST(sum(returned - stake) OVER (ORDER BY race_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS cumulative_profit
FROM daily"""


BACKTEST_THRESHOLD_RULE_SQL = _backtest_sql("season WHERE score >= 0.5")

BACKTEST_TOP_N_RULE_SQL = _backtest_sql("ranked WHERE pick_rank <= 3", """,
ranked AS (
  SELECT s.*,
    1 + (SELECT count(*) FROM season o WHERE o.race_id = s.race_id AND o.score > s.score)
      + ((SELECT count(*) FROM season o WHERE o.race_id = s.race_id AND o.score = s.score) - 1) / 2.0
      AS pick_rank
  FROM season s WHERE s.score IS NOT NULL
)""")

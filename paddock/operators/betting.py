"""Picking rules, stakes, payouts and settlement.

A backtest here is a join and an aggregation over recorded payouts:
picks are settled against the win payouts of their race, and profit is
summed per race day.  Returns use integer arithmetic, so 100 yen at a
payout of 230 returns exactly 230.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import racing as R

THRESHOLD = 0.5
TARGET_RETURN = 5000
WIN, PLACE, QUINELLA = "単勝", "複勝", "馬連"

# Bet types whose selection names the finishing order.
ORDERED_TYPES = ("馬単", "三連単")


def with_stand_in_score(df: DataFrame, odds_col: str = "win_odds", name: str = "score") -> DataFrame:
    """The market's implied chance, ``1 / odds``, as a score to pick on."""
    return df.withColumn(name, R.inverse_score(odds_col))


def threshold_picks(df: DataFrame, score_col: str = "score", t: float = THRESHOLD) -> DataFrame:
    """Runners whose score reaches ``t``; null scores are never picked."""
    return df.where(F.col(score_col) >= t)


def top_n_picks(df: DataFrame, score_col: str = "score", n: int = 3,
                race_col: str = "race_id") -> DataFrame:
    """Runners whose descending score rank in their race is at most ``n``.

    Tied scores share the average of their positions, so scores 0.9,
    0.8, 0.7, 0.7 rank 1, 2, 3.5, 3.5 and only two make a top three.
    ``rank()`` counts the runners ahead.  An average is never below the
    tie's first position, so only rows with ``rank() <= n`` can qualify;
    that filter plans as a group limit applied before the shuffle too,
    and since it keeps or drops a whole tie, the tie count over the kept
    rows is exact.
    """
    scored = df.where(F.col(score_col).isNotNull())
    by_score = Window.partitionBy(race_col).orderBy(F.desc(score_col))
    ties = Window.partitionBy(race_col, score_col)
    first = scored.withColumn("_first", F.rank().over(by_score)).where(F.col("_first") <= n)
    ranked = first.withColumn(
        "pick_rank", F.col("_first").cast("double") + (F.count(F.lit(1)).over(ties) - 1) / 2.0)
    return ranked.where(F.col("pick_rank") <= n).drop("_first")


def top_k_per_race(df: DataFrame, score_col: str = "score", k: int = 5,
                   race_col: str = "race_id", tie_col: str = "horse_no") -> DataFrame:
    """The best ``k`` scored runners of each race; ties go to the lower horse number.

    ``row_number() <= k`` lets Spark cut each race to ``k`` rows before
    the window is evaluated (a group limit), so the count never exceeds
    ``k``.
    """
    w = Window.partitionBy(race_col).orderBy(F.desc(score_col), F.asc(tie_col))
    return (df.where(F.col(score_col).isNotNull())
            .withColumn("pos", F.row_number().over(w).cast("int"))
            .where(F.col("pos") <= k))


def with_stake(df: DataFrame, odds_col: str = "win_odds", target: int = TARGET_RETURN) -> DataFrame:
    """Stake: the smallest multiple of 100 yen that returns ``target`` at these odds."""
    return df.withColumn("stake", R.stake_for_return(odds_col, target))


def expand_payouts(payouts: DataFrame) -> DataFrame:
    """One row per winning selection, splitting multi-line cells in parallel.

    A payout cell lists one item per line for place and quinella-place
    bets and for dead heats.  The selection list sets the row count; item
    ``i`` of every other cell pairs with item ``i`` of it.
    """
    rows = payouts.dropDuplicates(["race_id", "bet_type"])
    split = rows.select(
        "race_id", "bet_type",
        F.split("selection", r"\r?\n").alias("_sel"),
        F.split("payout", r"\r?\n").alias("_pay"),
        F.split("popularity", r"\r?\n").alias("_pop"),
    )
    items = split.select("race_id", "bet_type", "_pay", "_pop",
                         F.posexplode("_sel").alias("pos", "_item"))
    return items.select(
        "race_id", "bet_type", F.col("pos").cast("int"),
        F.trim("_item").alias("selection"),
        R.whole_number_without_commas(F.get("_pay", F.col("pos"))).alias("payout"),
        F.trim(F.get("_pop", F.col("pos"))).try_cast("int").alias("popularity"),
    ).withColumn("payout_rate", F.col("payout") / 100.0)


def with_numbers(expanded: DataFrame) -> DataFrame:
    """Payout items with their winning numbers as a list, sorted unless the bet asks for the order."""
    numbers = F.regexp_extract_all("selection", F.lit("([0-9]+)")).cast("array<int>")
    ordered = F.coalesce(F.col("bet_type").isin(*ORDERED_TYPES), F.lit(False))
    return expanded.withColumn("numbers", F.coalesce(numbers, F.array().cast("array<int>"))).select(
        "race_id", "bet_type", "pos",
        F.when(ordered, F.col("numbers")).otherwise(F.array_sort("numbers")).alias("numbers"),
        ordered.alias("ordered"), "payout")


def picked_numbers(scored: DataFrame) -> DataFrame:
    """Each model's scored horse numbers of a race, and whether both picking rules take them.

    A number takes part once; runners without one are left out.  Null scores are never picked.
    """
    race = Window.partitionBy("model", "race_id")
    ties = F.count(F.lit(1)).over(Window.partitionBy("model", "race_id", "score"))
    rank = F.when(F.col("score").isNotNull(), F.rank().over(race.orderBy(F.desc("score"))) + (ties - 1) / 2.0)
    ranked = scored.withColumn("score_rank", rank).where(F.col("horse_no").isNotNull())
    return ranked.groupBy("model", "race_id", "race_date", F.col("horse_no").cast("int").alias("horse_no")).agg(
        F.coalesce(F.max("score") >= THRESHOLD, F.lit(False)).alias("pick_threshold"),
        F.coalesce(F.min("score_rank") <= 3, F.lit(False)).alias("pick_top_n"))


def place_and_quinella(numbers: DataFrame) -> DataFrame:
    """A place bet on each number of a race, and a quinella on each pair; a bet is picked if all its numbers are."""
    race = ["model", "race_id", "race_date"]
    rules = ["pick_threshold", "pick_top_n"]
    single = numbers.select(*race, F.lit(PLACE).alias("bet_type"), F.array("horse_no").alias("numbers"), *rules)
    other = numbers.select("model", "race_id", F.col("horse_no").alias("_no"), *(F.col(c).alias(f"_{c}") for c in rules))
    pairs = numbers.join(other, ["model", "race_id"]).where(F.col("horse_no") < F.col("_no"))
    return single.unionByName(pairs.select(*race, F.lit(QUINELLA).alias("bet_type"), F.array("horse_no", "_no").alias("numbers"),
                                           *((F.col(c) & F.col(f"_{c}")).alias(c) for c in rules)))


def settle_numbers(bets: DataFrame, payouts: DataFrame, stake: int = 100) -> DataFrame:
    """Every bet settled for ``stake`` yen by the payout on exactly its numbers; without one it is lost."""
    won = payouts.groupBy("race_id", "bet_type", "numbers").agg(F.min_by("payout", "pos").alias("payout"))
    returned = F.coalesce(F.col("payout") * stake / 100, F.lit(0)).cast("long")
    return bets.join(won, ["race_id", "bet_type", "numbers"], "left").select(
        "model", "race_id", "race_date", "bet_type", F.array_join(F.col("numbers").cast("array<string>"), "-").alias("selection"),
        "pick_threshold", "pick_top_n", F.lit(stake).cast("long").alias("stake"), returned.alias("returned"),
        (returned - stake).alias("profit"))


def win_payouts(expanded: DataFrame) -> DataFrame:
    """Win payouts keyed by race and horse number; a dead heat gives several.

    Identical items count once, so the result has one row per
    ``(race_id, horse_no)`` and a join to it never multiplies a bet.
    """
    wins = expanded.where(F.col("bet_type") == WIN).select(
        "race_id", F.col("selection").try_cast("int").alias("horse_no"), "payout",
    ).where(F.col("horse_no").isNotNull() & F.col("payout").isNotNull())
    return wins.groupBy("race_id", "horse_no").agg(F.max("payout").alias("payout"))


def settle(bets: DataFrame, wins: DataFrame) -> DataFrame:
    """Attach the win payout of each bet's race and horse number.

    No match pays 0.  ``returned`` is ``stake * payout div 100`` in whole
    yen.  The payout table has one row per race and horse, so the left
    join keeps exactly one row per bet.
    """
    joined = bets.join(wins, ["race_id", "horse_no"], "left")
    return joined.withColumn(
        "payout_rate", F.coalesce(F.col("payout") / 100.0, F.lit(0.0))
    ).withColumn(
        "returned", F.coalesce(F.expr("stake * payout div 100"), F.lit(0)).cast("long")
    ).drop("payout")


def daily_pnl(settled: DataFrame, date_col: str = "race_date") -> DataFrame:
    """Stake, return and profit per race day, with the running profit.

    The running sum is a window over days in date order.  It has one row
    per race day, a calendar-bounded table, so a single ordered partition
    is safe however many bets feed it.
    """
    daily = settled.groupBy(date_col).agg(
        F.sum("stake").cast("long").alias("stake"),
        F.sum("returned").cast("long").alias("returned"),
    ).withColumn("profit", F.col("returned") - F.col("stake"))
    running = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_profit", F.sum("profit").over(running).cast("long"))

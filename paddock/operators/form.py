"""Point-in-time form features.

For a runner on race day ``D`` the features may use only the horse's
starts strictly before ``D``, so they are the same for every runner of that
horse and day.  The history is therefore summarised per horse and day, a
window over each horse's days carries the summaries forward, and runners
join the state of their day.  Starts and runners are spread by horse and day;
only day rows, bounded by the calendar, meet in a window, however many rows a
horse ID holds (a placeholder ID, say).

``prior_starts`` keeps the explicit pair form for callers that want the
pairs themselves.

Joins on horse and day are merge joins.  Spark guesses a table's size from its
compressed files and the share of columns read, which for a few columns of the
history is a small fraction of the truth, so it would broadcast millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.clean import CLEAN_HISTORY_CTE, CLEAN_INFO_CTE, CLEAN_RESULTS_CTE, RUNNERS_CTE

N_LAST = 5

# Starts or runners that a task is meant to hold while form is worked out.
FORM_ROWS = 500_000

# Starts of one horse that a task pairs with runners at a time.
SLICE_ROWS = 10_000

_DAY_ORDER = "PARTITION BY horse_id ORDER BY _d"


def form_tasks(spark: SparkSession, rows: int, most: int = FORM_ROWS) -> int | None:
    """How many tasks share ``rows`` starts or runners; None if each core has no more than ``most`` of them.

    Spark shuffles into a fixed number of tasks, whose sorts and groupings would grow with the table.
    """
    tasks = -(-rows // most)
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def spread(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` in ``tasks`` parts by ``keys``, or as they are without a number of tasks."""
    return rows.repartition(tasks, *keys) if tasks else rows


def _day_states(hist: DataFrame, runner_days: DataFrame, n: int, tasks: int | None) -> DataFrame:
    """For every horse and day of ``runner_days`` (and of the history), what its earlier days add up to.

    A day is summarised by its central rank sum and counts, its first ``n``
    central ranks newest first, and its date repeated once per start.  All of it
    is added up in one grouping over plain numbers, which needs neither a sort nor a join.
    """
    is_central = F.coalesce(F.col("central"), F.lit(False))
    rows = hist.select("horse_id", "_d", F.when(is_central, F.col("rank")).alias("_rank"), F.when(is_central, 1).alias("_central"),
                       F.lit(1).alias("_start")).unionByName(runner_days, allowMissingColumns=True)
    if n:
        # The day's first n central starts.  The row-number filter plans as a
        # group limit applied before the shuffle too, so each task sends at
        # most n rows per horse and day however many starts share that day.
        first = Window.partitionBy("horse_id", "_d").orderBy("source_pos", "rank")
        rows = rows.unionByName(hist.where(is_central).select(
            "horse_id", "_d", F.col("rank").alias("_first"), F.row_number().over(first).alias("_no")
        ).where(F.col("_no") <= n), allowMissingColumns=True)
    days = rows.groupBy("horse_id", "_d").agg(
        F.sum("_rank").alias("_rank_sum"), F.count("_rank").alias("_rank_n"),
        F.count("_central").alias("_central_n"), F.count("_start").alias("_starts"),
        *[F.max(F.when(F.col("_no") == k, F.col("_first"))).alias(f"_first_{k}") for k in range(1, n + 1)])

    before = f"{_DAY_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    lists = []
    if n:
        firsts = F.slice(F.array(*[f"_first_{k}" for k in range(1, n + 1)]), 1, F.least("_central_n", F.lit(n)).cast("int"))
        days = days.select(
            "horse_id", "_d", "_rank_sum", "_rank_n", "_central_n", F.when(F.col("_central_n") > 0, firsts).alias("_ranks"),
            F.when(F.col("_starts") > 0, F.array_repeat("_d", F.least("_starts", F.lit(n)).cast("int"))).alias("_dates"))
        for name, kind in (("_ranks", "int"), ("_dates", "date")):
            earlier = ", ".join(f"coalesce(lag({name}, {k}) IGNORE NULLS OVER ({_DAY_ORDER}), CAST(array() AS array<{kind}>))"
                                for k in range(1, n + 1))
            lists.append(F.expr(f"slice(concat({earlier}), 1, {n})").alias(f"_prev{name}"))
    return spread(days, tasks, "horse_id").select(
        "horse_id", "_d", *lists,
        F.expr(f"sum(_rank_sum) OVER ({before})").alias("_sum_before"),
        F.expr(f"sum(_rank_n) OVER ({before})").alias("_n_before"),
        F.expr(f"coalesce(sum(_central_n) OVER ({before}), 0)").alias("central_starts"),
    )


def form_features(runner_rows: DataFrame, clean_hist: DataFrame, n: int = N_LAST,
                  carry: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """Last ``n`` central ranks, career mean central rank and last ``n`` rest gaps.

    ``runner_rows`` needs ``race_id``, ``horse_id`` and ``race_date``;
    columns named in ``carry`` ride along unchanged.  ``clean_hist`` is
    the output of ``clean_history``.  Every runner keeps its row: a
    debutant gets nulls.  Ranks count central starts only; gaps count
    starts at every venue.  With ``n`` 0 only the career figures are worked out.
    ``tasks`` is the number of tasks that share the days and runners of a large table.
    """
    carry = ["race_id", "race_date"] + [c for c in (carry or []) if c not in ("race_id", "race_date", "horse_id")]
    runners = runner_rows.select("horse_id", F.col("race_date").alias("_d"), F.struct(*carry).alias("_runner"))
    hist = clean_hist.select("horse_id", F.col("race_date").alias("_d"), F.col("source_pos").cast("int"),
                             "rank", "central")
    states = _day_states(hist, runners.select("horse_id", "_d"), n, tasks)
    windowed = spread(runners, tasks, "horse_id", "_d").join(
        spread(states, tasks, "horse_id", "_d").hint("merge"), ["horse_id", "_d"]).select(
        "_d", "horse_id", "_runner",
        *[F.get("_prev_ranks", F.lit(i - 1)).alias(f"prev_rank_{i}") for i in range(1, n + 1)],
        F.when(F.col("_n_before") > 0, F.col("_sum_before") / F.col("_n_before")).alias("career_mean_rank"),
        "central_starts",
        *[F.get("_prev_dates", F.lit(i - 1)).alias(f"_h{i}") for i in range(1, n + 1)],
    )
    gaps = [F.datediff(F.col("_d"), F.col("_h1")).alias("prev_gap_1")] if n else []
    for i in range(2, n + 1):
        gaps.append(F.datediff(F.col(f"_h{i - 1}"), F.col(f"_h{i}")).alias(f"prev_gap_{i}"))
    return windowed.select(
        F.col("_runner.race_id").alias("race_id"),
        "horse_id",
        *[F.col(f"_runner.{c}").alias(c) for c in carry if c != "race_id"],
        *[f"prev_rank_{i}" for i in range(1, n + 1)],
        "career_mean_rank",
        "central_starts",
        *gaps,
    )


UNKNOWN_JOCKEY = "00000"


def jockey_form(runner_rows: DataFrame) -> DataFrame:
    """Rides, wins and top-three finishes of each runner's jockey before race day.

    Rides are summed per jockey and day and a window runs over those days, so
    a busy jockey's rides never meet in one task.  An unknown jockey has nulls.
    """
    known = runner_rows.where(F.col("jockey_id").isNotNull() & (F.col("jockey_id") != UNKNOWN_JOCKEY))
    days = known.groupBy("jockey_id", "race_date").agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(F.col("finish_rank") == 1).alias("wins"),
        F.count_if(F.col("finish_rank") < 4).alias("top3"))
    before = Window.partitionBy("jockey_id").orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.select("jockey_id", "race_date", *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"jockey_{c}") for c in ("starts", "wins", "top3")])
    return runner_rows.join(totals, ["jockey_id", "race_date"], "left").select(
        "race_id", "horse_id", "jockey_id", "race_date", "jockey_starts", "jockey_wins", "jockey_top3",
        F.when(F.col("jockey_starts") > 0, F.col("jockey_top3") / F.col("jockey_starts")).alias("jockey_top3_rate"))


def numbered_pairs(runner_rows: DataFrame, clean_hist: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Every runner with each earlier finished start of its horse, numbered by ``no`` from 0, newest first.

    A start's place among all starts of its horse follows from counts per day, and so
    does the number of starts that are no earlier than a race, which is what a runner's
    numbering leaves out.  Places are cut into slices of ``slice_rows``, and runners meet one
    slice at a time, so the pairs of a horse with very many starts spread over many tasks.
    Starts on one day are ordered by ``source_pos`` (the top row of a page is the newest).
    """
    r = runner_rows.select("race_id", "horse_id", F.col("race_date").alias("day"))
    h = clean_hist.select("horse_id", "source_pos", F.col("race_date").alias("day"), "meeting", "rank", "central")
    days = h.groupBy("horse_id", "day").agg(F.count(F.lit(1)).alias("n")).unionByName(
        r.select("horse_id", "day", F.lit(0).cast("long").alias("n")).distinct())
    days = days.groupBy("horse_id", "day").agg(F.sum("n").alias("n"))
    horse = Window.partitionBy("horse_id")
    newest_first = horse.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    days = days.select("*", F.sum("n").over(newest_first).alias("since"), F.sum("n").over(horse).alias("all")).hint("merge")
    in_day = F.row_number().over(Window.partitionBy("horse_id", "day").orderBy("source_pos"))
    starts = h.join(days, ["horse_id", "day"]).withColumn("place", F.col("since") - F.col("n") + in_day - 1).select(
        "horse_id", "source_pos", F.col("day").alias("history_date"), "meeting", "rank", "central", "place",
        F.floor(F.col("place") / slice_rows).alias("slice"))
    reached = F.sequence(F.floor(F.col("since") / slice_rows), F.floor((F.col("all") - 1) / slice_rows))
    runners = r.join(days, ["horse_id", "day"]).where(F.col("since") < F.col("all")).select(
        "race_id", "horse_id", "since", F.explode(reached).alias("slice"))
    return runners.join(starts.hint("merge"), ["horse_id", "slice"]).where(F.col("place") >= F.col("since")).withColumn(
        "no", (F.col("place") - F.col("since")).cast("int"))


def prior_starts(runner_rows: DataFrame, clean_hist: DataFrame) -> DataFrame:
    """Every earlier finished start of each runner's horse, as explicit pairs.

    Runners without an earlier start give no rows.
    """
    return numbered_pairs(runner_rows, clean_hist).select(
        "race_id", "horse_id", "source_pos", "history_date", "meeting", "rank", "central")


def start_sequence(runner_rows: DataFrame, clean_hist: DataFrame) -> DataFrame:
    """Each runner's earlier starts numbered from 0, newest first."""
    return numbered_pairs(runner_rows, clean_hist).select("race_id", "horse_id", "source_pos", "history_date", "no")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), written in the plain pair form.

_PAIRS_CTE = """
pairs AS (
  SELECT r.race_id, r.horse_id, r.race_date, h.source_pos, h.race_date AS history_date,
         h.meeting, h.rank, h.central
  FROM runners r JOIN clean_history h ON h.horse_id = r.horse_id AND h.race_date < r.race_date
),
seq AS (
  SELECT *,
    row_number() OVER (PARTITION BY race_id, horse_id ORDER BY history_date DESC, source_pos) AS n_all,
    CASE WHEN central THEN row_number() OVER (PARTITION BY race_id, horse_id, central
                                              ORDER BY history_date DESC, source_pos) END AS n_c
  FROM pairs
),
agg AS (
  SELECT race_id, horse_id,
    max(CASE WHEN n_c = 1 THEN rank END) AS r1, max(CASE WHEN n_c = 2 THEN rank END) AS r2,
    max(CASE WHEN n_c = 3 THEN rank END) AS r3, max(CASE WHEN n_c = 4 THEN rank END) AS r4,
    max(CASE WHEN n_c = 5 THEN rank END) AS r5,
    avg(CASE WHEN central THEN rank END) AS career_mean_rank,
    count(CASE WHEN central THEN 1 END) AS central_starts,
    max(CASE WHEN n_all = 1 THEN history_date END) AS d1, max(CASE WHEN n_all = 2 THEN history_date END) AS d2,
    max(CASE WHEN n_all = 3 THEN history_date END) AS d3, max(CASE WHEN n_all = 4 THEN history_date END) AS d4,
    max(CASE WHEN n_all = 5 THEN history_date END) AS d5
  FROM seq GROUP BY race_id, horse_id
),
form AS (
  SELECT r.race_id, r.horse_id, r.race_date,
    CAST(a.r1 AS INTEGER) AS prev_rank_1, CAST(a.r2 AS INTEGER) AS prev_rank_2,
    CAST(a.r3 AS INTEGER) AS prev_rank_3, CAST(a.r4 AS INTEGER) AS prev_rank_4,
    CAST(a.r5 AS INTEGER) AS prev_rank_5,
    a.career_mean_rank, coalesce(a.central_starts, 0) AS central_starts,
    CAST(date_diff('day', a.d1, r.race_date) AS INTEGER) AS prev_gap_1,
    CAST(date_diff('day', a.d2, a.d1) AS INTEGER) AS prev_gap_2,
    CAST(date_diff('day', a.d3, a.d2) AS INTEGER) AS prev_gap_3,
    CAST(date_diff('day', a.d4, a.d3) AS INTEGER) AS prev_gap_4,
    CAST(date_diff('day', a.d5, a.d4) AS INTEGER) AS prev_gap_5
  FROM runners r LEFT JOIN agg a USING (race_id, horse_id)
)"""

FORM_CTES = f"{CLEAN_RESULTS_CTE}, {CLEAN_INFO_CTE}, {CLEAN_HISTORY_CTE}, {RUNNERS_CTE}, {_PAIRS_CTE}"

FORM_FEATURES_SQL = f"""WITH {FORM_CTES}
SELECT race_id, horse_id, race_date, prev_rank_1, prev_rank_2, prev_rank_3, prev_rank_4, prev_rank_5,
  career_mean_rank, prev_gap_1, prev_gap_2, prev_gap_3, prev_gap_4, prev_gap_5 FROM form"""

LAST_CENTRAL_RANKS_SQL = f"""WITH {FORM_CTES}
SELECT race_id, horse_id, prev_rank_1, prev_rank_2, prev_rank_3, prev_rank_4, prev_rank_5 FROM form"""

LAST_START_GAPS_SQL = f"""WITH {FORM_CTES}
SELECT race_id, horse_id, prev_gap_1, prev_gap_2, prev_gap_3, prev_gap_4, prev_gap_5 FROM form"""

CAREER_MEAN_RANK_SQL = f"""WITH {FORM_CTES}
SELECT race_id, horse_id, CAST(central_starts AS BIGINT) AS central_starts, career_mean_rank FROM form"""

PRIOR_STARTS_SQL = f"""WITH {FORM_CTES}
SELECT race_id, horse_id, source_pos, history_date, meeting, rank, central FROM pairs"""

START_SEQUENCE_SQL = f"""WITH {FORM_CTES}
SELECT race_id, horse_id, source_pos, history_date, CAST(n_all - 1 AS INTEGER) AS no FROM seq"""


JOCKEY_FORM_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {CLEAN_INFO_CTE}, {RUNNERS_CTE},
known AS (SELECT * FROM runners WHERE jockey_id IS NOT NULL AND jockey_id <> '00000'),
record AS (
  SELECT race_id, horse_id,
    count(*) OVER earlier AS starts, count(*) FILTER (finish_rank = 1) OVER earlier AS wins,
    count(*) FILTER (finish_rank < 4) OVER earlier AS top3
  FROM known
  WINDOW earlier AS (PARTITION BY jockey_id ORDER BY race_date
                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT r.race_id, r.horse_id, r.jockey_id, r.race_date, k.starts AS jockey_starts, k.wins AS jockey_wins,
  k.top3 AS jockey_top3, CASE WHEN k.starts > 0 THEN k.top3 / k.starts END AS jockey_top3_rate
FROM runners r LEFT JOIN record k USING (race_id, horse_id)"""

"""Point-in-time form features against a direct computation on rows built here.

The histories are random but small, with the cases that matter: starts
on the race day itself (never counted), several starts on one day
(ordered by page position), starts at local venues (gaps count them,
ranks do not), horses without history and careers longer than five
starts.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from statistics import mean

from paddock.operators import form
from paddock.plans import cleaning, features

N = 5


def _history(rng: random.Random, horses: list[str]):
    rows = []
    for horse in horses:
        n = rng.choice([0, 1, 3, 6, 9])
        days = sorted(rng.sample(range(0, 40), k=n), reverse=True)
        for pos, day in enumerate(days):
            # Some starts share a day with the previous one.
            if pos > 0 and rng.random() < 0.25:
                day = days[pos - 1]
            rows.append((horse, pos, dt.date(2024, 1, 1) + dt.timedelta(days=day),
                         rng.randint(1, 16), rng.random() < 0.7))
    return rows


def _runners(rng: random.Random, horses: list[str], history):
    rows = []
    for i, horse in enumerate(horses):
        own = [h for h in history if h[0] == horse]
        dates = [h[2] for h in own] + [dt.date(2024, 3, 1)]
        for j in range(2):
            # Race on a history date (same-day starts excluded) or on a fresh date.
            rows.append((f"r{i}-{j}", horse, rng.choice(dates)))
    return rows


def _expected(runner, history):
    race_id, horse, day = runner
    prior = sorted((h for h in history if h[0] == horse and h[2] < day), key=lambda h: (-h[2].toordinal(), h[1]))
    ranks = [h[3] for h in prior if h[4]]
    dates = [day] + [h[2] for h in prior]
    gaps = [(dates[i - 1] - dates[i]).days if i < len(dates) else None for i in range(1, N + 1)]
    return ((race_id, horse)
            + tuple(ranks[i] if i < len(ranks) else None for i in range(N))
            + (mean(ranks) if ranks else None, len(ranks))
            + tuple(gaps))


def test_form_features_equal_direct_computation(spark):
    rng = random.Random(11)
    horses = [f"h{i:03d}" for i in range(40)]
    history = _history(rng, horses)
    runners = _runners(rng, horses, history)
    hist_df = spark.createDataFrame(history, "horse_id string, source_pos int, race_date date, rank int, central boolean")
    run_df = spark.createDataFrame(runners, "race_id string, horse_id string, race_date date")
    got = form.form_features(run_df, hist_df).collect()
    cols = (["race_id", "horse_id"] + [f"prev_rank_{i}" for i in range(1, N + 1)]
            + ["career_mean_rank", "central_starts"] + [f"prev_gap_{i}" for i in range(1, N + 1)])
    got_rows = sorted(tuple(r[c] for c in cols) for r in got)
    want = sorted(_expected(r, history) for r in runners)
    assert len(got_rows) == len(runners)
    for g, w in zip(got_rows, want):
        assert g[:7] == w[:7] and g[8:] == w[8:], (g, w)
        assert (g[7] is None and w[7] is None) or abs(g[7] - w[7]) < 1e-9, (g, w)


def test_hot_horse_with_many_starts_per_day(spark):
    """One horse ID holds most rows, dozens of them on the same days (a placeholder ID, say)."""
    rng = random.Random(3)
    horses = [f"h{i:03d}" for i in range(10)]
    history = _history(rng, horses)
    for pos in range(400):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.choice([2, 5, 5, 9, 20]))
        history.append(("h-placeholder", pos, day, rng.randint(1, 16), rng.random() < 0.5))
    runners = _runners(rng, horses + ["h-placeholder"], history)
    runners += [(f"p{j}", "h-placeholder", dt.date(2024, 1, 1) + dt.timedelta(days=d))
                for j, d in enumerate([5, 6, 9, 21, 21, 0])]
    hist_df = spark.createDataFrame(history, "horse_id string, source_pos int, race_date date, rank int, central boolean")
    run_df = spark.createDataFrame(runners, "race_id string, horse_id string, race_date date")
    got = form.form_features(run_df, hist_df).collect()
    cols = (["race_id", "horse_id"] + [f"prev_rank_{i}" for i in range(1, N + 1)]
            + ["career_mean_rank", "central_starts"] + [f"prev_gap_{i}" for i in range(1, N + 1)])
    got_rows = sorted(tuple(r[c] for c in cols) for r in got)
    want = sorted(_expected(r, history) for r in runners)
    assert len(got_rows) == len(runners)
    for g, w in zip(got_rows, want):
        assert g[:7] == w[:7] and g[8:] == w[8:], (g, w)
        assert (g[7] is None and w[7] is None) or abs(g[7] - w[7]) < 1e-9, (g, w)


def test_prior_starts_pairs_are_strictly_earlier(spark):
    rng = random.Random(5)
    horses = [f"h{i:03d}" for i in range(15)]
    history = _history(rng, horses)
    runners = _runners(rng, horses, history)
    with_meeting = [h + ("3中山6" if h[4] else "大井",) for h in history]
    hist_df = spark.createDataFrame(
        with_meeting, "horse_id string, source_pos int, race_date date, rank int, central boolean, meeting string")
    run_df = spark.createDataFrame(runners, "race_id string, horse_id string, race_date date")
    pairs = form.prior_starts(run_df, hist_df).collect()
    want = sum(1 for r in runners for h in history if h[0] == r[1] and h[2] < r[2])
    assert len(pairs) == want


def test_starts_of_a_very_busy_horse_are_numbered_over_many_slices(spark):
    """A horse ID made up for half of all rows: pairs and numbers equal the plain join, and no slice holds more than its share."""
    rng = random.Random(6)
    horses = [f"h{i}" for i in range(12)]
    history = _history(rng, horses) + [("busy", i, dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(30)), 1, True) for i in range(90)]
    runners = _runners(rng, [*horses, "busy"], history) + [("late", "busy", dt.date(2025, 1, 1)), ("first", "busy", dt.date(2023, 1, 1))]
    hist_df = spark.createDataFrame([(*h, "x") for h in history], "horse_id string, source_pos int, race_date date, rank int, central boolean, meeting string")
    run_df = spark.createDataFrame(runners, "race_id string, horse_id string, race_date date")
    pairs = form.numbered_pairs(run_df, hist_df, slice_rows=7).collect()
    want = set()
    for race, horse, day in runners:
        earlier = sorted((h for h in history if h[0] == horse and h[2] < day), key=lambda h: (-h[2].toordinal(), h[1]))
        want |= {(race, horse, h[1], h[2], no) for no, h in enumerate(earlier)}
    assert {(r.race_id, r.horse_id, r.source_pos, r.history_date, r.no) for r in pairs} == want and len(pairs) == len(want)
    starts = {(r.horse_id, r.slice, r.source_pos) for r in pairs}
    assert max(Counter(s[:2] for s in starts).values()) == 7 and len({s[1] for s in starts if s[0] == "busy"}) == 13


def test_history_and_runners_are_never_broadcast(spark):
    """However small Spark takes them for; these rows, made up here, are small enough for any guess."""
    history = spark.createDataFrame([("h", 0, dt.date(2024, 1, 1), "1東京1", 3, True)],
                                    "horse_id string, source_pos int, race_date date, meeting string, rank int, central boolean")
    runners = spark.createDataFrame([("r", "h", dt.date(2024, 3, 1))], "race_id string, horse_id string, race_date date")
    for found in (form.start_sequence(runners, history), form.form_features(runners, history),
                  form.form_features(runners, history).select("race_id", "career_mean_rank")):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_large_tables_are_shared_by_as_many_tasks_as_their_rows_need(spark, small_dir, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    assert [form.form_tasks(spark, n, 10) for n in (0, 10 * cores, 10 * cores + 1, 995)] == [None, None, cores + 1, 100]
    for job in (features.career_mean_rank, features.form_features):
        want = sorted(job(spark, small_dir).collect(), key=str)
        with monkeypatch.context() as patch:
            patch.setattr(features, "_tasks", lambda *_: 11)
            found = job(spark, small_dir)
            assert found.rdd.getNumPartitions() == 11 and sorted(found.collect(), key=str) == want


def test_career_figures_do_not_need_the_last_starts(spark):
    rng = random.Random(8)
    horses = [f"h{i}" for i in range(20)]
    history = _history(rng, horses)
    hist_df = spark.createDataFrame(history, "horse_id string, source_pos int, race_date date, rank int, central boolean")
    run_df = spark.createDataFrame(_runners(rng, horses, history), "race_id string, horse_id string, race_date date")
    career = form.form_features(run_df, hist_df, n=0)
    assert career.columns == ["race_id", "horse_id", "race_date", "career_mean_rank", "central_starts"]
    assert sorted(career.collect(), key=str) == sorted(form.form_features(run_df, hist_df).select(career.columns).collect(), key=str)


def test_runners_are_not_broadcast_to_meet_their_race(spark, small_dir, capsys):
    """Spark takes typed results for small, and would join all of them in the task that holds race info."""
    cleaning.cleaned_runners(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_form_is_shared_by_whole_rounds_of_cores(spark, small_dir, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    for found, want in ((None, None), (cores + 1, 2 * cores), (3 * cores, 3 * cores)):
        monkeypatch.setattr(form, "form_tasks", lambda *_, found=found: found)
        assert features._tasks(spark, small_dir) == want

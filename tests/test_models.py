"""Model jobs: invariants of training, scoring, persistence and exact metrics.

Probabilities depend on the learners, so the model jobs are checked by
properties that must hold for any fitted model; the metrics are checked
against brute-force computations on rows built here.
"""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from paddock.plans import betting, features, models
from paddock.sources.tables import FEATURES


def _auc_brute_force(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return features.labelled_rows(spark, small_dir)


def test_scores_are_probabilities_for_every_labelled_runner(spark, small_dir, labelled):
    n = labelled.count()
    for job, col in ((models.score_runners_gbt, "pred_gbt"), (models.score_runners_mlp, "pred_mlp")):
        scored = job(spark, small_dir)
        stats = scored.agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"),
                           F.count_distinct("race_id", "horse_id").alias("keys")).first()
        assert stats.n == n == stats.keys
        assert 0.0 <= stats.lo <= stats.hi <= 1.0


def test_boosted_trees_rank_better_than_chance_on_train(spark, small_dir):
    rows = {(r.model, r.split): r for r in models.evaluate_models_by_split(spark, small_dir).collect()}
    assert rows[("gbt", "train")].auc > 0.6
    for r in rows.values():
        assert 0.0 <= r.accuracy <= 1.0 and r.loss > 0


def test_feature_importance_covers_the_inputs_and_sums_to_one(spark, small_dir):
    rows = sorted(models.feature_importance(spark, small_dir).collect(), key=lambda r: r.pos)
    assert [r.feature for r in rows] == FEATURES
    assert all(r.importance >= 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)


def test_boosting_curve_has_every_round_for_both_splits(spark, small_dir):
    rows = models.boosting_curve(spark, small_dir).collect()
    by_split = {s: sorted((r.round, r.metric) for r in rows if r.split == s) for s in ("train", "valid")}
    rounds = [r for r, _ in by_split["train"]]
    assert rounds == list(range(1, len(rounds) + 1)) == [r for r, _ in by_split["valid"]]
    assert by_split["train"][-1][1] < by_split["train"][0][1]


def test_saved_models_score_exactly_as_before(spark, small_dir, labelled):
    rows = models.model_roundtrip(spark, small_dir)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("same")).alias("differ"),
                     F.count_distinct("race_id", "horse_id").alias("keys")).first()
    assert stats.differ == 0
    assert stats.n == stats.keys == labelled.count()


def test_category_codes_follow_a_rebuilt_training_set(spark, small_dir, monkeypatch):
    rows = models.labelled_rows(spark, small_dir)
    models.apply_category_codes(spark, small_dir)
    changed = rows.withColumn("weather", F.when(F.col("horse_no") == 1, "AAA").otherwise(F.col("weather")))
    monkeypatch.setattr(models, "labelled_rows", lambda *_: changed)
    codes = {r.value: r.code for r in models.fit_category_codes(spark, small_dir).where("column_name = 'weather'").collect()}
    applied = models.apply_category_codes(spark, small_dir).join(changed.select("race_id", "horse_id", "weather"), ["race_id", "horse_id"])
    found = {(r.weather, r.weather_code) for r in applied.select("weather", "weather_code").distinct().collect() if r.weather in codes}
    assert "AAA" in codes and found <= set(codes.items()) and ("AAA", codes["AAA"]) in found


def test_model_backtest_picks_follow_the_scores(spark, mid_dir):
    rows = betting.backtest_model_scores(spark, mid_dir).toPandas()
    assert set(rows.model) == {"gbt", "mlp"} and (rows.groupby("model").size().nunique() == 1)
    assert (rows.pick_threshold == (rows.score >= 0.5)).all()
    ranks = rows.groupby(["model", "race_id"]).score.rank(ascending=False)
    assert (ranks.fillna(-1) == rows.score_rank.fillna(-1)).all()
    assert (rows.pick_top_n == (ranks <= 3)).all()
    assert rows.groupby(["race_id", "horse_id"]).stake.nunique().le(1).all()

"""The learners that train in one stage, on small rows made up here, against plain versions."""

from __future__ import annotations

import itertools
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from paddock.operators import models as M
from paddock.plans import features, models

RATE, LEAST = 0.1, 5


@pytest.fixture(scope="module")
def runners():
    draw = np.random.default_rng(5)
    x = draw.integers(0, 12, (240, 3)).astype(float)
    y = (x[:, 0] + 3 * (x[:, 1] > 6) + draw.normal(0, 3, 240) > 8).astype(int)
    return x, y, np.arange(240) % 4 == 0


@pytest.fixture(scope="module")
def frame(spark, runners):
    rows = [(i, x.tolist(), int(y), bool(v)) for i, (x, y, v) in enumerate(zip(*runners, strict=True))]
    return spark.createDataFrame(rows, "row_order int, features array<double>, y int, valid boolean").repartition(5).persist()


def test_rows_are_dealt_out_by_their_number(spark):
    rows = spark.range(1000).select(F.col("id").alias("race_id"), F.col("id").alias("horse_id"))
    dealt = M.dealt_out(rows, 50)
    assert dealt.rdd.getNumPartitions() == 20 and sorted(dealt.collect()) == sorted(rows.collect())
    assert M.dealt_out(rows, 1000) is rows


def test_trees_get_tasks_for_whole_rounds_of_cores(spark):
    """One task more than there are cores would keep all others waiting in every round."""
    rows = spark.range(1000).select(F.col("id").alias("race_id"), F.col("id").alias("horse_id"))
    cores = spark.sparkContext.defaultParallelism
    dealt = M.dealt_out(rows, 1000 // cores - 1)
    assert dealt.rdd.getNumPartitions() == 2 * cores and sorted(dealt.collect()) == sorted(rows.collect())


def test_the_network_gets_equal_tasks_for_every_core(spark):
    """A table in one file is one task, which training would wait for at every step."""
    rows = spark.range(0, 1000, 1, 1).select(F.col("id").alias("race_id"), F.col("id").alias("horse_id"))
    cores = spark.sparkContext.defaultParallelism
    dealt = M.even_tasks(rows, 500)
    assert dealt.rdd.getNumPartitions() == cores and sorted(dealt.collect()) == sorted(rows.collect())
    assert M.even_tasks(rows, 900 // cores).rdd.getNumPartitions() == 2 * cores
    assert M.even_tasks(rows, 1000) is rows


def test_scoring_with_both_models_reads_the_training_set_for_its_name_once(spark, small_dir, monkeypatch):
    found, digest = [], models.training_digest
    monkeypatch.setattr(models, "training_digest", lambda *args: found.append(args) or digest(*args))
    assert models.model_roundtrip(spark, small_dir).where("not same").count() == 0
    assert len(found) == 1

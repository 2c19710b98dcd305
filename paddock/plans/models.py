"""Model jobs: category codes, training, scoring, evaluation and persistence.

Models are stored per dataset and training set under ``models/<name>``: the
category encoder, the boosted-tree pipeline and the network pipeline.  The
training jobs always fit and overwrite; every other job loads the stored
models, fitting them first only when none are stored for the training set as
it stands.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators import boosting, metrics, network
from paddock.operators import models as M
from paddock.plans.features import TRAINING_SET_SQL, labelled_rows
from paddock.session import dataset_dir
from paddock.sources.store import committed, write_table
from paddock.sources.tables import CATEGORIES, FEATURES
from paddock.sources.versions import append_rows, current_table

MODEL_NAME = "top3"


def training_digest(spark: SparkSession, base: str) -> str:
    """Names the training set by its rows, so a model is never used for one that was rebuilt with others."""
    rows = labelled_rows(spark, base)
    found = rows.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("sum")).first()
    return f"{found.n}-{found.sum or 0}"


def _path(spark: SparkSession, base: str, name: str, part: str, digest: str | None = None) -> str:
    """Where a part of a model is stored; working out the ``digest`` reads the whole training set."""
    return dataset_dir(spark, base, "models", name, digest or training_digest(spark, base), part)


def _saved(spark: SparkSession, path: str) -> bool:
    return committed(spark, f"{path}/metadata")


def fitted_encoder(spark: SparkSession, base: str, name: str = MODEL_NAME, digest: str | None = None) -> StringIndexerModel:
    """The encoder of the training set as it stands now, stored beside the models.

    It is fitted on every call, so it can't fall behind a rebuilt training
    set; a stored model keeps the encoder that it was trained with.
    """
    encoder = M.fit_encoder(labelled_rows(spark, base).where(F.col("split") == "train"))
    encoder.write().overwrite().save(_path(spark, base, name, "encoder", digest))
    return encoder


def fit_gbt(spark: SparkSession, base: str, name: str = MODEL_NAME, digest: str | None = None) -> PipelineModel:
    digest = digest or training_digest(spark, base)
    model = M.train_gbt(labelled_rows(spark, base), fitted_encoder(spark, base, name, digest))
    model.write().overwrite().save(_path(spark, base, name, "gbt", digest))
    write_table(boosting_curve_of(spark, base, model), _path(spark, base, name, "gbt_curve", digest))
    return model


def fit_mlp(spark: SparkSession, base: str, name: str = MODEL_NAME, digest: str | None = None) -> PipelineModel:
    digest = digest or training_digest(spark, base)
    model = M.train_mlp(labelled_rows(spark, base), fitted_encoder(spark, base, name, digest))
    model.write().overwrite().save(_path(spark, base, name, "mlp", digest))
    return model


def gbt_model(spark: SparkSession, base: str, name: str = MODEL_NAME, digest: str | None = None) -> PipelineModel:
    digest = digest or training_digest(spark, base)
    path = _path(spark, base, name, "gbt", digest)
    return PipelineModel.load(path) if _saved(spark, path) else fit_gbt(spark, base, name, digest)


def mlp_model(spark: SparkSession, base: str, name: str = MODEL_NAME, digest: str | None = None) -> PipelineModel:
    digest = digest or training_digest(spark, base)
    path = _path(spark, base, name, "mlp", digest)
    return PipelineModel.load(path) if _saved(spark, path) else fit_mlp(spark, base, name, digest)


def both_models(spark: SparkSession, base: str) -> tuple[PipelineModel, PipelineModel]:
    """The stored boosted trees and network of the training set as it stands."""
    digest = training_digest(spark, base)
    return gbt_model(spark, base, digest=digest), mlp_model(spark, base, digest=digest)


# ---------------------------------------------------------------------------
# Encoding.

def fit_category_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes 0..K-1 of each category's train-split values in sorted text order.

    Computed from the data: distinct train values per column, numbered
    by a window per column (four small groups, one per category).
    """
    train = labelled_rows(spark, base).where(F.col("split") == "train")
    values = train.unpivot([], CATEGORIES, "column_name", "value").where(
        F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return values.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_category_codes(spark: SparkSession, base: str) -> DataFrame:
    """The four category inputs of every labelled runner as fitted codes."""
    coded = fitted_encoder(spark, base).transform(labelled_rows(spark, base))
    return coded.select("race_id", "horse_id",
                        *[F.col(M.CODE[c]).cast("int").alias(M.CODE[c]) for c in CATEGORIES])


def feature_vector(spark: SparkSession, base: str) -> DataFrame:
    """The 24 inputs of every labelled runner as one array of doubles, nulls kept."""
    coded = fitted_encoder(spark, base).transform(labelled_rows(spark, base))
    values = [F.col(M.CODE.get(c, c)).cast("double") for c in FEATURES]
    return coded.select("race_id", "horse_id", F.array(*values).alias("features"), "y", "split")


# ---------------------------------------------------------------------------
# Training and evaluation.

def _by_split(scored: DataFrame, score: str) -> DataFrame:
    return metrics.auc_by_group(scored.select("split", "y", F.col(score).alias("score")))


def train_gbt_top3(spark: SparkSession, base: str) -> DataFrame:
    """Fit the boosted trees, store them with their validation curve, report AUC per split."""
    model = fit_gbt(spark, base)
    scored = M.score(model, labelled_rows(spark, base), "pred_gbt")
    return _by_split(scored, "pred_gbt").select("split", "rows", "positives", "auc")


def train_mlp_top3(spark: SparkSession, base: str) -> DataFrame:
    """Fit the network on standardised inputs, store it, report loss and accuracy per split."""
    model = fit_mlp(spark, base)
    scored = M.score(model, labelled_rows(spark, base), "pred_mlp")
    return metrics.loss_and_accuracy(scored, prob="pred_mlp").select("split", "rows", "loss", "accuracy")


def score_runners_gbt(spark: SparkSession, base: str) -> DataFrame:
    """Top-three probability of every labelled runner from the stored boosted trees."""
    return M.score(gbt_model(spark, base), labelled_rows(spark, base), "pred_gbt").select(
        "race_id", "horse_id", "y", "split", "pred_gbt")


def score_runners_mlp(spark: SparkSession, base: str) -> DataFrame:
    """Top-three probability of every labelled runner from the stored network."""
    return M.score(mlp_model(spark, base), labelled_rows(spark, base), "pred_mlp").select(
        "race_id", "horse_id", "y", "split", "pred_mlp")


def evaluate_models_by_split(spark: SparkSession, base: str) -> DataFrame:
    """AUC, loss and accuracy of both stored models on every split."""
    rows = labelled_rows(spark, base)
    out = None
    for name, model in zip(("gbt", "mlp"), both_models(spark, base), strict=True):
        scored = M.score(model, rows, "p").select("split", "y", "p")
        auc = metrics.auc_by_group(scored.withColumnRenamed("p", "score"))
        la = metrics.loss_and_accuracy(scored, prob="p").drop("rows")
        part = auc.join(la, "split").select(F.lit(name).alias("model"), "split", "rows", "positives",
                                            "auc", "loss", "accuracy")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Learners that train in one stage.

def _together(spark: SparkSession, base: str, encoder: StringIndexerModel) -> DataFrame:
    """Train and valid runners with their 24 inputs as an array, as these learners take them."""
    rows = labelled_rows(spark, base).where(F.col("split").isin("train", "valid"))
    return M.inputs_of(rows, encoder).select(
        F.xxhash64("race_id", "horse_id").alias("row_order"), "features", "y", (F.col("split") == "valid").alias("valid"))


def boosted_rounds(spark: SparkSession, base: str, most: int = 10_000, patience: int = 1_000,
                   at_a_time: int = 1_000, name: str = MODEL_NAME) -> DataFrame:
    """Every round of boosted trees until the validation AUC has not risen for ``patience`` rounds.

    Rounds are stored ``at_a_time``, so a run that was interrupted goes on after the last ones.
    """
    encoder = fitted_encoder(spark, base, name)
    rows = _together(spark, base, encoder).persist()
    categories = {FEATURES.index(c) for c in CATEGORIES}
    edges = boosting.bin_edges(rows.where(~F.col("valid")), "features", len(FEATURES), categories)
    path = _path(spark, base, name, "boosted_rounds")
    schema = spark.createDataFrame([], boosting.ROUND).schema
    try:
        while True:
            stored = current_table(spark, path, schema)
            earlier = [] if stored is None else stored.orderBy("round").collect()
            best = best_round(earlier)
            if earlier and (len(earlier) >= most or len(earlier) - best >= patience):
                break
            append_rows(boosting.boost(rows, edges, categories, earlier, min(at_a_time, most - len(earlier)), patience,
                                       M.GBT_STEP, M.GBT_MIN_LEAF), path)
    finally:
        rows.unpersist()
    model = _path(spark, base, name, "boosted")
    write_table(stored.where(F.col("round") <= best), f"{model}/trees")
    write_table(spark.createDataFrame([(i, cut) for i, cut in enumerate(edges)], "input int, edges array<double>"), f"{model}/edges")
    return stored.withColumn("kept", F.col("round") == best)


def best_round(rounds: list) -> int:
    """The first round of the highest validation AUC; 1 if no round has one."""
    scored = [r for r in rounds if r.valid_auc is not None]
    return min(scored, key=lambda r: (-r.valid_auc, r.round)).round if scored else 1


def gbt_auc_rounds(spark: SparkSession, base: str) -> DataFrame:
    """AUC on both splits after every boosting round, and which round the stored model ends with."""
    return boosted_rounds(spark, base).select("round", "train_auc", "valid_auc", "kept")


def boosted_chances(spark: SparkSession, base: str, rows: DataFrame, column: str = "pred_boosted",
                    name: str = MODEL_NAME) -> DataFrame:
    """``rows`` of the training set's form with the stored boosted trees' top-three probability."""
    model = _path(spark, base, name, "boosted")
    trees = spark.read.parquet(f"{model}/trees").orderBy("round").collect()
    edges = [r.edges for r in spark.read.parquet(f"{model}/edges").orderBy("input").collect()]
    encoder = StringIndexerModel.load(_path(spark, base, name, "encoder"))
    return M.inputs_of(rows, encoder).withColumn(column, boosting.top3_chance(F.col("features"), edges, trees)).select(
        *rows.columns, column)


def mlp_epoch_log(spark: SparkSession, base: str, name: str = MODEL_NAME) -> DataFrame:
    """Train the normalised network and store it; loss and accuracy on both splits after every epoch."""
    rows = _together(spark, base, fitted_encoder(spark, base, name))
    path = _path(spark, base, name, "network")
    write_table(network.train_network(rows, seed=M.SEED), path)
    return spark.read.schema(network.EPOCH).parquet(path).select("epoch", "split", "rows", "loss", "accuracy")


def network_chances(spark: SparkSession, base: str, rows: DataFrame, column: str = "pred_network",
                    name: str = MODEL_NAME) -> DataFrame:
    """``rows`` of the training set's form with the stored network's top-three probability."""
    last = spark.read.parquet(_path(spark, base, name, "network")).where(F.col("weights").isNotNull()).first()
    net = network.Network(len(FEATURES), network.UNITS, last.weights)
    encoder = StringIndexerModel.load(_path(spark, base, name, "encoder"))
    chance = network.top3_chance(F.col("features"), net, last["mean"], last["variance"])
    return M.inputs_of(rows, encoder).withColumn(column, chance).select(*rows.columns, column)


# ---------------------------------------------------------------------------
# What the stored trees show.

def boosting_curve_of(spark: SparkSession, base: str, model: PipelineModel) -> DataFrame:
    """Log loss on the train and valid splits after each boosting round.

    ``evaluateEachIteration`` computes every round's loss in one pass
    over the data.  MLlib's logistic loss is twice the usual log loss
    (it is written for labels of -1 and +1), so it is halved here.
    """
    trees = M.gbt_stage(model)
    prep = PipelineModel(stages=model.stages[:-1])
    rows = []
    for split in ("train", "valid"):
        data = prep.transform(labelled_rows(spark, base).where(F.col("split") == split)).select(
            "features", F.col("y").cast("double").alias("label"))
        for i, loss in enumerate(trees.evaluateEachIteration(data), start=1):
            rows.append((i, split, float(loss) / 2.0))
    return spark.createDataFrame(rows, "round int, split string, metric double")


def boosting_curve(spark: SparkSession, base: str) -> DataFrame:
    """Train and validation log loss of the stored boosted trees after each round."""
    path = _path(spark, base, MODEL_NAME, "gbt_curve")
    if not committed(spark, path):
        write_table(boosting_curve_of(spark, base, gbt_model(spark, base)), path)
    return spark.read.parquet(path)


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Share of total split gain of each of the 24 inputs in the stored boosted trees."""
    weights = M.gbt_stage(gbt_model(spark, base)).featureImportances.toArray().tolist()
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(FEATURES, weights))]
    return spark.createDataFrame(rows, "pos int, feature string, importance double")


def model_roundtrip(spark: SparkSession, base: str, name: str = "roundtrip") -> DataFrame:
    """Save encoder and both models under ``name``, load them back and compare scores."""
    digest = training_digest(spark, base)
    gbt, mlp = gbt_model(spark, base, digest=digest), mlp_model(spark, base, digest=digest)
    encoder_path, gbt_path, mlp_path = (_path(spark, base, name, part, digest) for part in ("encoder", "gbt", "mlp"))
    gbt.stages[0].write().overwrite().save(encoder_path)
    gbt.write().overwrite().save(gbt_path)
    mlp.write().overwrite().save(mlp_path)
    scored = labelled_rows(spark, base).select("race_id", "horse_id", *FEATURES)
    for model, column in ((gbt, "g0"), (mlp, "m0"), (PipelineModel.load(gbt_path), "pred_gbt"), (PipelineModel.load(mlp_path), "pred_mlp")):
        scored = M.score(model, scored, column)
    return scored.select("race_id", "horse_id", "pred_gbt", "pred_mlp",
                         ((F.col("pred_gbt") == F.col("g0")) & (F.col("pred_mlp") == F.col("m0"))).alias("same"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the encoding steps.

_CODES_CTE = f"""ts AS ({TRAINING_SET_SQL}),
lab AS (SELECT * FROM ts WHERE split IS NOT NULL),
vals AS (
  SELECT DISTINCT 'weather' AS column_name, weather AS value FROM lab WHERE split = 'train' AND weather IS NOT NULL
  UNION SELECT DISTINCT 'surface', surface FROM lab WHERE split = 'train' AND surface IS NOT NULL
  UNION SELECT DISTINCT 'going', going FROM lab WHERE split = 'train' AND going IS NOT NULL
  UNION SELECT DISTINCT 'sex', sex FROM lab WHERE split = 'train' AND sex IS NOT NULL
),
codes AS (SELECT column_name, value,
                 CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
          FROM vals),
k AS (SELECT column_name, CAST(count(*) AS INTEGER) AS n FROM codes GROUP BY column_name),
coded AS (
  SELECT lab.*,
    coalesce((SELECT code FROM codes WHERE column_name = 'weather' AND value = lab.weather),
             (SELECT coalesce(max(n), 0) FROM k WHERE column_name = 'weather')) AS weather_code,
    coalesce((SELECT code FROM codes WHERE column_name = 'surface' AND value = lab.surface),
             (SELECT coalesce(max(n), 0) FROM k WHERE column_name = 'surface')) AS surface_code,
    coalesce((SELECT code FROM codes WHERE column_name = 'going' AND value = lab.going),
             (SELECT coalesce(max(n), 0) FROM k WHERE column_name = 'going')) AS going_code,
    coalesce((SELECT code FROM codes WHERE column_name = 'sex' AND value = lab.sex),
             (SELECT coalesce(max(n), 0) FROM k WHERE column_name = 'sex')) AS sex_code
  FROM lab
)"""

FIT_CATEGORY_CODES_SQL = f"WITH {_CODES_CTE} SELECT column_name, value, code FROM codes"

APPLY_CATEGORY_CODES_SQL = f"""WITH {_CODES_CTE}
SELECT race_id, horse_id, CAST(weather_code AS INTEGER) AS weather_code, CAST(surface_code AS INTEGER) AS surface_code,
  CAST(going_code AS INTEGER) AS going_code, CAST(sex_code AS INTEGER) AS sex_code FROM coded"""

FEATURE_VECTOR_SQL = f"""WITH {_CODES_CTE}
SELECT race_id, horse_id, [CAST(bracket_no AS DOUBLE), CAST(horse_no AS DOUBLE), CAST(carried_weight AS DOUBLE),
  CAST(win_odds AS DOUBLE), CAST(popularity AS DOUBLE), CAST(distance AS DOUBLE), CAST(weather_code AS DOUBLE),
  CAST(surface_code AS DOUBLE), CAST(going_code AS DOUBLE), CAST(sex_code AS DOUBLE), CAST(age AS DOUBLE),
  CAST(weight AS DOUBLE), CAST(weight_change AS DOUBLE), CAST(prev_rank_1 AS DOUBLE), CAST(prev_rank_2 AS DOUBLE),
  CAST(prev_rank_3 AS DOUBLE), CAST(prev_rank_4 AS DOUBLE), CAST(prev_rank_5 AS DOUBLE),
  CAST(career_mean_rank AS DOUBLE), CAST(prev_gap_1 AS DOUBLE), CAST(prev_gap_2 AS DOUBLE),
  CAST(prev_gap_3 AS DOUBLE), CAST(prev_gap_4 AS DOUBLE), CAST(prev_gap_5 AS DOUBLE)] AS features, y, split
FROM coded"""

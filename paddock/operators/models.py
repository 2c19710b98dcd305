"""Top-three classifiers with MLlib.

Both models are ``PipelineModel``s whose first stage is the category
encoder fitted on the train split only, so training, evaluation and
race-day scoring apply the same steps:

1. ``StringIndexer`` codes weather, surface, going and sex 0..K-1 in
   sorted text order; null and unseen values share code K.
2. A SQL stage fills inputs that are still null with the -1 sentinel.
3. ``VectorAssembler`` builds the 24 inputs in fixed order.
4. Boosted trees, or a scaler followed by a feed-forward network.

Training reads the stored training table and caches the assembled
rows, since both learners pass over them many times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier
from pyspark.ml.feature import SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import full_rounds
from paddock.sources.tables import CATEGORIES, FEATURES

SEED = 17
GBT_STEP = 0.02
GBT_MIN_LEAF = 50
GBT_DEPTH = 5
GBT_ROUNDS = 60
MLP_LAYERS = [24, 24, 12, 6, 2]
MLP_ITERATIONS = 100

# Rows that a task reads at a time while a model is fitted.
FIT_ROWS = 200_000

CODE = {c: f"{c}_code" for c in CATEGORIES}
MODEL_INPUTS = [CODE.get(c, c) for c in FEATURES]


def category_encoder() -> StringIndexer:
    return StringIndexer(inputCols=CATEGORIES, outputCols=[CODE[c] for c in CATEGORIES],
                         stringOrderType="alphabetAsc", handleInvalid="keep")


def fit_encoder(train: DataFrame):
    """Category codes fitted on the train split."""
    return category_encoder().fit(train)


def sentinel_fill() -> SQLTransformer:
    """Fills numeric inputs that are still null with -1, the sentinel the models learn on.

    The coded categories are never null (null has its own code) and pass
    through untouched, keeping the nominal metadata the trees read.
    """
    filled = ", ".join(f"coalesce(CAST({c} AS DOUBLE), -1.0) AS _in_{c}"
                       for c in FEATURES if c not in CODE)
    return SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[CODE[c] if c in CODE else f"_in_{c}" for c in FEATURES],
                           outputCol="features")


def inputs_of(rows: DataFrame, encoder) -> DataFrame:
    """``rows`` with their 24 inputs, coded and without nulls, as an array in ``features``."""
    found = PipelineModel(stages=[encoder, sentinel_fill(), assembler()]).transform(rows)
    return found.select(*rows.columns, vector_to_array("features").alias("features"))


def dealt_out(rows: DataFrame, most: int = FIT_ROWS) -> DataFrame:
    """``rows`` in tasks of up to about ``most`` rows; as they are if each core has no more than that.

    A table is read in about as many tasks as there are cores, so on a large one each
    would hold a share that grows with the table.
    """
    tasks, cores = -(-rows.count() // most), rows.sparkSession.sparkContext.defaultParallelism
    return rows if tasks <= cores else rows.repartition(full_rounds(tasks, cores), "race_id", "horse_id")


def even_tasks(rows: DataFrame, most: int = FIT_ROWS) -> DataFrame:
    """``rows`` in equal tasks of about ``most`` rows, a multiple of the cores; as they are if one task can hold them.

    A table is read in tasks as uneven as its files, and the network waits for the largest
    one at every step.  Rows are sorted within their tasks, so a rerun sees the same order.
    """
    tasks, cores = -(-rows.count() // most), rows.sparkSession.sparkContext.defaultParallelism
    if tasks <= 1:
        return rows
    keys = ["race_id", "horse_id"]
    return rows.repartition(full_rounds(tasks, cores), *keys).sortWithinPartitions(*keys)


def train_gbt(labelled: DataFrame, encoder, rounds: int = GBT_ROUNDS) -> PipelineModel:
    """Boosted trees on the train split, stopping early on the validation split.

    At most ``rounds`` trees are kept; more of them fit larger tables better.
    Learning rate 0.02, at least 50 rows per leaf; the four coded
    categories are nominal inputs (their metadata flows from the encoder
    through the assembler).
    """
    rows = labelled.where(F.col("split").isin("train", "valid")).withColumn(
        "_is_valid", F.col("split") == "valid")
    prep = PipelineModel(stages=[encoder, sentinel_fill(), assembler()])
    data = prep.transform(dealt_out(rows)).select("features", F.col("y").cast("double").alias("label"),
                                       "_is_valid").persist()
    try:
        gbt = GBTClassifier(
            featuresCol="features", labelCol="label", maxIter=rounds, stepSize=GBT_STEP,
            maxDepth=GBT_DEPTH, minInstancesPerNode=GBT_MIN_LEAF, featureSubsetStrategy="all",
            subsamplingRate=1.0, validationIndicatorCol="_is_valid", validationTol=1e-5,
            lossType="logistic", seed=SEED)
        model = gbt.fit(data)
    finally:
        data.unpersist()
    return PipelineModel(stages=[encoder, sentinel_fill(), assembler(), model])


def train_mlp(labelled: DataFrame, encoder) -> PipelineModel:
    """A 24-24-12-6-2 network on inputs standardised with train-split statistics."""
    train = labelled.where(F.col("split") == "train").withColumn("label", F.col("y").cast("double"))
    prep = PipelineModel(stages=[encoder, sentinel_fill(), assembler()])
    data = prep.transform(even_tasks(train)).select("features", "label").persist()
    try:
        fitted = Pipeline(stages=[
            StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
            MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label", layers=MLP_LAYERS,
                                           maxIter=MLP_ITERATIONS, seed=SEED),
        ]).fit(data)
    finally:
        data.unpersist()
    return PipelineModel(stages=[encoder, sentinel_fill(), assembler(), *fitted.stages])


def score(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """Adds the class-1 probability as ``name``; all other columns are kept."""
    out = model.transform(rows).withColumn(name, vector_to_array("probability")[1])
    return out.select(*rows.columns, name)


def gbt_stage(model: PipelineModel):
    return model.stages[-1]


def category_codes_of(encoder) -> list[tuple[str, str, int]]:
    """(column, value, code) triples of a fitted encoder."""
    out = []
    for col, labels in zip(CATEGORIES, encoder.labelsArray):
        out += [(col, value, i) for i, value in enumerate(labels)]
    return out

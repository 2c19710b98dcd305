"""Row-wise Python over Arrow batches, and tables kept in the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import work_dir

#: Spark's names of the Arrow types that the operators return.
SPARK_TYPES = {
    pa.int64(): "bigint",
    pa.int32(): "int",
    pa.string(): "string",
    pa.binary(): "binary",
    pa.float64(): "double",
    pa.bool_(): "boolean",
}


def spark_type(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"array<{spark_type(kind.value_type)}>"
    if pa.types.is_struct(kind):
        return f"struct<{', '.join(f'`{f.name}`: {spark_type(f.type)}' for f in kind)}>"
    return SPARK_TYPES[kind]


def text_function(make: Callable[[], Callable[[list], pa.Array]], returns: pa.DataType,
                  rows: int = 256) -> Callable[[Column], Column]:
    """A column function in Python, given ``rows`` values at a time as a list.

    ``make`` runs once in each task and returns the function, so models and
    caches are set up once.  The function returns an Arrow array of type
    ``returns`` with one value for each value it got.
    """

    @F.arrow_udf(spark_type(returns))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for batch in batches:
            parts = [apply(batch.slice(i, rows).to_pylist()) for i in range(0, len(batch), rows)]
            yield pa.concat_arrays(parts) if parts else pa.array([], returns)

    return lambda column: run(column)


def struct_array(kind: pa.StructType, columns: dict) -> pa.Array:
    """A struct array of type ``kind`` from lists or arrays by field name."""
    arrays = [x if isinstance(x := columns[f.name], pa.Array) else pa.array(x, f.type) for f in kind]
    return pa.StructArray.from_arrays(arrays, fields=list(kind))


def map_columns(df: DataFrame, make: Callable[[], Callable[[dict], dict]], returns: pa.StructType,
                rows: int = 256) -> DataFrame:
    """As ``text_function`` for whole rows: a dictionary of lists in, any number of rows out."""
    names, schema = df.columns, pa.schema(list(returns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                found = apply({name: part.column(i).to_pylist() for i, name in enumerate(names)})
                yield pa.RecordBatch.from_arrays(struct_array(returns, found).flatten(), schema=schema)

    return df.mapInArrow(run, ", ".join(f"`{f.name}` {spark_type(f.type)}" for f in returns))


def new_folder(spark: SparkSession, what: str) -> str:
    """A path for one run's tables or files below the folder that all executors share."""
    return f"{work_dir(spark)}/llm/{what}-{uuid.uuid4().hex}"


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written as a table to the shared folder and read back.

    Later steps read files instead of repeating the work, also after an
    executor is lost, and adaptive joins see plain scans whose skewed
    partitions they can split.
    """
    path = new_folder(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


#: Two independent 64-bit hashes that together name a row by its values.
ROW_KEY = ["__row_a", "__row_b"]


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with the columns of ROW_KEY; only rows that are equal in every column share a key.

    A hash passes over nulls, so each row's null columns are hashed too.
    """
    a, b = ROW_KEY
    nulls = F.concat(*(F.col(f"`{c}`").isNull().cast("int").cast("string") for c in df.columns))
    columns = [F.col(f"`{c}`") for c in df.columns]
    return df.withColumns({a: F.xxhash64(nulls, *columns), b: F.xxhash64(F.lit(1), *reversed(columns), nulls)})


def sampled(df: DataFrame, key: str, many: int, by: str | None = None) -> DataFrame:
    """A row for each of the ``many`` lowest hashed keys, of each value of ``by`` if given.

    Classes are counted first, so only keys that hash low enough for their
    class's size are ranked: a few times ``many``, however large the input is.
    Wide rows are read but only chosen ones are moved.  Of rows that share a key
    and class the least counts, and rows with a null in either are left out.
    """
    keys = df.select(F.col(key).alias("__key"), (F.col(by) if by else F.lit(0)).alias("__by")).dropna()
    sizes = keys.groupBy("__by").agg(F.approx_count_distinct("__key").alias("size"))
    part = F.xxhash64("__key") / 2.0**64 + 0.5
    low = keys.join(F.broadcast(sizes), "__by").where(part * F.col("size") < 4 * many + 100).select("__key", "__by").distinct()
    order = Window.partitionBy("__by").orderBy(F.xxhash64("__key"), "__key")
    chosen = low.withColumn("place", F.row_number().over(order)).where(F.col("place") <= many).drop("place")
    own = F.col("__by") == (F.col(by) if by else F.lit(0))
    rows = df.join(F.broadcast(chosen), (F.col(key) == F.col("__key")) & own)
    return rows.groupBy("__key", "__by").agg(F.min(F.struct(*df.columns)).alias("row")).select("row.*")

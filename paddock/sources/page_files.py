"""Pages as one file each, in a folder for each kind.

Other tools can read and replace such files one by one.  A page's file is named after its
key and holds the stored bytes as they are.  Files are written in the tasks that hold the
pages, through pyarrow, so the folder must be a path or URI that it can open.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_COLUMNS = "kind string, page_key string, body binary"


def write_page_files(pages: DataFrame, folder: str) -> int:
    """Write each row of ``kind``, ``page_key`` and ``body`` to its file; returns how many.

    A file that exists is replaced in one step, so a reader finds the old page or the new
    one.  Signs that a file name can't hold are written as %-codes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for kind, key, body in zip(*batch.columns, strict=True):
                place = f"{root}/{quote(kind.as_py(), safe='')}"
                store.create_dir(place)
                draft = f"{place}/{uuid.uuid4().hex}.draft"
                with store.open_output_stream(draft, compression=None) as out:
                    out.write(body.as_py() or b"")
                store.move(draft, f"{place}/{quote(key.as_py(), safe='')}.txt")
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    written = pages.select("kind", "page_key", "body").mapInArrow(run, "files bigint")
    return written.agg(F.sum("files")).first()[0] or 0


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every page file below ``folder``: kind and key from its path, and its bytes."""
    names = F.regexp_extract_all("path", F.lit(r"([^/]+)/([^/]+)\.txt$"), F.lit(1))
    keys = F.regexp_extract_all("path", F.lit(r"([^/]+)/([^/]+)\.txt$"), F.lit(2))
    files = spark.read.format("binaryFile").options(pathGlobFilter="*.txt", recursiveFileLookup=True).load(folder)
    found = files.select(F.url_decode(names[0]).alias("kind"), F.url_decode(keys[0]).alias("page_key"), F.col("content").alias("body"))
    return found.unionByName(_empty_files(spark, folder))


def _empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files without a byte, which Spark's file sources leave out."""
    store, root = fs.FileSystem.from_uri(folder)
    empty = [f.path.split("/")[-2:] for f in store.get_file_info(fs.FileSelector(root, recursive=True))
             if f.size == 0 and f.path.endswith(".txt")]
    rows = spark.createDataFrame([(kind, name.removesuffix(".txt"), b"") for kind, name in empty], FILE_COLUMNS)
    return rows.select(F.url_decode("kind").alias("kind"), F.url_decode("page_key").alias("page_key"), "body")

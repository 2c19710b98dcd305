"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits, and two documents are linked if theirs differ in
at most three.  Cut into five blocks, such fingerprints agree in two whole
blocks at least, so each is filed under its ten pairs of blocks, which finds
every link.  Within a file, the distances of each fingerprint to a set of
reference fingerprints discard pairs: if two distances to one reference differ
by more than three, so do the fingerprints.  The others are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.rows import ROW_KEY, stored, table, text_function, with_row_key

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3

#: Bits of the five blocks; any two of them make a key of 25 or 26 bits.
BLOCK_BITS = (13, 13, 13, 13, 12)
REFERENCES = 12

#: Hashes whose bits are counted at once; bounds memory for very long texts.
COUNTED_HASHES = 1 << 16


def fingerprint(text: str | None) -> int:
    """The signed 64-bit SimHash of a whole text's word shingles; 0 if there is no word.

    Words are lower-cased in A-Z only and end at spaces and control white
    space.  A text of fewer words than a shingle is one shingle.  A bit is set
    if more than half of the shingles' hashes have it, repeats included.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(g), HASH_SEED) for g in grams], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), COUNTED_HASHES):
        part = hashes[i:i + COUNTED_HASHES].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def block_keys() -> list[int]:
    """A signed 64-bit mask for every pair of blocks."""
    starts = np.cumsum([0, *BLOCK_BITS]).tolist()
    blocks = [((1 << bits) - 1) << start for start, bits in zip(starts, BLOCK_BITS, strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _union(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the components of ``left`` and ``right`` in the flat forest ``root``, which stays flat."""
    while left.size:
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def link_file(keys: np.ndarray, prints: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of equal ``keys`` just as all pairs within MAX_BITS do.

    At most one link for each fingerprint.  Pairs are taken by how far apart
    they stand in the order of key and distance to the first reference, and a
    pair that is connected already costs no comparison.
    """
    distances = np.bitwise_count(prints[:, None] ^ references).astype(np.int8)
    order = np.lexsort([distances[:, 0], keys])
    keys, prints, distances = keys[order], prints[order], distances[order]
    root = np.arange(len(prints))
    left, step = root, 0
    while left.size:
        step += 1
        left = left[left < len(prints) - step]
        right = left + step
        near = (keys[left] == keys[right]) & (distances[right, 0] - distances[left, 0] <= MAX_BITS)
        left, right = left[near], right[near]
        open_ = root[left] != root[right]
        a, b = left[open_], right[open_]
        for i in range(1, distances.shape[1]):
            close = np.abs(distances[a, i] - distances[b, i]) <= MAX_BITS
            a, b = a[close], b[close]
        linked = np.bitwise_count(prints[a] ^ prints[b]) <= MAX_BITS
        _union(root, a[linked], b[linked])
    moved = np.flatnonzero(root != np.arange(len(root)))
    return prints[moved], prints[root[moved]]


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within MAX_BITS of each other.

    ``prints`` has one row per distinct ``fingerprint``.  A task reads its
    files in order and holds the rows of one Arrow batch and of an unfinished
    file.
    """
    references = np.random.default_rng(HASH_SEED).integers(0, 1 << 63, REFERENCES, dtype=np.uint64) * np.uint64(2)
    files = [F.struct(F.lit(i).alias("file"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
             for i, mask in enumerate(block_keys())]
    filed = prints.select("fingerprint", F.explode(F.array(*files)).alias("f"))
    filed = filed.select(F.xxhash64("f.file", "f.key").alias("key"), "fingerprint")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys, values):
            a, b = link_file(keys, values.view(np.uint64), references)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], schema=schema)

        keys = values = np.zeros(0, dtype=np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            done = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if done:
                yield linked(keys[:done], values[:done])
                keys, values = keys[done:], values[done:]
        if len(keys):
            yield linked(keys, values)

    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a bigint, b bigint")


def _groups(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every row, and for each fingerprint the first row of its component.

    First is the row of the smallest key; null keys come last.
    """
    hashed = text_function(lambda: lambda texts: pa.array(map(fingerprint, texts), pa.int64()), pa.int64())
    keyed = with_row_key(docs).select(F.col(key).alias("key"), hashed(F.col(text)).alias("fingerprint"), *ROW_KEY)
    prints = stored(keyed, "fingerprints")
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", *ROW_KEY)).alias("first")
    distinct = stored(prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    roots = components(near_links(distinct)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = stored(rooted, "rooted-fingerprints")
    firsts = stored(rooted.groupBy("root").agg(F.min("first").alias("first")), "components")
    return prints, stored(rooted.select("fingerprint", "root").join(firsts, "root"), "named-fingerprints")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    The component is that of all documents reachable over links, named by its
    smallest key.  Equal texts have equal fingerprints and are linked as one,
    also empty and null ones.  Null keys name a component only if it has no
    other; its name is then null.
    """
    prints, groups = _groups(docs, key, text)
    named = groups.select("fingerprint", F.col("first.key").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that of the smallest key."""
    _, groups = _groups(docs, key, text)
    first = groups.select(*(F.col(f"first.{c}").alias(c) for c in ROW_KEY)).distinct()
    kept = with_row_key(docs).join(stored(first, "first-rows"), ROW_KEY, "left_semi")
    return kept.dropDuplicates(ROW_KEY).drop(*ROW_KEY)


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate component of every document."""
    found = near_duplicates(table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

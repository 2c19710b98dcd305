"""Byte-level byte-pair encoding and decoding of whole documents.

A piece of text (a word with its leading space, say) starts as one symbol
per byte.  The ranks of its adjacent pairs are the leaves of a segment tree
of minimums, whose root therefore names the leftmost pair of the lowest
rank.  Merging that pair changes three leaves, each updated along its path
to the root, until the root holds no mergeable pair.  NumPy runs the trees of
many pieces side by side, and each task encodes a distinct piece once.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import struct_array, table, text_function

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Splits text into contractions, words, numbers, other signs and white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces that a task keeps before it starts afresh; bounds memory only.
CACHE_PIECES = 300_000

#: Leaves of the segment trees that are worked on together; bounds memory only.
TREE_LEAVES = 1 << 19

#: Once this few trees have pairs left, finishing them one by one is faster.
FEW_TREES = 16

ENCODED = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

NO_PAIR = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files of this kind.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairCodec:
    """Encodes text to token ids and back, from a tokenizer file's parsed JSON."""

    def __init__(self, spec: dict):
        vocabulary = spec["model"]["vocab"]
        characters = byte_characters()
        self.byte_ids = np.array([vocabulary[c] for c in characters], dtype=np.int64)
        byte_of = {c: b for b, c in enumerate(characters)}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.rank_of = dict(zip(self.keys.tolist(), self.ranks.tolist(), strict=True))
        self.merged_ids = self.merged.tolist()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()
                       if token not in self.special}
        self.tokens |= {i: token.encode() for token, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(PIECES)
        self.cache: dict[str, bytes] = {}

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as consecutive 32-bit integers."""
        if len(self.cache) > CACHE_PIECES:
            self.cache.clear()
        split = [self._split(text) for text in texts]
        new = list({p for pieces in split for p in pieces if p not in self.cache})
        self.cache.update(zip(new, self._encode_pieces(new), strict=True))
        return [b"".join(map(self.cache.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, dtype=np.int32).tolist()
        return b"".join(map(self.tokens.__getitem__, tokens)).decode("utf-8", "replace")

    def _split(self, text: str) -> list[str]:
        if self.split_special is None or not any(s in text for s in self.special):
            return self.pieces.findall(text)
        found: list[str] = []
        for i, part in enumerate(self.split_special.split(text)):
            found += [part] if i % 2 else self.pieces.findall(part)
        return found

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        raw = [p.encode() for p in pieces]
        found = [b""] * len(pieces)
        widths = np.array([max(2, 1 << len(b).bit_length()) for b in raw], dtype=np.int64)
        for width in np.unique(widths).tolist():
            members = np.flatnonzero(widths == width)
            step = max(1, TREE_LEAVES // width)
            for part in (members[i:i + step] for i in range(0, len(members), step)):
                for k, ids in zip(part.tolist(), self._merge_all([raw[k] for k in part.tolist()], width), strict=True):
                    found[k] = ids
        for k, piece in enumerate(pieces):
            if piece in self.special:
                found[k] = np.int32(self.special[piece]).tobytes()
        return found

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of a pair of symbols in one number; NO_PAIR if they don't merge."""
        key = (left << 32) | right
        i = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[i] == key) & (left >= 0) & (right >= 0), self.ranks[i] * width + at, NO_PAIR)

    def _merge_all(self, raw: list[bytes], width: int) -> list[bytes]:
        """Merge pieces that are shorter than ``width``, a power of two; the last place stays empty."""
        n = len(raw)
        lengths = np.fromiter(map(len, raw), dtype=np.int64, count=n)
        places = np.arange(width)
        symbols = np.full((n, width), -1, dtype=np.int64)
        symbols[places < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        after = np.tile(np.minimum(places + 1, width - 1), (n, 1))
        before = np.tile(places - 1, (n, 1))
        before[:, 0] = width - 1
        tree = np.full((n, 2 * width), NO_PAIR, dtype=np.int64)
        tree[:, width:-1] = self._leaf(symbols[:, :-1], symbols[:, 1:], places[:-1], width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.arange(n)
        while True:
            best = tree[rows, 1]
            rows, best = rows[best < NO_PAIR], best[best < NO_PAIR]
            if rows.size <= FEW_TREES:
                for row in rows.tolist():
                    self._finish(symbols[row], after[row], before[row], tree[row], width=width)
                break
            rank, at = np.divmod(best, width)
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            symbols[rows, at] = self.merged[rank]
            symbols[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            tree[rows, width + gone] = NO_PAIR
            tree[rows, width + at] = self._leaf(symbols[rows, at], symbols[rows, following], at, width)
            tree[rows, width + previous] = self._leaf(symbols[rows, previous], symbols[rows, at], previous, width)
            nodes = np.stack([gone, at, previous]) + width
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        kept = symbols >= 0
        ids = symbols[kept].astype(np.int32).tobytes()
        ends = 4 * np.cumsum(kept.sum(axis=1))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _finish(self, *arrays: np.ndarray, width: int) -> None:
        """Merge what is left of one piece, in place."""
        symbols, after, before, tree = map(memoryview, arrays)
        while tree[1] < NO_PAIR:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            following, previous = after[gone], before[at]
            symbols[at], symbols[gone] = self.merged_ids[rank], -1
            after[at], before[following] = following, at
            tree[width + gone] = NO_PAIR
            for left, right in ((at, following), (previous, at)):
                found = self.rank_of.get((symbols[left] << 32) | symbols[right])
                tree[width + left] = NO_PAIR if found is None else found * width + left
            for node in (width + gone, width + at, width + previous):
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])


def read_tokenizer(folder: str | None = None, file: str = TOKENIZER_FILE) -> dict:
    """The parsed tokenizer file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return json.load(f)


def encode_documents(docs: DataFrame, tokenizer: dict, text: str = "text", name: str = "tokens") -> DataFrame:
    """``docs`` with a column of the token ids of every whole text and of what they decode to.

    The new column ``name`` replaces one of that name and holds ``ids`` and
    ``decoded``.  A null or empty text has no ids and decodes to the empty
    string.  Special tokens are recognised where their strings occur and none
    are added.  The vocabulary, whose size the tokenizer fixes, is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        codec = BytePairCodec(shared.value)

        def apply(texts: list) -> pa.Array:
            ids = codec.encode_batch([t or "" for t in texts])
            ends = pa.array(np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32))
            values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
            return struct_array(ENCODED, {"ids": pa.ListArray.from_arrays(ends, values),
                                          "decoded": [codec.decode(x) for x in ids]})

        return apply

    return docs.withColumn(name, text_function(make, ENCODED)(F.col(text)))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    ids = F.col("tokens.ids")
    return encode_documents(docs, read_tokenizer()).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )

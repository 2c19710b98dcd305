"""Packing of documents into sequences of one length for training, with little padding.

Documents are packed in groups of about 256 windows, in the task that read them, so
nothing is shuffled and a task holds one group at a time.  Within a group, multiway
differencing (Karmarkar and Karp) deals the documents to windows of nearly equal length:
every document starts as a partition of its own, and the two most uneven partitions are
merged, the fullest windows of one with the emptiest of the other, until one is left.
If a window then holds more than a sequence can, the number of windows rises.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import table

TOKENIZER_FILE = "word_bpe_49k.json"

#: Tokens of a sequence. Shorter ones are padded unless their length is a power of two.
WINDOW = 2048

#: The id after each document's last token.
END_ID = 1

#: Windows of a group.
WINDOWS = 256

#: Tokens of each window that are planned to stay free, so that near-equal windows fit.
ROOM = 4

#: Shorter documents are joined up to this length before windows are dealt.
LEAST_BUNDLE = 64

#: Pieces for each window beyond which a further window is better than shorter pieces.
MOST_ITEMS = 32

#: Encoded words that a Python worker keeps before it starts afresh; bounds memory only.
CACHE_WORDS = 1_000_000
LONGEST_KEPT = 100

#: Signs that are cut off the ends of words, and what must stand before them.
SIGNS = ".,;:!?"
LETTERS_AND_DIGITS = frozenset(string.ascii_letters + string.digits)

#: Texts that are encoded at a time.
TEXTS = 256

PACKED = ("doc_id {key}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, `offset` bigint, tokens binary")


class Piece(NamedTuple):
    document: int  # place in the group's list of documents
    start: int
    length: int


class WordIds:
    """Encodes texts, each distinct word once: no token spans a blank or a line feed.

    Encoded words are kept in ``ids``, so a Python worker that passes the same
    dictionary to all of its tasks encodes few words in the later ones.
    """

    def __init__(self, tokenizer, ids: dict[str, bytes]):
        self.tokenizer, self.ids = tokenizer, ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, 4 bytes each with the lowest first."""
        if len(self.ids) > CACHE_WORDS:
            self.ids.clear()
        split = [self.lowered(text or "").replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(self.ids)
        # Signs after a letter or digit are tokens of their own, so such a word is encoded without them.
        cut = {word: stem for word in new if (stem := word.rstrip(SIGNS)) != word and stem[-1:] in LETTERS_AND_DIGITS}
        parts = new.difference(cut).union(cut.values(), (word[len(stem):] for word, stem in cut.items()))
        parts = parts.difference(self.ids)
        # Plain small letters pass the tokenizer's first steps unchanged and as one piece.
        plain = {part for part in parts if part.isascii() and part.isalpha() and part.islower()}
        tokenize = self.tokenizer.model.tokenize
        for part in plain:
            self.ids[part] = array("I", [token.id for token in tokenize(part)]).tobytes()
        others = list(parts - plain)
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.ids[part] = array("I", found.ids).tobytes()
        for word, stem in cut.items():
            self.ids[word] = self.ids[stem] + self.ids[word[len(stem):]]
        out = [b"".join(map(self.ids.__getitem__, words)) for words in split]
        for word in new.union(parts):
            if len(word) > LONGEST_KEPT:
                del self.ids[word]
        return out

    @staticmethod
    def lowered(text: str) -> str:
        """Plain text in lower case, as the tokenizer reads it, so that fewer words differ."""
        return text.lower() if text.isascii() and "<|" not in text else text


def deal(sizes: list[int], windows: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each item, and the windows' totals, by multiway differencing."""
    totals, joins = {}, []

    def of(node: int) -> np.ndarray:
        if node >= len(sizes):
            return totals.pop(node)
        return np.concatenate([[sizes[node]], np.zeros(windows - 1, np.int64)])

    uneven = [(-size, i) for i, size in enumerate(sizes)]
    heapify(uneven)
    while len(uneven) > 1:
        a, b = heappop(uneven)[1], uneven[0][1]
        both = of(a) + of(b)[::-1]
        order = np.argsort(-both, kind="stable")
        node = len(sizes) + len(joins)
        totals[node] = both = both[order]
        joins.append((a, b, order.astype(np.int32)))
        heapreplace(uneven, (int(both[-1] - both[0]), node))
    root = uneven[0][1]
    places, final = {root: np.arange(windows)}, of(root)
    for node in range(root, len(sizes) - 1, -1):
        a, b, order = joins[node - len(sizes)]
        placed = np.empty(windows, np.int64)
        placed[order] = places.pop(node)
        places[a], places[b] = placed, placed[::-1]
    return np.array([places[i][0] for i in range(len(sizes))]), final


def take(pieces: list[Piece], tokens: int) -> list[Piece]:
    """Cuts ``tokens`` tokens off the end of ``pieces`` and returns them."""
    taken = []
    while tokens:
        last = pieces.pop()
        if last.length > tokens:
            pieces.append(last._replace(length=last.length - tokens))
            last = Piece(last.document, last.start + last.length - tokens, tokens)
        taken.append(last)
        tokens -= last.length
    return taken


def bundles(pieces: list[Piece], longest: int) -> list[list[Piece]]:
    """``pieces`` as items to deal: long ones cut at ``longest`` tokens, very short ones joined."""
    out, size, least = [], WINDOW, min(LEAST_BUNDLE, longest // 8)
    for piece in pieces:
        for start in range(0, piece.length, longest):
            part = Piece(piece.document, piece.start + start, min(longest, piece.length - start))
            if max(size, part.length) < least:
                out[-1].append(part)
                size += part.length
            else:
                out.append([part])
                size = part.length
    return out


def pack(lengths: list[int]) -> Iterator[list[Piece]]:
    """Sequences of at most WINDOW tokens that hold each token of documents of these lengths once.

    Whole windows of long documents are sequences of their own.  What is left over beyond
    a whole number of windows is cut into sequences whose lengths are powers of two and
    need no padding.  The rest is dealt to windows.  Where documents are too long for
    that, as when each fills two thirds of a window, they are cut into shorter pieces.
    """
    rest = []
    for document, length in enumerate(lengths):
        whole = length - length % WINDOW
        yield from ([Piece(document, start, WINDOW)] for start in range(0, whole, WINDOW))
        if length > whole:
            rest.append(Piece(document, whole, length - whole))
    total = sum(piece.length for piece in rest)
    windows = total // (WINDOW - ROOM)
    over = total - windows * (WINDOW - ROOM)
    for power in (1 << i for i in range(WINDOW.bit_length() - 1, -1, -1)):
        if over >= power and over > windows * ROOM // 2:
            yield take(rest, power)
            over -= power
    if not rest:
        return
    longest, many = WINDOW, windows
    while True:
        items = bundles(rest, longest)
        window, totals = deal([sum(piece.length for piece in item) for item in items], many)
        if totals.max() <= WINDOW:
            break
        # As many windows as leave room for what the fullest one has above the mean.
        excess = int(totals.max()) - sum(totals) // many
        wanted = int(-(-sum(totals) // max(1, WINDOW - excess)))
        if many < wanted <= windows + windows // 64:
            many = wanted
        elif longest > ROOM and len(items) < MOST_ITEMS * (windows + 16):
            longest, many = longest // 2, windows
        else:
            windows = many = windows + 1
    found = [[] for _ in range(many)]
    for item, place in zip(items, window.tolist(), strict=True):
        found[place].extend(item)
    yield from filter(None, found)


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The pieces of all documents with their places in sequences.

    ``tokenizer`` is the JSON text of a tokenizer file.  Every document, a null text
    counting as empty, ends with END_ID, so even an empty one has a token.  Columns: the
    key as doc_id, ``start`` and ``length`` of the piece in its document, ``doc_tokens``,
    ``sequence_id``, the piece's ``offset`` there, and its ids in ``tokens``, 4 bytes each
    with the lowest first.  Repeated rows are packed as often as they occur.
    """
    # A worker reads a broadcast value once and keeps it for all of its tasks, the encoded words with it.
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))
    schema = PACKED.format(key=docs.schema[key].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        text_of_tokenizer, encoded = shared.value
        words, end = WordIds(Tokenizer.from_str(text_of_tokenizer), encoded), np.array([END_ID], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        keys, tokens, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            columns = {name: [] for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens")}
            for pieces in pack([len(t) // 4 for t in tokens]):
                offset = 0
                for document, start, length in pieces:
                    ids = tokens[document]
                    row = (keys[document], start, length, len(ids) // 4, sequence, offset, ids[4 * start:4 * (start + length)])
                    for column, value in zip(columns.values(), row, strict=True):
                        column.append(value)
                    offset += length
                sequence += 1
            columns["doc_id"] = pa.array(columns["doc_id"], key_type)
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            key_type = batch.column(0).type
            for part in (batch.slice(start, TEXTS) for start in range(0, batch.num_rows, TEXTS)):
                for name, ids in zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist()), strict=True):
                    keys.append(name)
                    tokens.append(ids + end)
                    held += len(tokens[-1]) // 4
                    if held >= WINDOWS * WINDOW:
                        yield packed()
                        keys, tokens, held = [], [], 0
        if keys:
            yield packed()

    return docs.select(key, text).mapInArrow(run, schema)


def read_tokenizer(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """The text of a tokenizer file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed, with a checksum of each piece's ids."""
    found = pack_documents(table(spark, base_dir, "documents"), read_tokenizer())
    return found.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

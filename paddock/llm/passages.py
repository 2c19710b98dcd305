"""Removal of passages that repeat anywhere in a corpus, word for word.

A window is WINDOW_WORDS consecutive words of one document.  Each window is filed
under one of its own short word runs, the one with the lowest hash, so equal
windows are always filed together, and consecutive windows mostly share a
file.  A file whose run occurs once holds no repeat and is dropped early.

The text of each other file is a reference shard: a suffix automaton of it
counts how often every word sequence occurs.  Streaming a passage through the
automaton gives, at each word, the longest sequence that ends there, and so
whether the window that ends there occurs again.  Shards go to the tasks that
need them by a shuffle, for all of them together grow with the corpus.  Very
common files would make unbounded shards; their windows are counted by digest,
once for all equal passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import ROW_KEY, map_columns, stored, struct_array, table, text_function, with_row_key

WINDOW_WORDS = 35
RUN_WORDS = 12

#: Windows filed under a run that occurs more often than this are counted by digest.
SHARD_PASSAGES = 500

#: Words that a task keeps before it starts afresh; bounds memory only.
CACHE_WORDS = 500_000

BASE = 0x9E3779B97F4A7C15
MARK = pa.struct([("run", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])
PASSAGE = pa.struct([("run", pa.int64()), ("row_a", pa.int64()), ("row_b", pa.int64()), ("start", pa.int32()),
                     ("words", pa.binary()), ("digest", pa.binary()), ("windows", pa.list_(pa.binary()))])
SPAN = pa.struct([("row_a", pa.int64()), ("row_b", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
KEPT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


class Filing:
    """Files the windows of a text under word runs."""

    def __init__(self):
        self.hashes = WordHashes()
        self.powers = np.ones(1, dtype=np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.powers) < n:
            base = np.array([BASE, pow(BASE, -1, 1 << 64)], dtype=np.uint64)
            both = np.multiply.accumulate(np.concatenate([np.ones((1, 2), np.uint64), np.tile(base, (2 * n, 1))]), axis=0)
            self.powers, self.inverses = both[:, 0].copy(), both[:, 1].copy()
        return self.powers[:n], self.inverses[:n]

    def marks(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run, first window and number of windows of each file of a text, in order."""
        n = len(words)
        if n < WINDOW_WORDS:
            return (np.zeros(0, dtype=np.int64),) * 3
        if len(self.hashes) > CACHE_WORDS:
            self.hashes.clear()
        own = np.fromiter(map(self.hashes.__getitem__, words), dtype=np.uint64, count=n)
        powers, inverses = self._powers(n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * powers, dtype=np.uint64)])
        runs = (sums[RUN_WORDS:] - sums[:-RUN_WORDS]) * inverses[:n - RUN_WORDS + 1]
        runs ^= runs >> np.uint64(32)
        runs *= np.uint64(BASE)
        runs ^= runs >> np.uint64(29)
        choices = np.lib.stride_tricks.sliding_window_view(runs, WINDOW_WORDS - RUN_WORDS + 1)
        chosen = choices.argmin(axis=1) + np.arange(n - WINDOW_WORDS + 1)
        starts = np.flatnonzero(np.diff(chosen, prepend=-1))
        return runs[chosen[starts]].view(np.int64), starts, np.diff(starts, append=len(chosen))


class SuffixAutomaton:
    """All word sequences of some passages, with the number of places where each occurs."""

    def __init__(self):
        self.following: list[dict] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, length: int, following: dict, link: int) -> int:
        self.following.append(following)
        self.length.append(length)
        self.link.append(link)
        self.count.append(0)
        return len(self.link) - 1

    def add(self, words: list[bytes], copies: int) -> None:
        following, link, length = self.following, self.link, self.length
        last = 0
        for word in words:
            known = following[last].get(word)
            if known is not None and length[known] == length[last] + 1:
                last = known
            else:
                state = last if known is not None else self._state(length[last] + 1, {}, 0)
                at = last
                while known is None and at >= 0 and word not in following[at]:
                    following[at][word] = state
                    at = link[at]
                if at >= 0:
                    target = following[at][word]
                    if length[target] != length[at] + 1:
                        copy = self._state(length[at] + 1, dict(following[target]), link[target])
                        link[target] = copy
                        while at >= 0 and following[at].get(word) == target:
                            following[at][word] = copy
                            at = link[at]
                        target = copy
                    if known is None:
                        link[state] = target
                    else:
                        state = target
                last = state
            self.count[last] += copies

    def finish(self) -> None:
        """Carry the counts from every sequence to its endings."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def repeated_ends(self, words: list[bytes], least: int) -> list[int]:
        """Ends of all sequences of ``least`` words that occur at two places or more."""
        state, matched, ends = 0, 0, []
        for end, word in enumerate(words, 1):
            while state and word not in self.following[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.following[state]:
                state, matched = self.following[state][word], matched + 1
            while self.length[self.link[state]] >= least:
                state = self.link[state]
                matched = self.length[state]
            if matched >= least and self.count[state] > 1:
                ends.append(end)
        return ends


def repeated_in_shard(passages: dict[bytes, int]) -> dict[bytes, list[tuple[int, int]]]:
    """Word ranges that repeated windows cover, for each distinct passage and its number of copies."""
    if len(passages) == 1:
        (words, copies), = passages.items()
        return {words: [(0, words.count(b" ") + 1)] if copies > 1 else []}
    automaton = SuffixAutomaton()
    for words, copies in passages.items():
        automaton.add(words.split(b" "), copies)
    automaton.finish()
    found = {}
    for words in passages:
        ranges: list[tuple[int, int]] = []
        for end in automaton.repeated_ends(words.split(b" "), WINDOW_WORDS):
            if ranges and end - WINDOW_WORDS <= ranges[-1][1]:
                ranges[-1] = ranges[-1][0], end
            else:
                ranges.append((end - WINDOW_WORDS, end))
        found[words] = ranges
    return found


def _file_windows(texts: DataFrame) -> DataFrame:
    """A row for each file of each text."""
    kind = pa.list_(MARK)

    def make():
        filing = Filing()

        def apply(texts: list) -> pa.Array:
            marks = [filing.marks(t.encode().split() if t else []) for t in texts]
            ends = np.cumsum([0, *(len(m[0]) for m in marks)], dtype=np.int32)
            run, start, windows = (np.concatenate(x) for x in zip(*marks, strict=True))
            values = struct_array(MARK, {"run": run, "start": start, "windows": windows})
            return pa.ListArray.from_arrays(pa.array(ends), values)

        return apply

    marks = texts.select("row_a", "row_b", F.explode(text_function(make, kind)("text")).alias("mark"))
    return marks.select("row_a", "row_b", "mark.*")


def _cut_passages(texts: DataFrame) -> DataFrame:
    """The passage of each file in ``marks``: its words, or for common ones its digest and its windows'."""
    digest = xxhash.xxh3_128_digest

    def apply(columns: dict) -> dict:
        found = []
        for row_a, row_b, text, marks in zip(*columns.values(), strict=True):
            words = text.encode().split()
            for mark in marks:
                start, end = mark["start"], mark["start"] + mark["windows"]
                passage = b" ".join(words[start:end + WINDOW_WORDS - 1])
                if mark["common"]:
                    windows = [digest(b" ".join(words[i:i + WINDOW_WORDS])) for i in range(start, end)]
                    found.append((mark["run"], row_a, row_b, start, None, digest(passage), windows))
                else:
                    found.append((mark["run"], row_a, row_b, start, passage, None, None))
        return dict(zip(PASSAGE.names, zip(*found, strict=True), strict=True)) if found else {n: [] for n in PASSAGE.names}

    return map_columns(texts.select("row_a", "row_b", "text", "marks"), lambda: apply, PASSAGE)


def _search_shards(passages: DataFrame) -> DataFrame:
    """Repeated spans of the passages, whose shards lie one after another in a task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        spans: list[tuple] = []
        for _, shard in groupby(rows, key=lambda row: row[0]):
            held = list(shard)
            copies: dict[bytes, int] = {}
            for row in held:
                copies[row[4]] = copies.get(row[4], 0) + 1
            ranges = repeated_in_shard(copies)
            spans += [(a, b, start + x, start + y) for _, a, b, start, words in held for x, y in ranges[words]]
            if len(spans) > 10_000:
                yield batch_of(spans)
                spans = []
        if spans:
            yield batch_of(spans)

    def batch_of(spans: list[tuple]) -> pa.RecordBatch:
        columns = dict(zip(SPAN.names, map(list, zip(*spans, strict=True)), strict=True))
        return pa.RecordBatch.from_arrays(struct_array(SPAN, columns).flatten(), schema=pa.schema(list(SPAN)))

    passages = passages.select("run", "row_a", "row_b", "start", "words")
    return passages.repartition("run").sortWithinPartitions("run").mapInArrow(
        search, "row_a bigint, row_b bigint, start int, end int")


def _count_common(passages: DataFrame) -> DataFrame:
    """Repeated spans of passages that are given by digests."""
    distinct = passages.groupBy("digest").agg(F.count("*").alias("copies"), F.first("windows").alias("windows"))
    distinct = stored(distinct, "common-passages")
    windows = distinct.select("digest", "copies", F.posexplode("windows").alias("first", "window"))
    repeated = windows.groupBy("window").agg(F.sum("copies").alias("places")).where("places > 1").select("window")
    single = windows.where("copies = 1").join(stored(repeated, "repeated-windows"), "window")
    whole = distinct.where("copies > 1").select("digest", F.lit(0).alias("first"), F.size("windows").alias("many"))
    ranges = stored(whole.unionByName(single.select("digest", "first", F.lit(1).alias("many"))), "common-ranges")
    start = F.col("start") + F.col("first")
    return passages.select("digest", "row_a", "row_b", "start").join(ranges, "digest").select(
        "row_a", "row_b", start.alias("start"), (start + F.col("many") + WINDOW_WORDS - 1).alias("end"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(row_a, row_b, start, end): word ranges that repeated windows cover, by the key of a row of ``texts``.

    ``texts`` has ``row_a``, ``row_b`` and ``text``.  Rows that are equal in all
    three count as several places and get the same ranges.
    """
    marks = stored(_file_windows(texts), "files")
    counts = marks.groupBy("run").count().where("count > 1")
    counts = stored(counts.select("run", (F.col("count") > SHARD_PASSAGES).alias("common")), "repeated-runs")
    marks = marks.join(counts, "run").groupBy("row_a", "row_b").agg(
        F.collect_set(F.struct("run", "start", "windows", "common")).alias("marks"))
    passages = stored(_cut_passages(texts.join(marks, ["row_a", "row_b"])), "passages")
    counted = _count_common(passages.where("digest IS NOT NULL"))
    return _search_shards(passages.where("digest IS NULL")).unionByName(counted)


def remove_repeated(docs: DataFrame, text: str = "text", name: str = "kept") -> DataFrame:
    """``docs`` with a column of what is left of every whole text without its repeated passages.

    Each word is removed that lies in a window whose word sequence also starts
    anywhere else, in the same text or another, as the texts were at first.
    The new column ``name`` replaces one of that name and holds ``n_words``,
    ``n_removed`` and the kept words as ``text``, joined by single spaces.  A
    null text has no words.  Rows that repeat count as separate documents.
    """
    keyed = with_row_key(docs)
    row_a, row_b = map(F.col, ROW_KEY)
    texts = keyed.select(row_a.alias("row_a"), row_b.alias("row_b"), F.col(text).alias("text"))
    spans = repeated_spans(texts).groupBy("row_a", "row_b").agg(F.collect_set(F.struct("start", "end")).alias("__spans"))
    spans = spans.withColumnsRenamed(dict(zip(("row_a", "row_b"), ROW_KEY, strict=True)))

    def apply(rows: list) -> pa.Array:
        found = []
        for row in rows:
            words = row["text"].encode().split() if row["text"] else []
            kept, at, n = [], 0, len(words)
            for start, end in sorted((s["start"], s["end"]) for s in row["spans"] or []):
                kept += words[at:start]
                at = max(at, end)
            kept += words[at:]
            found.append((n, n - len(kept), b" ".join(kept).decode()))
        return struct_array(KEPT, dict(zip(KEPT.names, map(list, zip(*found, strict=True)), strict=True)))

    joined = keyed.join(spans, ROW_KEY, "left")
    kept = text_function(lambda: apply, KEPT)(F.struct(F.col(text).alias("text"), F.col("__spans").alias("spans")))
    return joined.withColumn(name, kept).drop(*ROW_KEY, "__spans")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document repeat elsewhere, and a digest of the rest."""
    found = remove_repeated(table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))

"""Benchmark decontamination with an inverted index of the test items.

Every document is cut into overlapping passages, and each passage is a query
against the items under BM25, with each item's score divided by what its own
text would get.  Words that many items share can't lift an item over the
threshold alone, so an item is filed under its rarer words, weighted by what
those have to add.  Blocks of items keep each word's greatest weight; only a
passage for which some block can reach the threshold is searched, by block-max
WAND, which again skips blocks that can't.
An item that is found counts as leaked only if the passage also holds enough of
its question and of its answer.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import ROW_KEY, spark_type, table, text_function, with_row_key

K1, B = 1.2, 0.75

#: Least share of an item's own score, and of the word runs of its question and answer.
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.5
RUN_WORDS = 3

#: Words in more than this share of the items are common; where they make up more
#: than this share of the least score, an item is filed under all its words.
COMMON_ITEMS = 0.05
COMMON_SCORE = 0.5

#: Shorter items identify nothing.
LEAST_ITEM_WORDS = 5

#: Items, or postings, of a block, for which one greatest weight is kept.
BLOCK_ITEMS = 8

#: Items in one index.  A longer list makes several, each for tasks of its own, so a task's memory stays bounded.
INDEX_ITEMS = 50_000

#: Words that a task keeps before it starts afresh; bounds memory only.
CACHE_WORDS = 500_000

LEAK = pa.struct([("item", pa.string()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                  ("answer_overlap", pa.float64())])

EDGES = re.compile(r"^\W+|\W+$")


def normal_words(text: str) -> list[str]:
    """Lower-case words without the signs around them."""
    return [w for w in (EDGES.sub("", w) for w in text.lower().split()) if w]


def runs(words: list[str], length: int = RUN_WORDS) -> set[tuple]:
    """Every run of ``length`` words; fewer words are one run."""
    return set(zip(*(words[i:] for i in range(length)))) if len(words) >= length else {tuple(words)} - {()}


def overlap(part: set[tuple], passage: list[str], own: set[tuple]) -> float:
    """The share of a question's or answer's runs in a passage, whose runs of RUN_WORDS words are ``own``.

    A part of fewer words is looked for as one run of its own length.
    """
    length = len(next(iter(part)))
    return len(part & (own if length == RUN_WORDS else runs(passage, length))) / len(part)


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's words up to its last sentence, and those of its last sentence.

    Where that leaves either part with fewer than RUN_WORDS words, the last
    third of the words counts as the answer.
    """
    words = normal_words(text)
    ends = [m.end() for m in re.finditer(r"[.!?:]\s+", text.rstrip())]
    answer = normal_words(text[ends[-1]:]) if ends else []
    if not RUN_WORDS <= len(answer) <= len(words) - RUN_WORDS:
        answer = words[len(words) - len(words) // 3:]
    return words[:len(words) - len(answer)], answer


class WordIds(dict):
    """Ids of words as they stand in a text; other words than an index knows have the id -1."""

    def __init__(self, known: dict[str, int]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> int:
        self[word] = found = self.known.get(EDGES.sub("", word), -1)
        return found


class ItemIndex:
    """Postings of (item, weight) by word, in blocks with their greatest weights.

    The weights of an item's postings add up to 1 or more in every passage that
    gives it the least score.
    """

    def __init__(self, items: list[tuple[str, str]]):
        parts = [(name, *question_and_answer(text)) for name, text in items]
        parts = [p for p in parts if len(p[1]) + len(p[2]) >= LEAST_ITEM_WORDS]
        self.names = [p[0] for p in parts]
        self.questions, self.answers = [runs(p[1]) for p in parts], [runs(p[2]) for p in parts]
        words = [Counter(p[1] + p[2]) for p in parts]
        lengths = [c.total() for c in words]
        self.longest = max(lengths, default=1)
        mean = sum(lengths) / max(1, len(lengths))
        found_in = Counter(w for c in words for w in c)
        postings: dict[str, list[tuple[int, float]]] = {}
        self.shares = []
        for item, (counts, length) in enumerate(zip(words, lengths, strict=True)):
            weights = {w: math.log1p((len(parts) - found_in[w] + 0.5) / (found_in[w] + 0.5)) * n * (K1 + 1)
                       / (n + K1 * (1 - B + B * length / mean)) for w, n in counts.items()}
            own = sum(weights.values())
            shares = {w: weight / own for w, weight in weights.items()}
            common = {w for w in shares if found_in[w] > max(1, COMMON_ITEMS * len(parts))}
            rest = sum(shares[w] for w in common)
            if rest > COMMON_SCORE * LEAST_SCORE:
                common, rest = set(), 0.0
            self.shares.append(shares)
            for w in shares.keys() - common:
                postings.setdefault(w, []).append((item, shares[w] / (LEAST_SCORE - rest)))
        self.ids = {w: i for i, w in enumerate(postings)}
        self.items = [[item for item, _ in p] for p in postings.values()]
        self.weights = [[weight for _, weight in p] for p in postings.values()]
        self.block_most = [[max(w[i:i + BLOCK_ITEMS]) for i in range(0, len(w), BLOCK_ITEMS)] for w in self.weights]
        self.most = [max(w) for w in self.weights]
        blocks = []
        for word, (found, weights) in enumerate(zip(self.items, self.weights, strict=True)):
            best: dict[int, float] = {}
            for item, weight in zip(found, weights, strict=True):
                best[item // BLOCK_ITEMS] = max(weight, best.get(item // BLOCK_ITEMS, 0))
            blocks += [(word, block, weight) for block, weight in best.items()]
        word, self.block, self.block_weight = map(np.array, zip(*blocks, strict=True)) if blocks else [np.zeros(0)] * 3
        self.blocks_of = np.bincount(word.astype(np.int64), minlength=1)
        self.first_block = np.cumsum(self.blocks_of) - self.blocks_of

    def search(self, words: list[int]) -> list[int]:
        """All items whose weights add up to 1 for a passage's distinct word ids, by block-max WAND."""
        least = 1 - 1e-9
        lists = [[self.items[w][0], 0, w] for w in words]
        found = []
        while lists:
            lists.sort()
            bound, pivot = 0.0, None
            for i, (item, _, w) in enumerate(lists):
                bound += self.most[w]
                if bound >= least:
                    pivot = item
                    break
            if pivot is None:
                break
            heads = [x for x in lists[i:] if x[0] == pivot]
            early = lists[:i] + heads
            for x in early:
                x[1] = bisect_left(self.items[x[2]], pivot, x[1])
            early = [x for x in early if x[1] < len(self.items[x[2]])]
            if sum(self.block_most[w][at // BLOCK_ITEMS] for _, at, w in early) >= least:
                score = sum(self.weights[w][at] for _, at, w in early if self.items[w][at] == pivot)
                if score >= least:
                    found.append(pivot)
                following = pivot + 1
            else:
                ends = [self.items[w][min(len(self.items[w]), (at // BLOCK_ITEMS + 1) * BLOCK_ITEMS) - 1]
                        for _, at, w in early]
                later = [x[0] for x in lists if x[0] > pivot]
                following = max(pivot + 1, min([min(ends) + 1, *later]))
            kept = []
            for x in lists:
                if x[0] < following:
                    x[1] = bisect_left(self.items[x[2]], following, x[1])
                    if x[1] == len(self.items[x[2]]):
                        continue
                    x[0] = self.items[x[2]][x[1]]
                kept.append(x)
            lists = kept
        return found

    def _open_passages(self, part: np.ndarray, word: np.ndarray) -> list[int]:
        """Passages of two parts of a text for which some block of items can reach the threshold."""
        many = self.blocks_of[word]
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(self.first_block[word], many)
        width = len(self.names)
        held = np.repeat(part, many) * width + self.block[place]
        held, weight = np.concatenate([held, held - width]), np.tile(self.block_weight[place], 2)
        sums, inverse = np.unique(held, return_inverse=True)
        reached = sums[np.bincount(inverse, weight) >= 1 - 1e-9]
        return np.unique(reached[reached >= 0] // width).tolist()

    def leaks(self, text: str, ids: WordIds) -> list[dict]:
        """The leaked items of a whole text, each with its best passage's score."""
        words = text.lower().split()
        found = np.fromiter(map(ids.__getitem__, words), dtype=np.int64, count=len(words))
        at = np.flatnonzero(found >= 0)
        if not at.size:
            return []
        stride = self.longest + RUN_WORDS
        part, word = np.divmod(np.unique(at // stride * len(self.most) + found[at]), len(self.most))
        best: dict[int, dict] = {}
        for k in self._open_passages(part, word):
            first, last = np.searchsorted(part, [k, k + 2])
            hits = self.search(np.unique(word[first:last]).tolist())
            if hits:
                passage = normal_words(" ".join(words[k * stride:(k + 2) * stride]))
                own, there = runs(passage), set(passage)
            for item in hits:
                score = sum(share for w, share in self.shares[item].items() if w in there)
                question = overlap(self.questions[item], passage, own)
                answer = overlap(self.answers[item], passage, own)
                enough = score >= LEAST_SCORE and min(question, answer) >= LEAST_OVERLAP
                if enough and score > best.get(item, {"score": 0})["score"]:
                    best[item] = {"item": self.names[item], "score": min(1.0, score), "question_overlap": question,
                                  "answer_overlap": answer}
        return [best[item] for item in sorted(best)]


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", name: str = "leaks") -> DataFrame:
    """``docs`` with a column of the test items that every whole text gives away.

    ``items`` has ``item_id`` and ``text``; rows with a null there, and items of
    fewer than LEAST_ITEM_WORDS words, can't leak.  The new column ``name``
    replaces one of that name and is an array of LEAK, empty for a clean, empty
    or null text.  Copies of an item are reported once for each distinct id.
    Rows keep their order only while one index holds all items.
    """
    spark = docs.sparkSession
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL")
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    indexes = max(1, math.ceil(items.count() / INDEX_ITEMS))
    kind = pa.list_(LEAK)
    columns = []
    for i in range(indexes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(indexes)) == i)
        shared = spark.sparkContext.broadcast(sorted((r.item_id, r.text) for r in part.collect()))

        def make(shared=shared):
            index = ItemIndex(shared.value)
            ids = WordIds(index.ids)

            def apply(texts: list) -> pa.Array:
                if len(ids) > CACHE_WORDS:
                    ids.clear()
                return pa.array([index.leaks(t, ids) if t else [] for t in texts], kind)

            return apply

        columns.append(text_function(make, kind)(F.col(text)))
    if indexes == 1:
        return docs.withColumn(name, columns[0])
    keyed = with_row_key(docs)
    found = reduce(DataFrame.union, (keyed.select(*ROW_KEY, column.alias("__found")) for column in columns))
    found = found.where(F.size("__found") > 0).groupBy(*ROW_KEY).agg(F.flatten(F.collect_set("__found")).alias("__found"))
    leaks = F.coalesce("__found", F.array().cast(spark_type(kind)))
    return keyed.join(found, ROW_KEY, "left").withColumn(name, leaks).drop(*ROW_KEY, "__found")


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for every benchmark item that a document gives away."""
    items = table(spark, base_dir, "benchmark")
    found = find_leaks(table(spark, base_dir, "documents").select("doc_id", "text"), items)
    found = found.select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", F.col("leak.item").cast(items.schema["item_id"].dataType).alias("item_id"),
                        "leak.score", "leak.question_overlap", "leak.answer_overlap")

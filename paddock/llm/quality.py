"""Quality rules: a conditional random field labels lines as content or boilerplate.

The labels of a text's lines form a chain.  Each line's features vote for its
label, neighbouring labels vote for each other, and Viterbi decoding finds the
labelling with the highest sum.  The share of words in content lines decides
whether a text is kept.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import sampled, struct_array, table, text_function

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
CONTENT_SHARE = 0.5

#: What the field learns from: labelled documents of each class, and neighbouring lines of each.
SAMPLE_DOCUMENTS = 1000
SAMPLE_LINES = 64

#: Stretches of different texts that make up a chain to learn from.
JOINED = 4

FEATURES = 9
MEASURED = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("content_share", pa.float64()), ("kept", pa.bool_()),
])


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of features and a word count for every line that has a word."""
    rows, counts, seen = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        n = len(words)
        rows.append((
            1.0,
            min(1.0, sum(map(line.count, SYMBOLS)) / n),
            sum(map(str.isupper, words)) / n,
            sum(map(str.isdigit, words)) / n,
            min(2.0, len(line) / n / 10),
            math.log1p(n) / 5,
            len(set(words)) / n,
            float(line.rstrip()[-1] in ".!?"),
            float(line in seen),
        ))
        counts.append(n)
        seen.add(line)
    return np.array(rows, dtype=np.float64).reshape(-1, FEATURES), np.array(counts, dtype=np.int64)


class LineField:
    """A linear chain over two labels, 0 for boilerplate and 1 for content."""

    def __init__(self):
        self.votes = np.zeros((FEATURES, 2))
        self.steps = np.zeros((2, 2))

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The labelling of the highest score, by Viterbi decoding."""
        votes = (features @ self.votes).tolist()
        (bb, bc), (cb, cc) = self.steps.tolist()
        boilerplate, content = votes[0]
        came = []
        for vote_b, vote_c in votes[1:]:
            from_b, from_c = content + cb <= boilerplate + bb, content + cc < boilerplate + bc
            boilerplate, content = (vote_b + (boilerplate + bb if from_b else content + cb),
                                    vote_c + (boilerplate + bc if from_c else content + cc))
            came.append((0 if from_b else 1, 0 if from_c else 1))
        labels = [int(content >= boilerplate)]
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1])

    def fit(self, chains: list[np.ndarray], labels: list[np.ndarray], rounds: int = 120, rate: float = 0.2) -> list[float]:
        """Raise the likelihood of each chain's ``labels``, one for each line.

        Forward and backward sums run over all chains at once, padded to the
        longest.  Returns the mean loss of each round.
        """
        longest = max(map(len, chains))
        x = np.zeros((longest, len(chains), FEATURES))
        there = np.zeros((longest, len(chains)), dtype=bool)
        for i, chain in enumerate(chains):
            x[:len(chain), i], there[:len(chain), i] = chain, True
        target = np.zeros((longest, len(chains), 2))
        for i, own in enumerate(labels):
            target[np.arange(len(own)), i, own] = 1
        moved = [np.zeros_like(self.votes), np.zeros_like(self.steps)]
        losses = []
        for _ in range(rounds):
            votes = x @ self.votes
            forward, backward = [votes[0]], [np.zeros((len(chains), 2))]
            for t in range(1, longest):
                step = votes[t] + np.logaddexp.reduce(forward[-1][:, :, None] + self.steps, axis=1)
                forward.append(np.where(there[t][:, None], step, forward[-1]))
            for t in range(longest - 1, 0, -1):
                step = np.logaddexp.reduce(self.steps + (votes[t] + backward[-1])[:, None, :], axis=2)
                backward.append(np.where(there[t][:, None], step, backward[-1]))
            backward.reverse()
            total = np.logaddexp.reduce(forward[-1], axis=1)
            d_votes, d_steps = np.zeros_like(self.votes), np.zeros_like(self.steps)
            own = np.zeros(len(chains))
            for t in range(longest):
                mine = there[t][:, None]
                d_votes += x[t].T @ (mine * (target[t] - np.exp(forward[t] + backward[t] - total[:, None])))
                own += there[t] * (votes[t] * target[t]).sum(axis=1)
                if t:
                    pairs = forward[t - 1][:, :, None] + self.steps + (votes[t] + backward[t])[:, None, :]
                    pairs = np.exp(pairs - total[:, None, None])
                    wanted = target[t - 1][:, :, None] * target[t][:, None, :]
                    d_steps += (mine[:, :, None] * (wanted - pairs)).sum(axis=0)
                    own += there[t] * (wanted * self.steps).sum(axis=(1, 2))
            losses.append(float((total - own).sum() / there.sum()))
            for weights, gradient, pace in zip((self.votes, self.steps), (d_votes, d_steps), moved, strict=True):
                pace += 0.1 * (gradient / there.sum() - 0.002 * weights - pace)
                weights += 10 * rate * pace
        return losses


def sample_lines(text: str, many: int) -> list[list[float]]:
    """Features of ``many`` neighbouring lines; the text's checksum says where in the text they start."""
    features = line_features(text)[0]
    start = zlib.crc32(text.encode()) % max(1, len(features) - many + 1)
    return features[start:start + many].tolist()


def learn_lines(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS,
                lines: int = SAMPLE_LINES) -> LineField:
    """Train on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) calls good, 1, or bad, 0.

    Of each class, the ``documents`` lowest hashed ids of ``labels`` are looked
    up, and ``lines`` neighbouring lines of each text are used.  Lines carry the label of
    their document, and those of several documents are joined; of texts that share an id the least counts.  Rows with a
    null in any column teach nothing, and without both classes every line
    counts as content.
    """
    kind = pa.list_(pa.list_(pa.float64()))
    sample = text_function(lambda: lambda texts: pa.array([sample_lines(t, lines) for t in texts], kind), kind)
    chosen = sampled(labels.select("doc_id", "quality").where("quality IN (0, 1)"), "doc_id", documents, "quality")
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    rows = rows.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    rows = rows.select("doc_id", "quality", sample("text").alias("lines")).where(F.size("lines") > 0).collect()
    rows.sort(key=lambda r: (r.doc_id, r.quality))
    field = LineField()
    if len({int(r.quality) for r in rows}) == 2:
        field.fit(*joined_chains([(np.array(r.lines), int(r.quality)) for r in rows]))
    return field


def joined_chains(stretches: list[tuple[np.ndarray, int]]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Chains of JOINED stretches of lines from good and bad texts, in mixed order, and the label of each line.

    So the field sees labels change within a text, and learns how seldom they do.
    """
    order = np.random.default_rng(0).permutation(len(stretches)).tolist()
    parts = [[stretches[i] for i in order[start:start + JOINED]] for start in range(0, len(order), JOINED)]
    return ([np.concatenate([lines for lines, _ in part]) for part in parts],
            [np.concatenate([np.full(len(lines), label) for lines, label in part]) for part in parts])


def repeated_words(words: list) -> int:
    """Words inside a window of WINDOW_WORDS words whose sequence occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, upto = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW_WORDS - max(upto, start)
            upto = start + WINDOW_WORDS
    return covered


def measure(text: str, field: LineField) -> tuple:
    """The values of MEASURED for one whole text."""
    words = text.encode().split()
    lines = Counter(line for line in text.split("\n") if line.strip(WHITE_SPACE))
    repeated = repeated_words(words)
    features, counts = line_features(text)
    share = float(counts @ field.decode(features) / counts.sum()) if len(counts) else 0.0
    failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            lines.total() - len(lines), repeated, share, not failed and share >= CONTENT_SHARE)


def assess(docs: DataFrame, field: LineField, text: str = "text", name: str = "quality") -> DataFrame:
    """``docs`` with a column of counts, the share of content and the verdict for every whole text.

    The new column ``name`` replaces one of that name and holds the fields of
    MEASURED.  A text of fewer than LEAST_WORDS words, or one of which more
    than MOST_REPEATED_PERCENT repeats itself, isn't kept, nor is a null or empty one.
    """
    def apply(texts: list) -> pa.Array:
        found = zip(*(measure(t or "", field) for t in texts), strict=True)
        return struct_array(MEASURED, dict(zip(MEASURED.names, map(list, found), strict=True)))

    return docs.withColumn(name, text_function(lambda: apply, MEASURED)(F.col(text)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document; the field learns from the labelled ones."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    field = learn_lines(docs, table(spark, base_dir, "labels"))
    q = F.col("quality")
    return assess(docs, field).select(
        "doc_id", *(q[name].alias(name) for name in MEASURED.names[:5]),
        ((q.n_words < LEAST_WORDS) | (100 * q.n_repeat_words > MOST_REPEATED_PERCENT * q.n_words)).alias("base_failed"),
        q.kept.alias("kept"), q.content_share.alias("content_share"))

"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a run of letters forwards and backwards, byte by byte, and
gives every byte position a probability for each language.  A document's
probabilities are the mean over all its positions.  Runs stand alone, so a
task works out each distinct run once, and a whole text costs one lookup per run.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.rows import sampled, struct_array, table, text_function

UNDETERMINED = "und"

#: Runs of at most this many letters; longer ones are read in several parts.
RUN_LETTERS = 24

#: What the network learns from: documents of each language, and their most frequent runs.
SAMPLE_DOCUMENTS = 400
SAMPLE_RUNS = 20_000

PREDICTED = pa.struct([("lang", pa.string()), ("score", pa.float64())])

#: Runs that a task keeps before it starts afresh; bounds memory only.
CACHE_RUNS = 400_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class ByteGru:
    """Both directions are held side by side: axis 0 is forwards, then backwards."""

    def __init__(self, classes: int, hidden: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed)
        size = lambda *shape: draw.normal(0, 1 / np.sqrt(hidden), shape).astype(np.float32)
        self.weights = {
            "input": size(2, 256, 3 * hidden) * 0.5,
            "gates": size(2, hidden, 2 * hidden),
            "candidate": size(2, hidden, hidden),
            "output": size(2 * hidden, classes),
            "bias": np.zeros(classes, dtype=np.float32),
        }
        self.hidden = hidden

    def forward(self, runs: np.ndarray) -> tuple[np.ndarray, list]:
        """Probabilities (position, run, class) of equally long byte runs (run, position), and the states."""
        w, h = self.weights, self.hidden
        both = np.stack([runs, runs[:, ::-1]])
        state = np.zeros((2, len(runs), h), dtype=np.float32)
        steps = []
        for t in range(runs.shape[1]):
            x = np.stack([w["input"][0][both[0, :, t]], w["input"][1][both[1, :, t]]])
            gates = sigmoid(x[..., :2 * h] + state @ w["gates"])
            update, reset = gates[..., :h], gates[..., h:]
            candidate = np.tanh(x[..., 2 * h:] + (reset * state) @ w["candidate"])
            steps.append((both[:, :, t], state, update, reset, candidate))
            state = state + update * (candidate - state)
        states = np.stack([s[1] for s in steps[1:]] + [state])
        seen = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)
        logits = seen @ w["output"] + w["bias"]
        scores = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True), [steps, seen]

    def gradients(self, runs: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy over all positions, and its gradients by backpropagation through time."""
        w, h = self.weights, self.hidden
        probabilities, (steps, seen) = self.forward(runs)
        length, n, _ = probabilities.shape
        rows = np.arange(n)
        loss = -np.log(probabilities[:, rows, labels] + 1e-9).mean()
        error = probabilities.copy()
        error[:, rows, labels] -= 1
        error /= length * n
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["output"] = np.einsum("tnh,tnc->hc", seen, error)
        grads["bias"] = error.sum(axis=(0, 1))
        back = error @ w["output"].T
        from_output = np.stack([back[..., :h], back[::-1, :, h:]], axis=1)
        carried = np.zeros((2, n, h), dtype=np.float32)
        for t in range(length - 1, -1, -1):
            seen_bytes, state, update, reset, candidate = steps[t]
            carried = carried + from_output[t]
            d_candidate = carried * update * (1 - candidate**2)
            d_held = d_candidate @ w["candidate"].transpose(0, 2, 1)
            d_gates = np.concatenate([carried * (candidate - state) * update * (1 - update),
                                      d_held * state * reset * (1 - reset)], axis=-1)
            grads["candidate"] += (reset * state).transpose(0, 2, 1) @ d_candidate
            grads["gates"] += state.transpose(0, 2, 1) @ d_gates
            d_input = np.concatenate([d_gates, d_candidate], axis=-1)
            for side in range(2):
                np.add.at(grads["input"][side], seen_bytes[side], d_input[side])
            carried = carried * (1 - update) + d_held * reset + d_gates @ w["gates"].transpose(0, 2, 1)
        return float(loss), grads

    def fit(self, runs: list[bytes], labels: np.ndarray, counts: np.ndarray, steps: int = 900,
            batch: int = 256, rate: float = 0.01, seed: int = 11) -> list[float]:
        """Train with Adam on runs drawn by their counts; each step takes runs of one length."""
        draw = np.random.default_rng(seed)
        lengths = np.fromiter(map(len, runs), dtype=np.int64, count=len(runs))
        groups = {}
        for length in np.unique(lengths).tolist():
            members = np.flatnonzero(lengths == length)
            matrix = np.frombuffer(b"".join(runs[i] for i in members), dtype=np.uint8).reshape(-1, length)
            groups[length] = matrix, labels[members], np.cumsum(counts[members], dtype=np.float64)
        sizes = np.array(list(groups))
        share = np.array([g[2][-1] * length for length, g in groups.items()])
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        losses = []
        for step, length in enumerate(draw.choice(sizes, steps, p=share / share.sum()).tolist(), 1):
            matrix, own, total = groups[length]
            picked = np.searchsorted(total, draw.random(batch) * total[-1], side="right").clip(max=len(own) - 1)
            loss, grads = self.gradients(matrix[picked], own[picked])
            losses.append(loss)
            pace = rate * (1 - 0.9 * step / steps)
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return losses


class LanguageModel:
    """A trained network with the languages that its classes stand for."""

    def __init__(self, languages: list[str], network: ByteGru):
        self.languages, self.network = languages, network
        self.letters = re.compile(rf"[^\W\d_]{{1,{RUN_LETTERS}}}")
        self.index: dict[str, int] = {}
        self.sums = np.zeros((0, len(languages) + 1), dtype=np.float32)

    def predict_batch(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """A language and its probability for each text; UNDETERMINED and 0 where there is no letter."""
        if len(self.index) > CACHE_RUNS:
            self.index, self.sums = {}, self.sums[:0]
        split = [self.letters.findall(t.lower()) if t else [] for t in texts]
        new = list({run for runs in split for run in runs if run not in self.index})
        self.index |= {run: i for i, run in enumerate(new, len(self.index))}
        self.sums = np.concatenate([self.sums, self._sum_positions(new)])
        languages, scores = [], []
        for runs in split:
            rows = np.fromiter(map(self.index.__getitem__, runs), dtype=np.int64, count=len(runs))
            total = self.sums[rows].sum(axis=0, dtype=np.float64)
            best = int(total[:-1].argmax()) if total[-1] and len(total) > 1 else None
            languages.append(UNDETERMINED if best is None else self.languages[best])
            scores.append(0.0 if best is None else min(1.0, float(total[best] / total[-1])))
        return languages, scores

    def _sum_positions(self, runs: list[str]) -> np.ndarray:
        """Of each run: its positions' probabilities summed by language, and the number of positions."""
        found = np.zeros((len(runs), len(self.languages) + 1), dtype=np.float32)
        if not self.languages:
            return found
        raw = [run.encode() if any(map(str.isalpha, run)) else b"" for run in runs]
        lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        for length in np.unique(lengths[lengths > 0]).tolist():
            members = np.flatnonzero(lengths == length)
            for part in (members[i:i + 4096] for i in range(0, len(members), 4096)):
                matrix = np.frombuffer(b"".join(raw[k] for k in part.tolist()), dtype=np.uint8).reshape(-1, length)
                found[part, :-1] = self.network.forward(matrix)[0].sum(axis=0)
                found[part, -1] = length
        return found


def learn_languages(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, runs: int = SAMPLE_RUNS) -> LanguageModel:
    """Train on rows of (doc_id, text, lang).

    For each language the ``documents`` rows of the lowest hashed ids are read in
    full, and of their runs the ``runs`` most frequent ones reach the driver.
    Rows with a null id, text or language teach nothing.  Without any row the
    model has no language and answers UNDETERMINED.
    """
    letters = F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{1,{RUN_LETTERS}}})"))
    chosen = sampled(labelled.select("doc_id", "text", "lang"), "doc_id", documents, "lang")
    counted = chosen.select("lang", F.explode(letters).alias("run"))
    counted = counted.groupBy("lang", "run").count()
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "run")
    rows = counted.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= runs)
    found = sorted((r.lang, r.run, r["count"]) for r in rows.select("lang", "run", "count").collect())
    languages = sorted({lang for lang, _, _ in found})
    network = ByteGru(len(languages))
    if languages:
        labels = np.array([languages.index(lang) for lang, _, _ in found])
        counts = np.array([n for _, _, n in found], dtype=np.float64)
        network.fit([run.encode() for _, run, _ in found], labels, counts / np.bincount(labels, counts)[labels])
    return LanguageModel(languages, network)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with a column of the language of every whole text and its probability.

    The new column ``name`` replaces one of that name and holds ``lang`` and
    ``score``.  A null text or one without a letter gets UNDETERMINED and 0.
    """
    languages, network = model.languages, model.network

    def make():
        own = LanguageModel(languages, network)

        def apply(texts: list) -> pa.Array:
            found = own.predict_batch(texts)
            return struct_array(PREDICTED, {"lang": found[0], "score": found[1]})

        return apply

    return docs.withColumn(name, text_function(make, PREDICTED)(F.col(text)))


def held_out(key: str = "doc_id"):
    """True for the quarter of the documents that is kept from learning; a null key is false."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, from a network that learned on three quarters of them."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out()))
    return identify(docs.drop("lang"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))

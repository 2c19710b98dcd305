"""Whitening, filter audit and packing on small rows made up here, against plain versions."""

from __future__ import annotations

import os
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import filter_audit, packing, whitening


# Whitening.

def test_polar_factor_is_orthogonal_and_keeps_the_rest_definite():
    a = np.random.default_rng(1).standard_normal((9, 9))
    a = a + a.T
    sign = whitening.polar_factor(a)
    assert np.allclose(sign @ sign, np.eye(9), atol=1e-12)
    assert np.linalg.eigvalsh(sign @ a).min() > 0


@pytest.mark.parametrize("variances", [
    np.geomspace(1, 1e-6, 12), [5, 5, 5, 2, 2, 1], [3, 1, 0, 0], [0, 0, 0], [4.0], [1e9, 1, 1, 1e-9], [2, 1.5, 1, 0.5]])
def test_directions_equal_an_eigenvalue_decomposition(variances):
    variances = np.array(variances, dtype=float)
    q = np.linalg.qr(np.random.default_rng(2).standard_normal((len(variances),) * 2))[0]
    covariance = (q * variances) @ q.T
    found, vectors = whitening.directions(covariance)
    assert np.allclose(found, np.sort(variances)[::-1], atol=1e-13 * max(1, variances.max()))
    assert np.allclose(vectors.T @ vectors, np.eye(len(variances)), atol=1e-13)
    assert np.allclose((vectors * found) @ vectors.T, covariance, atol=1e-12 * max(1, variances.max()))


def test_whitened_vectors_equal_a_plain_version(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((300, 6)) * [3, 2, 1, 1, 0.5, 0.1]).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist()) for i in range(400)]
    odd = [(None, vectors[1].tolist()), (2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [float("nan")] * 6),
           (2003, [float("inf")] * 6), (2004, [0.5]), (2005, [])]
    df = spark.createDataFrame([(*r, "kept") for r in rows + odd], "vec_id bigint, embedding array<double>, x string")
    learnt, error = whitening.learn_whitening(df)
    x = np.unique(np.vstack([np.floor(vectors * 256), [128, 0, 0, 0, 0, 0], np.zeros(6)]), axis=0)
    assert learnt.vectors == len(x) and learnt.sums == x.sum(axis=0).astype(int).tolist() and error < 1e-10
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(learnt.shares, variances[::-1][:4] / variances.sum())
    found = whitening.whiten(df, learnt, name="x").collect()
    assert len(found) == len(df.collect())
    for row in found:
        entries = row.embedding
        if entries is None or any(c is None or not np.isfinite(c) for c in entries):
            assert row.x is None
            continue
        own = np.floor(np.array(entries + [0.0] * (6 - len(entries))) * 256)
        want = (own - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
        assert np.allclose(np.abs(row.x["values"]), np.abs(want), atol=1e-9)
        assert row.x["deviation"] == sum((learnt.vectors * int(a) - s) ** 2 for a, s in zip(own, learnt.sums, strict=True))


def test_whitening_of_nothing_and_of_one_vector(spark):
    schema = "vec_id bigint, embedding array<float>"
    nothing = spark.createDataFrame([(1, None)], schema)
    assert whitening.whiten(nothing, whitening.learn_whitening(nothing)[0]).first().whitened is None
    same = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], schema)
    learnt, error = whitening.learn_whitening(same)
    assert (learnt.vectors, learnt.shares, error) == (1, [0.0, 0.0], 0.0)
    assert whitening.whiten(same, learnt).first().whitened["values"] == [None, None]


def test_squared_deviations_beyond_64_bits_are_none():
    x = np.array([[2**40, 1], [3, 1]], dtype=np.int64)
    assert whitening.squared_deviations(x, 2, [0, 0]) == [None, 40]
    assert whitening.squared_deviations(x[1:], 2, [1, 1]) == [26]


# Filter audit.

def fails(text: str, seen: bool) -> str:
    words = text.replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    capitals = sum("A" <= c <= "Z" for c in text)
    found = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text),
             any(c in "#$%&*|" for c in text), seen]
    return "".join(f for f, failed in zip("ABCDE", found, strict=True) if failed)


def test_audit_equals_applying_the_filters_in_every_order(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["one", "Two", "THREE", "f#ur", "é"], [9, w, w / 2, w / 9, 1], k=n)) + more
             for n in (3, 250) for w in (0.01, 3) for more in ("", "\tmore", " " + " ".join(map(str, range(300))))]
    docs = [(i, draw.choice(texts), draw.choice(["a", "b", "", None]), "extra") for i in range(200)]
    docs += [(300, None, None, "x"), (301, "", "a", "x"), (301, "", "a", "x"), (302, None, "b", "x")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 302, 2)] + [(None, 1, 1), (4, 1, 1)]
    found = filter_audit.audit(filter_audit.failure_counts(
        spark.createDataFrame(docs, "doc_id bigint, text string, source string, part string"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))).collect()
    first: dict = {}
    for doc, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", doc), doc)
    good, toxic = ({r[0] for r in labels if r[c] == 1} for c in (1, 2))
    want = {}
    for part in {source or "" for _, _, source, _ in docs}:
        own = [(i, fails(text or "", doc > first[text or ""]), doc) for i, (doc, text, source, _) in enumerate(docs)
               if (source or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shares[f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[1] for r in own) - len(gone), sum(r[1] == f for r in own),
                    sum(r[2] in good for r in gone), sum(r[2] in toxic for r in gone), f]
        for key in want:
            if key[0] == part:
                want[key][-1] = shares[want[key][-1]]
    assert {tuple(r[:3]): list(r[3:]) for r in found} == want and len(found) == len(want)


def test_audit_of_no_documents_and_without_labels(spark):
    docs = spark.createDataFrame([(1, "a", "s")], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failure_counts(docs.limit(0), labels)).count() == 0
    rows = filter_audit.audit(filter_audit.failure_counts(docs, labels))
    assert rows.count() == 600 and rows.agg(F.sum("removed")).first()[0] == 120


# Packing.

def padding(sequences) -> int:
    lengths = [sum(piece.length for piece in pieces) for pieces in sequences]
    return sum(packing.WINDOW - n for n in lengths if n & (n - 1))


@pytest.mark.parametrize("lengths", [
    [300] * 20, [1500] * 300, [5] * 1000, [1] * 3000, [1], [2048], [2049, 4096], [1025] * 40,
    [random.Random(i).randint(1, 3000) for i in range(400)]])
def test_sequences_hold_every_token_once_with_little_padding(lengths):
    found = list(packing.pack(lengths))
    assert all(0 < sum(piece.length for piece in pieces) <= packing.WINDOW for pieces in found)
    places = sorted(place for pieces in found for place in pieces)
    for document, length in enumerate(lengths):
        at = 0
        for piece in (p for p in places if p.document == document):
            assert piece.start == at
            at += piece.length
        assert at == length
    assert padding(found) <= 0.02 * sum(lengths)


def test_dealt_windows_are_nearly_equal():
    sizes = [random.Random(i).randint(1, 1000) for i in range(200)]
    window, totals = packing.deal(sizes, 12)
    assert np.bincount(window, sizes, 12).tolist() == totals.tolist()
    assert totals.max() - totals.min() < 20
    assert packing.deal([8, 7, 6, 5, 4], 2)[1].tolist() == [16, 14]


def test_packed_pieces_give_back_the_tokens_of_every_document(spark):
    texts = [None, "", " ", "A b\nc\td", "x" * 5000, "Don't <|endoftext|> stop", "é́ ́x\u0085y ΑΣ ΑΣ Σ", "中文\x1cthe",
             "word " * 5000, "one two", "one two"]
    docs = spark.createDataFrame([(i if i < 10 else None, t, "x") for i, t in enumerate(texts)],
                                 "start bigint, text string, tokens string").repartition(3)
    found = packing.pack_documents(docs, packing.read_tokenizer(), key="start").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in found if r.doc_id == (i if i < 10 else None)), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.tokens for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for sequence in {r.sequence_id for r in found}:
        at = 0
        for r in sorted((r for r in found if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at and len(r.tokens) == 4 * r.length
            at += r.length
        assert at <= packing.WINDOW
    assert packing.pack_documents(docs.limit(0), packing.read_tokenizer(), key="start").count() == 0

"""Operators that compare rows with each other, on small rows made up here."""

from __future__ import annotations

import itertools
import random
import time
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from paddock.llm import chat, components, maintext, passages, simhash, warc


def reachable(nodes, links):
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (200, 201)]
    found = components.components(spark.createDataFrame(links, "x bigint, y bigint"))
    want = {n: r for n, r in reachable({n for link in links for n in link}, links).items() if n != r}
    assert {r.node: r.root for r in found.collect()} == want
    assert components.components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0


def test_file_links_connect_what_close_pairs_connect():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 1 << 63, 5, dtype=np.uint64)
    prints = np.unique([int(c) ^ sum(1 << int(b) for b in draw.integers(0, 64, 3)) for c in centres for _ in range(40)])
    prints = prints.astype(np.uint64)
    references = draw.integers(0, 1 << 63, 6, dtype=np.uint64)
    a, b = simhash.link_file(np.zeros(len(prints), np.int64), prints, references)
    close = [(x, y) for x, y in itertools.combinations(prints.tolist(), 2) if (x ^ y).bit_count() <= 3]
    found = list(zip(a.tolist(), b.tolist(), strict=True))
    assert len(found) < len(prints)
    assert reachable(prints.tolist(), found) == reachable(prints.tolist(), close)


def test_near_duplicates_of_copies_edits_and_odd_rows(spark):
    draw = random.Random(2)
    base = [f"w{draw.randrange(5000)}" for _ in range(600)]
    edited = base[:300] + ["other"] + base[301:]
    rows = [(5, " ".join(base)), (3, " ".join(edited)), (9, " ".join(base).upper()), (1, "something else entirely here"),
            (8, None), (7, ""), (None, " "), (None, " ".join(base)), (1, "something else entirely here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, root string")
    near = (simhash.fingerprint(rows[0][1]) ^ simhash.fingerprint(rows[1][1])).bit_count() <= 3
    low = 3 if near else 5
    found = sorted((str(r.doc_id), r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == sorted([("5", low), ("3", 3), ("9", low), ("1", 1), ("8", 7), ("7", 7), ("None", 7), ("None", low),
                            ("1", 1)])
    kept = sorted(r.doc_id for r in simhash.keep_one_of_each(docs).collect())
    assert kept == sorted({3, low, 1, 7})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("common", [0, 2, 500])
def test_repeated_passages_equal_an_exhaustive_search(spark, monkeypatch, common):
    """Common runs are counted by digest, others searched in automata; the results are the same."""
    monkeypatch.setattr(passages, "SHARD_PASSAGES", common)
    draw = random.Random(3)
    shared = [[draw.choice("abcdefgh") for _ in range(n)] for n in (34, 35, 36, 60, 90)]
    texts = []
    for _ in range(60):
        words = [draw.choice("abcdefgh") for _ in range(draw.randint(0, 60))]
        for passage in draw.choices(shared, k=draw.randint(0, 2)):
            words += passage + [draw.choice("xyz")]
        texts.append(words)
    texts += [["r"] * 80, texts[5], []]
    rows = [(i, " ".join(w) if i % 9 else "\n".join(w)) for i, w in enumerate(texts)] + [(4, " ".join(texts[4])), (None, None)]
    texts += [texts[4], []]
    places = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    want = []
    for words in texts:
        gone = {i + j for i in range(len(words) - 34) if places[tuple(words[i:i + 35])] > 1 for j in range(35)}
        want.append(" ".join(w for i, w in enumerate(words) if i not in gone))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, start int")
    found = passages.remove_repeated(docs).collect()
    assert sorted((str(r.doc_id), r.kept.text) for r in found) == sorted((str(r[0]), w) for r, w in zip(rows, want))


# Pages.

PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li><a href="/x">menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A  title</h1><p>One &amp; two<br>three <b>bold</b></p><aside>Related things to read</aside><p>End.</p>
<div id="comments"><p>First!</p></div></article><form>Your mail</form><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_everything_around_the_article_out(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "just words", "x"),
                                   (5, PAGE[:PAGE.index("three") + 5], "x"), (1, PAGE, "x")],
                                  "page_id bigint, html string, text string")
    penalties = maintext.learn_penalties(pages)
    assert penalties["nav"] > penalties["p"] == maintext.LEAST_PENALTY
    text = "A title\nOne & two three bold\nEnd."
    assert [r.text for r in maintext.extract(pages, penalties).collect()] == [
        text, "", "", "just words", "A title\nOne & two three", text]
    assert maintext.learn_penalties(pages.limit(0)) == {}


@pytest.mark.parametrize("around", ["article", "main", "div", "body"])
def test_links_lists_and_tables_do_not_cut_a_text(around):
    penalties = {"p": 0.02, "h1": 0.02, "div": 8.0, "a": 8.0, "li": 8.0}
    menu = "<ul>" + "<li><a href='/'>menu</a></li>" * 6 + "</ul>"
    inner = ("<h1>Title</h1><p>Short start.</p><ul><li><a href='/1'>one</a></li><li><a href='/2'>two</a></li></ul><p>"
             + "word " * 30 + "<a href='/3'>link</a> tail</p><table><tr><td>cell</td><td>other</td></tr></table>"
             "<div class='related'><ul>" + "<li><a href='/4'>see also</a></li>" * 5 + "</ul></div><p>The last words.</p>")
    content = inner if around == "body" else f"<{around}>{inner}</{around}>"
    page = f"<html><body>{menu}{content}{menu}</body></html>"
    assert maintext.main_text(page, penalties).split("\n") == [
        "Title", "Short start.", "one", "two", "word " * 30 + "link tail", "cell", "other", "The last words."]


STORY = "<h1>Title</h1><p>" + "story " * 20 + "</p>"
STORY_TEXT = "Title\n" + ("story " * 20).strip()


@pytest.mark.parametrize("page", [
    # Comments marked up as articles, also more of them than story, and closed or not.
    f"<article>{STORY}</article><div id='comments'><article class='comment-body'><p>{'nice ' * 9}</p></article></div>",
    f"<article>{STORY}<section class='comments'><article><p>{'nice ' * 90}</p></article></section></article>",
    f"<div class='post'>{STORY}</div><div class='comment-list'>{'<p>nice one indeed</p>' * 40}</div>",
    # Teasers beside the story.
    f"<main>{STORY}</main><aside><article><h2>Other</h2><p>{'teaser ' * 30}</p></article></aside>",
    # Wrappers named after what stands beside the story, and a form around the whole page.
    f"<div class='layout with-sidebar'><div>{STORY}</div><div class='sidebar'>{'<p>beside</p>' * 5}</div></div>",
    f"<form id='page'><div class='has-nav'><article>{STORY}</article></div></form>",
    # A menu that is never closed.
    f"<nav><ul><li>one<li>two<article>{STORY}</article>",
])
def test_articles_come_without_comments_and_teasers(page):
    penalties = {"p": 0.02, "h1": 0.02, "div": 3.0, "article": 0.02, "li": 6.0, "a": 6.0}
    assert maintext.main_text(f"<html><body>{page}</body></html>", penalties) == STORY_TEXT


def test_a_listed_word_in_a_longer_name_does_not_drop_a_paragraph():
    page = f"<article>{STORY}<p class='market-share'>Their share grew.</p><p class='ad'>Buy now.</p></article>"
    assert maintext.main_text(page, {}) == STORY_TEXT + "\nTheir share grew."


def test_best_region_equals_trying_all():
    draw = random.Random(9)
    for _ in range(200):
        scores = [draw.choice([-3.0, -1.0, 0.0, 1.0, 2.0]) for _ in range(draw.randrange(9))]
        sums = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        region = maintext.best_region(scores)
        assert (sum(scores[slice(*region)]) if region else 0) == max([0, *sums])


@pytest.mark.parametrize("piece", ["<p>some words", "<li>item<b>", "<div>x", "</div>y", "<td>z<i>", "<ul><li>a"])
def test_time_grows_with_the_length_of_a_page(piece):
    page = piece * (500_000 // len(piece))
    start = time.perf_counter()
    maintext.main_text(page, {})
    assert time.perf_counter() - start < 15


def test_archives_are_found_and_read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 3)
    long = "é" * 60
    rows = [(i, f"http://www.a{i % 3}.example.com/p?q={i % 5}", long if i % 2 else f"short {i}") for i in range(1, 25)]
    rows += [(30, None, None), (None, "not a url\n", long), (2, "http://x.test/", "short 2"), (2, "http://x.test/", "short 2")]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = warc.archived_pages(spark, str(tmp_path)).collect()
    assert Counter(r.page_id for r in found) == Counter(r[0] for r in rows)
    assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {
        **{i: 1 for i in range(3, 25, 2)}, None: 1}
    assert {r.payload_bytes for r in found if r.page_id == 3} == {120}
    assert {r.payload_bytes for r in found if r.page_id == 30} == {0}


def test_url_keys_reverse_the_host():
    assert warc.url_key("https://www.News.example.com:8080/a b?x=1#top") == "com,example,news:8080)/a%20b?x=1"
    assert warc.url_key(None) == "" and warc.url_key("http://[bad") == "http://[bad"


# Conversations; all turns are made up for these tests.

def cheapest(roles):
    """The least repair cost over every choice of role and way for each turn."""
    best = {0: 0}
    for role in roles:
        table = chat.OPTIONS[role]
        best = {t: min(cost + table[s][t][0] for s, cost in best.items()) for t in range(1, 4)}
    return min(cost + int(chat.CLOSING_COSTS[s]) for s, cost in best.items())


def cost_of(roles, repaired):
    total, before = 0, 0
    for role, (state, merged, inserted) in zip(roles, repaired):
        way = chat.OPTIONS[role][before][state]
        assert way[1:] == (merged, inserted)
        assert state in chat.LEGAL_NEXT[inserted or before] or merged and state == before
        total, before = total + way[0], state
    return total + int(chat.CLOSING_COSTS[before])


def test_repairs_are_legal_and_cheapest():
    for n in range(1, 6):
        for roles in itertools.product(["system", "user", "assistant", None], repeat=n):
            assert cost_of(roles, chat.repair(list(roles))) == cheapest(roles)


def test_legal_conversations_stay_and_odd_ones_are_rendered_whole(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "User ", "a"), (2, 1, "user", None), (3, 0, "system", "s"),
            (None, None, None, None)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, role string, text string, state string")
    found = sorted(chat.repair_turns(turns).collect(), key=lambda r: (r.conv_id or 0, r.position))
    texts = {c: "".join(r.rendered for r in found if r.conv_id == c) for c in (1, 2, 3, None)}
    assert texts == {1: "<|user|>\nhi<|end|>\n<|assistant|>\nyes<|end|>\n", 2: "<|user|>\na\n<|end|>\n",
                     3: "<|system|>\ns<|end|>\n<|user|>\n<|end|>\n", None: "<|user|>\n<|end|>\n"}
    assert chat.repair_turns(turns.limit(0)).count() == 0


def test_a_conversation_cut_into_pieces_is_repaired_as_one(spark):
    draw = random.Random(4)
    roles = draw.choices(["user", "assistant", "system", None], k=400)
    turns = spark.createDataFrame([(7, i, r, "") for i, r in enumerate(roles)], "conv_id int, turn int, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = chat.repair_turns(turns).orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    states = [chat.STATES.index(r.role) for r in found]
    inserted = [chat.STATES.index(r.inserted_before or "") for r in found]
    assert [r.position for r in found] == list(range(400))
    assert cost_of(roles, list(zip(states, (r.merged for r in found), inserted))) == cheapest(roles)


# The pipeline.

@pytest.mark.parametrize("label", [(1, None), (None, "en")])
def test_documents_without_labels_are_kept(spark, label):
    texts = ["some words", "中文", None, "", "12 + 3"]
    docs = spark.createDataFrame([(label[0], t, label[1]) for t in texts], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == ["some words", "中文"]


def test_pipeline_keeps_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = corpus_pipeline.run(spark, odd_dir)
    assert kept.where("NOT decodes").count() == 0
    assert 0 < kept.count() < docs.count()
    names = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(20), odd_dir).columns == names
        assert stage(spark, docs.limit(0), odd_dir).count() == 0

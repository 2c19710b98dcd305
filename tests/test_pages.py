"""Page decoding, the element walk and the extraction rules, on pages built here.

The pages below are made up for the tests: they imitate the layout of a
racing site's race, horse and pedigree pages with a handful of rows each,
including odd rows (a runner without a jockey link, a dead-heat payout,
a pedigree with a missing link, a page cut off mid-character).
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paddock.operators import extract as X
from paddock.plans import pages as J
from paddock.sources import pages as P
from paddock.sources.tables import read_table

CAPTURED = dt.datetime(2025, 4, 6, 9, 0)


def _pages(spark, rows):
    """A stored-pages table from (kind, page_key, html, charset) tuples."""
    data = [(kind, key, CAPTURED, html.encode(charset) if isinstance(html, str) else html)
            for kind, key, html, charset in rows]
    return spark.createDataFrame(data, "kind string, page_key string, captured_at timestamp_ntz, body binary")


def _elements(spark, rows, kind):
    return P.page_elements(_pages(spark, rows), X.TAGS_FOR[kind])


def _head(charset: str) -> str:
    return f'<html><head><meta http-equiv="Content-Type" content="text/html; charset={charset}"></head><body>'


RESULT_HEADER = "".join(f"<th>{h}</th>" for h in
                        ["着順", "枠番", "馬番", "馬名", "性齢", "斤量", "騎手", "タイム", "着差",
                         "単勝", "人気", "馬体重", "調教師"])


def _result_row(rank, no, horse, name, jockey):
    jockey_cell = f'<a href="/jockey/result/recent/{jockey}/">騎手{no}</a>' if jockey else "騎手なし"
    return (f"<tr><td>{rank}</td><td>1</td><td>{no}</td>"
            f'<td><a href="/horse/{horse}/" title="{name}">{name}</a></td><td>牡3</td><td>57</td>'
            f"<td>{jockey_cell}</td><td>1:33.5</td><td></td><td>2.3</td><td>1</td>"
            f"<td>480(+4)</td><td>[東] 調教師</td></tr>")


RACE_PAGE = (
    _head("EUC-JP")
    + '<div class="data_intro"><h1> 皐月賞 </h1>'
    + "<p>芝右2000m / 天候 : 晴 / 芝 : 良 / 発走 : 15:40</p>"
    + "<p>2025年4月20日 3回中山8日目</p></div>"
    + '<table summary="レース結果">' + f"<tr>{RESULT_HEADER}</tr>"
    + _result_row("1", "5", "2022105001", "アルファ", "01234")
    + _result_row("2(降)", "7", "2022105002", "ベータ", None)
    + "</table>"
    + '<table summary="払い戻し"><tr><th>単勝</th><td>5</td><td>230</td><td>1</td></tr>'
    + "<tr><th>複勝</th><td>5<br>7<br>3</td><td>120<br>1,150<br>300</td><td>1<br>9<br>4</td></tr></table>"
    + "</body></html>"
)


def test_decode_is_strict_and_flags_bad_pages(spark):
    good = _head("EUC-JP") + "<p>阪神</p></body></html>"
    raw = good.encode("euc-jp")
    rows = [
        ("race", "ok", good, "euc-jp"),
        # Declares UTF-8 but the bytes are EUC-JP.
        ("day", "mislabelled", raw.replace(b"EUC-JP", b"UTF-8"), None),
        # UTF-8 cut off in the middle of a multibyte character.
        ("race", "cut", (_head("UTF-8") + "<p>阪神</p>").encode("utf-8")[:-6], None),
        ("race", "undeclared", b"<html><p>x</p></html>", None),
    ]
    got = {r.page_key: (r.charset, r.ok, r.text) for r in P.decode_pages(_pages(spark, rows)).collect()}
    assert got["ok"][:2] == ("EUC-JP", True) and "阪神" in got["ok"][2]
    assert got["mislabelled"] == ("UTF-8", False, None)
    assert got["cut"] == ("UTF-8", False, None)
    assert got["undeclared"] == (None, False, None)


def test_walk_closes_implied_tags_and_reads_breaks():
    html = "<table><tr><td>a<td>b<br>c<tr><td>&amp;d</table><p>x<p>y"
    rows = P.walk(html, frozenset({"table", "tr", "td", "p"}))
    cells = [(r[1], r[5], r[7], r[8], r[9]) for r in rows if r[1] == "td"]
    assert cells == [("td", "a", 0, 0, 0), ("td", "b\nc", 0, 0, 1), ("td", "&d", 0, 1, 0)]
    assert [r[5] for r in rows if r[1] == "p"] == ["x", "y"]


def test_extract_results_takes_ids_from_each_row(spark):
    elements = _elements(spark, [("race", "202506030811", RACE_PAGE, "euc-jp")], "race")
    got = sorted(X.extract_results(elements).collect(), key=lambda r: r.horse_no)
    assert [(r.race_id, r.horse_id, r.jockey_id, r.finish_rank, r.horse_name) for r in got] == [
        ("202506030811", "2022105001", "01234", "1", "アルファ"),
        ("202506030811", "2022105002", None, "2(降)", "ベータ"),
    ]
    assert got[0].body_weight == "480(+4)" and got[0].trainer == "[東] 調教師"


def test_extract_payouts_keeps_one_item_per_line(spark):
    elements = _elements(spark, [("race", "202506030811", RACE_PAGE, "euc-jp")], "race")
    got = {r.bet_type: r for r in X.extract_payout_rows(elements).collect()}
    assert (got["単勝"].selection, got["単勝"].payout, got["単勝"].popularity) == ("5", "230", "1")
    assert got["複勝"].selection == "5\n7\n3"
    assert got["複勝"].payout == "120\n1,150\n300"


def test_extract_race_info_last_matching_word_wins(spark):
    elements = _elements(spark, [("race", "202506030811", RACE_PAGE, "euc-jp")], "race")
    (info,) = X.extract_race_info(elements).collect()
    assert (info.race_name, info.surface, info.course_len, info.going, info.weather, info.date_text) == (
        "皐月賞", "芝", "2000", "良", "晴", "2025年4月20日")


def _pedigree_page(n_links: int) -> str:
    links = "".join(f'<td><a href="/horse/{100 + i:010d}/">祖先{i}<br>1990 鹿毛</a></td>' for i in range(n_links))
    return _head("EUC-JP") + f'<table summary="5代血統表"><tr>{links}</tr></table></body></html>'


def test_pedigree_needs_exactly_62_links(spark):
    rows = [("ped", "2022105001", _pedigree_page(62), "euc-jp"),
            ("ped", "2022105002", _pedigree_page(61), "euc-jp")]
    elements = _elements(spark, rows, "ped")
    (complete,) = X.extract_pedigree(elements).collect()
    assert complete.horse_id == "2022105001"
    assert complete.ancestors[0] == "祖先0" and complete.ancestors[61] == "祖先61"
    quarantined = [(r.page_key, r.links) for r in X.pedigree_quarantine(elements).collect()]
    assert quarantined == [("2022105002", 61)]


def test_extracted_results_equal_stored_rows_where_keys_overlap(spark, mid_dir):
    extracted = J.extract_results(spark, mid_dir).drop("captured_at")
    stored = read_table(spark, mid_dir, "race_results").dropDuplicates()
    keys = extracted.select("race_id").distinct().join(stored.select("race_id").distinct(), "race_id")
    assert keys.count() > 0
    a = extracted.join(keys, "race_id", "left_semi")
    b = stored.select(*extracted.columns).join(keys, "race_id", "left_semi")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_extracted_race_info_equals_stored_rows_where_keys_overlap(spark, mid_dir):
    extracted = J.extract_race_info(spark, mid_dir).drop("captured_at")
    stored = read_table(spark, mid_dir, "race_info").dropDuplicates()
    keys = extracted.select("race_id").join(stored.select("race_id"), "race_id").distinct()
    assert keys.count() > 0
    a = extracted.join(keys, "race_id", "left_semi")
    b = stored.select(*extracted.columns).join(keys, "race_id", "left_semi")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_extracted_payouts_equal_stored_rows_where_keys_overlap(spark, mid_dir):
    extracted = J.extract_payouts(spark, mid_dir).drop("captured_at")
    stored = read_table(spark, mid_dir, "payouts").dropDuplicates()
    keys = extracted.select("race_id").join(stored.select("race_id"), "race_id").distinct()
    assert keys.count() > 0
    a = extracted.join(keys, "race_id", "left_semi")
    b = stored.select(*extracted.columns).join(keys, "race_id", "left_semi")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("job", [J.keyed_upsert_results, J.keyed_upsert_history])
def test_keyed_upsert_is_idempotent(job, spark, small_dir):
    first = job(spark, small_dir)
    first_rows = first.count()
    snapshot = spark.createDataFrame(first.collect(), first.schema)
    second = job(spark, small_dir)
    assert second.count() == first_rows
    assert second.exceptAll(snapshot).count() == 0 and snapshot.exceptAll(second).count() == 0


def test_audit_flags_every_page_once(spark, small_dir):
    audit = J.extraction_audit(spark, small_dir)
    pages = J.stored_pages(spark, small_dir).select("kind", "page_key", "captured_at").distinct()
    assert audit.count() == pages.count()
    assert audit.where(F.col("status").isNull()).count() == 0


def test_horse_links_are_numbered_and_cut_at_the_first_break(spark):
    page = (_head("EUC-JP")
            + '<p><a href="/horse/2022105001/">  アルファ &amp; 子 <br>2番手</a>'
            + '<a href="/jockey/result/recent/01234/">騎手</a>'
            + '<a href="/horse/search/">検索</a>'
            + '<a href="https://example.test/horse/2019104321">ガンマ</a></p>'
            + "</body></html>")
    rows = [("race", "202506010101", page, "euc-jp"),
            ("race", "202506010102", _head("EUC-JP") + "<p>リンクなし</p></body></html>", "euc-jp")]
    elements = P.page_elements(_pages(spark, rows), {"a"})
    links = [(r.page_key, r.pos, r.horse_id, r.text)
             for r in X.page_horse_links(elements).orderBy("page_key", "pos").collect()]
    assert links == [("202506010101", 0, "2022105001", "アルファ & 子"),
                     ("202506010101", 1, "2019104321", "ガンマ")]


def test_calendar_days_take_linked_race_cells_once(spark):
    cell = '<td class="RaceCellBox"><a href="../top/race_list.html?kaisai_date={d}"><span>{n}</span></a></td>'
    page = (_head("UTF-8") + '<table class="Calendar_Table"><tr>'
            + cell.format(d="20250405", n="5")
            + '<td class="RaceCellBox"><span>6</span></td>'
            + cell.format(d="20250412", n="12")
            + '<td class="Other"><a href="../top/race_list.html?kaisai_date=20250413">13</a></td>'
            + "</tr></table></body></html>")
    # The same month fetched under two keys stands for a re-fetched page.
    rows = [("calendar", "2025-04", page, "utf-8"), ("calendar", "2025-04-again", page, "utf-8")]
    days = [(r.race_date, r.url)
            for r in X.calendar_days(_elements(spark, rows, "calendar")).orderBy("race_date").collect()]
    assert days == [
        (dt.date(2025, 4, 5), "https://race.example.test/top/race_list.html?kaisai_date=20250405"),
        (dt.date(2025, 4, 12), "https://race.example.test/top/race_list.html?kaisai_date=20250412"),
    ]


def test_decoding_yields_few_pages_at_a_time():
    """Pages made up here: what a task holds as text doesn't grow with the batches that it is given."""
    body = '<meta charset="EUC-JP"><p>良</p>'.encode("EUC-JP")
    count = 3 * P.DECODED_PAGES + 1
    batch = pa.RecordBatch.from_pylist([{"kind": "race", "page_key": str(i), "captured_at": None, "body": body if i else b"\xff"} for i in range(count)])
    parts = list(P._decode_batches(iter([batch])))
    assert max(len(part) for part in parts) == P.DECODED_PAGES
    rows = [row for part in parts for row in part.to_pylist()]
    assert [r["page_key"] for r in rows] == [str(i) for i in range(count)]
    assert [r["ok"] for r in rows] == [False] + [True] * (count - 1) and rows[-1]["text"].endswith("<p>良</p>")


def test_elements_side_by_side_share_their_path():
    first, second = (row for row in P.walk("<table><tr><td>1<td>2</table>", frozenset({"td"})))
    assert first[6] is second[6] and [a["tag"] for a in first[6]] == ["table", "tr"]


def test_walking_takes_few_pages_at_a_time():
    """Pages made up here: a task never holds more of them than it walks at once."""
    body = '<meta charset="UTF-8"><table><tr><td>1<td>2</table>'.encode()
    count = 2 * P.WALKED_PAGES + 1
    batch = pa.RecordBatch.from_pylist([{"kind": "race", "page_key": str(i), "captured_at": None, "body": body if i else b"\xff"} for i in range(count)])
    parts = list(P._walk_batches(frozenset({"td"}), ())(iter([batch])))
    rows = [row for part in parts for row in part.to_pylist()]
    assert max(len({r["page_key"] for r in part.to_pylist()}) for part in parts) == P.WALKED_PAGES
    assert [r["cls"] for r in rows if r["tag"] == P.PAGE_TAG] == ["undecodable"] + ["ok"] * (count - 1)
    cells = [r for r in rows if r["page_key"] == str(count - 1) and r["tag"] == "td"]
    assert [(r["text"], r["row_idx"], r["cell_idx"]) for r in cells] == [("1", 0, 0), ("2", 0, 1)]
    assert [[a["tag"] for a in r["path"]] for r in cells] == [["table", "tr"]] * 2

"""Extraction from odd page layouts and repeated captures, on small pages made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from paddock.operators import extract as X
from paddock.plans import pages as J
from paddock.sources.tables import HISTORY_COLUMNS, RESULT_COLUMNS

HEAD = '<html><head><meta charset="{}"></head><body>'
FIRST, LATER = dt.datetime(2025, 4, 6, 9), dt.datetime(2025, 4, 7, 9)


def store(spark, tmp_path, pages, **tables):
    """A dataset folder with these (kind, page_key, captured_at, html) pages; html may name its charset first."""
    base = str(tmp_path / "tables")
    rows = []
    for kind, key, at, html in pages:
        declared, written = ("UTF-8", "utf-8") if isinstance(html, str) else html[:2]
        body = (HEAD.format(declared) + (html if isinstance(html, str) else html[2]) + "</body></html>").encode(written)
        rows.append((kind, key, at, body))
    frame = spark.createDataFrame(rows, "kind string, page_key string, captured_at timestamp_ntz, body binary")
    frame.write.parquet(os.path.join(base, "race_pages.parquet"))
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def table(headers, rows, summary=""):
    head = "".join(f"<th>{h}</th>" for h in headers)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows)
    return f'<table summary="{summary}"><tr>{head}</tr>{body}</table>'


def results(order, extra=()):
    values = {field: f"{field}の値" for field in X.RESULT_FIELDS}
    return table([*extra, *order], [[*("x" for _ in extra), *(values[f] for f in order)]], X.RESULT_SUMMARY)


def test_moved_and_added_columns_keep_their_fields(spark, tmp_path):
    moved = [*X.RESULT_FIELDS[5:], *X.RESULT_FIELDS[:5]]
    base = store(spark, tmp_path, [("race", "1", FIRST, results(X.RESULT_FIELDS)), ("race", "2", FIRST, results(moved)),
                                   ("race", "3", FIRST, results(moved, ["新 しい"]))])
    rows = J.extract_results(spark, base).collect()
    want = tuple(f"{field}の値" for field in X.RESULT_FIELDS)
    assert {r.race_id: tuple(r[c] for c in RESULT_COLUMNS) for r in rows} == {k: want for k in "123"}
    cells = {(r.page_key, r.field): r.value for r in J.page_cells_by_header(spark, base).collect()}
    assert len(cells) == 3 * len(X.RESULT_FIELDS) + 1
    assert cells["3", "新しい"] == "x" and cells["3", "着順"] == cells["1", "着順"] == "着順の値"


def test_results_of_two_calls_can_be_joined_afterwards(spark, tmp_path):
    page = '<div class="data_intro"><h1>R</h1><p>芝1600m</p></div>' + results(X.RESULT_FIELDS)
    base = store(spark, tmp_path, [("race", "1", FIRST, page)])
    runners, info = J.extract_results(spark, base), J.extract_race_info(spark, base)
    assert runners.join(info, "race_id").count() == 1 == runners.count()


def history(*days):
    return table(X.HISTORY_FIELDS, [[day, *("" for _ in X.HISTORY_FIELDS[1:])] for day in days])


SMALL = "<table><tr><td>x</td></tr></table>"


def test_horse_pages_replace_history_only_if_they_have_one(spark, tmp_path):
    pages = [("horse", "2020000001", FIRST, SMALL * 3),
             ("horse", "2020000002", FIRST, SMALL * 2 + history("2024/01/01")),
             ("horse", "2020000002", LATER, SMALL * 2 + history("2024/02/02", "2024/01/01")),
             ("horse", "2020000002", LATER, SMALL * 2 + history("2024/02/02", "2024/01/01")),
             ("horse", "2020000003", FIRST, SMALL * 3 + history())]
    old = [(f"202000000{i}", 0, "2019/09/09", *(None for _ in HISTORY_COLUMNS[1:])) for i in (1, 2, 3, 4)]
    schema = "horse_id string, source_pos int, " + ", ".join(f"{c} string" for c in HISTORY_COLUMNS)
    base = store(spark, tmp_path, pages, horse_history=(old, schema))
    found = sorted((r.horse_id[-1], r.source_pos, r.race_date) for r in J.keyed_upsert_history(spark, base).collect())
    assert found == [("1", 0, "2019/09/09"), ("2", 0, "2024/02/02"), ("2", 1, "2024/01/01"), ("4", 0, "2019/09/09")]


def test_pages_captured_twice_are_ingested_once(spark, tmp_path):
    pages = [("race", "202501010101", results(X.RESULT_FIELDS)), ("horse", "2020000002", SMALL * 2 + history("2024/01/01"))]
    once = store(spark, tmp_path / "once", [(k, key, FIRST, html) for k, key, html in pages])
    twice = store(spark, tmp_path / "twice", [(k, key, at, html) for k, key, html in pages for at in (FIRST, LATER, LATER)])
    rows = [sorted(map(tuple, J.ingest_crawl_batch(spark, base).collect())) for base in (once, twice)]
    assert rows[0] == rows[1] and ("race_results", 1, 1) in rows[0] and ("horse_history", 1, 1) in rows[0]


def test_upserted_results_replace_or_keep_stored_races(spark, tmp_path):
    schema = ", ".join(f"{c} string" for c in ["race_id", "horse_id", "jockey_id", *RESULT_COLUMNS])
    old = [(race, "h", "j", *("old" for _ in RESULT_COLUMNS)) for race in ("202501010101", "202501010102")]
    base = store(spark, tmp_path, [("race", "202501010101", FIRST, results(X.RESULT_FIELDS))], race_results=(old, schema))
    ranks = lambda skip: {r.race_id[-1]: r.finish_rank for r in J.keyed_upsert_results(spark, base, skip=skip).collect()}
    assert ranks(True) == {"1": "old", "2": "old"}
    assert ranks(False) == {"1": "着順の値", "2": "old"}


def test_audit_names_every_fault(spark, tmp_path):
    tree = '<table summary="5代血統表"><tr>{}</tr></table>'
    links = '<td><a href="/horse/1/">x</a></td>'
    pages = {"undecodable": ("race", ("UTF-8", "euc-jp", "阪神")), "no_table": ("race", "x"), "no_history": ("horse", SMALL * 2),
             "empty_history": ("horse", SMALL * 3 + history()), "short_pedigree": ("ped", tree.format(links * 61)),
             "ok": ("ped", tree.format(links * 62)), "ok card": ("card", "x"), "ok horse": ("horse", SMALL * 2 + history("2024/01/01"))}
    base = store(spark, tmp_path, [(kind, name, FIRST, html) for name, (kind, html) in pages.items()])
    assert {r.page_key: r.status for r in J.extraction_audit(spark, base).collect()} == {n: n.split()[0] if n.startswith("ok") else n for n in pages}


def race_item(race, spans, link="../race/shutuba.html?race_id="):
    times = "".join(f"<span>{s}</span>" for s in spans)
    return f'<li class="RaceList_DataItem"><a href="{link}{race}">r</a><div class="RaceData">{times}</div></li>'


def test_race_days_are_read_in_the_charset_they_are_written_in(spark, tmp_path):
    day = "<ul>{}</ul>".format(race_item("11", ["15:45", "芝", "良", "x"]) + race_item("12", ["R", " 09:30 ", "芝", "良", "x"])
                               + race_item("13", ["", "芝", "良", "x"]) + race_item("14", ["芝"]))
    cell = '<td class="RaceCellBox"><a href="../top/race_list.html?kaisai_date={}">x</a></td>'
    calendar = "<table><tr>" + cell.format("20250406") + cell.format("20250405") + "</tr></table>"
    pages = [("day", "20250406", FIRST, ("UTF-8", "euc-jp", day)), ("day", "20250406", LATER, ("UTF-8", "euc-jp", day.replace("15:45", "15:50"))),
             ("day", "20250405", FIRST, day), ("calendar", "202504", FIRST, calendar), ("calendar", "202504", LATER, calendar)]
    base = store(spark, tmp_path, pages)
    races = {r.race_id: r.time_text for r in J.day_races(spark, base).where("list_date = '20250406'").collect()}
    assert races == {"11": "15:50", "12": "09:30", "13": "23:59", "14": "23:59"}
    programme = J.race_day_programme(spark, base).orderBy("seq").collect()
    assert [(r.seq, r.race_id, r.post_time.hour) for r in programme] == [(0, "12", 9), (1, "11", 15), (2, "13", 23), (3, "14", 23)]
    assert programme[0].url == "https://race.example.test/race/shutuba.html?race_id=12"
    assert {r.day_url[-8:] for r in J.race_day_programme(spark, base, "2025-04-05").collect()} == {"20250405"}
    assert J.race_day_programme(spark, base, "2025-04-07").count() == 0


def test_card_runners_take_ids_from_their_links(spark, tmp_path):
    def runner(no, jockey):
        cells = [no, no, f'<span class="HorseName"><a href="https://x.test/horse/202000000{no}">馬{no}</a></span>', "牡3", "57"]
        link = '<a href="https://x.test/jockey/01234/">騎手</a>' if jockey else "騎手"
        return ('<tr class="HorseList">' + "".join(f"<td>{c}</td>" for c in cells) + f'<td class="Jockey">{link}</td>'
                + "<td>480(+2)</td><td>2.5</td><td></td></tr>")
    heads = "".join(f"<th>{h}</th>" for h in ["枠", *X.CARD_FIELDS[1:7], "オッズ更新", "人気"])
    page = f'<h1 class="RaceName"> 春 </h1><div class="RaceData01">15:45発走 / 芝1600m</div><table><tr>{heads}</tr>{runner(1, True)}{runner(2, False)}</table>'
    base = store(spark, tmp_path, [("card", "1", FIRST, page)])
    card = J.extract_card(spark, base)
    assert card.columns[0] == "race_id" and "captured_at" not in card.columns
    rows = sorted(card.collect(), key=lambda r: r.horse_no)
    assert [(r.horse_id, r.jockey_id, r.bracket_no, r.odds, r.popularity) for r in rows] == [
        ("2020000001", "01234", "1", "2.5", None), ("2020000002", "00000", "2", "2.5", None)]
    assert {(r.race_name, r.race_data) for r in rows} == {("春", "15:45発走 / 芝1600m")}
    (first, _) = J.html_tables(spark, base).orderBy("data_pos").collect()
    assert first.header[0] == "枠" and first.cells[2] == "馬1" and first.data_pos == 0

"""Extraction rules over element rows of stored pages.

``paddock.sources.pages.page_elements`` flattens each page into element
rows once; the rules here pick tables, rows, cells and links out of
those rows with column expressions and aggregations.  Per-row and
per-page groupings are partially aggregated in the task that walked the
page (a page's elements never leave its task before the aggregation),
so the shuffle that follows carries one row per table row or per page,
not every element.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import racing as R
from paddock.operators.schedule import post_time
from paddock.sources.pages import clean_text, first_line, has_class, inside, nearest
from paddock.sources.tables import CARD_COLUMNS, HISTORY_COLUMNS, RESULT_COLUMNS

PAGE = ["kind", "page_key", "captured_at"]

# Table summaries on race and pedigree pages.
RESULT_SUMMARY = "レース結果"
PAYOUT_SUMMARY = "払い戻し"
PEDIGREE_SUMMARY = "5代血統表"
HISTORY_FIRST_HEADER = "日付"
PEDIGREE_SIZE = 62

# Header texts of the columns, without white space and in NFKC form, in page order.
RESULT_FIELDS = "着順 枠番 馬番 馬名 性齢 斤量 騎手 タイム 着差 単勝 人気 馬体重 調教師".split()
HISTORY_FIELDS = """日付 開催 天気 R レース名 映像 頭数 枠番 馬番 オッズ 人気 着順 騎手 斤量 距離 馬場 馬場指数 タイム 着差
タイム指数 通過 ペース 上り 馬体重 厩舎コメント 備考 勝ち馬(2着馬) 賞金""".split()
CARD_FIELDS = "枠番 馬番 馬名 性齢 斤量 騎手 馬体重(増減) 単勝 人気".split()

# Headers that stand for a field of another name.
SAME_FIELDS = {"枠": "枠番", "オッズ更新": "単勝", "予想オッズ": "単勝"}

# Words of a race page's intro block.
GOINGS = ["良", "稍重", "重", "不良"]
WEATHERS = ["晴", "曇", "小雨", "雨", "小雪", "雪"]

# Site root that replaces a leading ".." in calendar links.
RACE_SITE = "https://race.example.test"

TAGS_FOR = {
    "race": {"table", "tr", "td", "th", "a", "div", "h1", "p"},
    "horse": {"table", "tr", "td", "th"},
    "ped": {"table", "a"},
    "card": {"table", "tr", "td", "a", "span", "h1", "div"},
    "calendar": {"td", "a"},
    "day": {"li", "a", "div", "span"},
}
ALL_TAGS = frozenset(set().union(*TAGS_FOR.values()))


def _of_kind(elements: DataFrame, kind: str) -> DataFrame:
    return elements.where(F.col("kind") == kind)


# ---------------------------------------------------------------------------
# Tables.

def table_rows(elements: DataFrame) -> DataFrame:
    """One row per table row: its cells' texts in order, and a header flag.

    ``cells`` holds each ``td``/``th`` text cleaned (trimmed, empty as
    null); ``raw_cells`` keeps the untrimmed text; ``is_header`` is true
    when every cell is a ``th``.
    """
    cells = elements.where(F.col("tag").isin("td", "th") & F.col("row_idx").isNotNull())
    rows = cells.groupBy(*PAGE, "table_idx", "row_idx").agg(
        F.array_sort(F.collect_list(F.struct("cell_idx", "tag", "text"))).alias("_c"))
    return rows.select(
        *PAGE, "table_idx", "row_idx",
        F.transform("_c", lambda c: clean_text(c["text"])).alias("cells"),
        F.transform("_c", lambda c: c["text"]).alias("raw_cells"),
        F.transform("_c", lambda c: c["tag"]).alias("cell_tags"),
        F.forall("_c", lambda c: c["tag"] == "th").alias("is_header"),
    )


def tables(elements: DataFrame) -> DataFrame:
    """One row per table element: ordinal, summary and class."""
    return elements.where(F.col("tag") == "table").select(
        *PAGE, "table_idx", F.col("summary"), F.col("cls"))


def header_fields(rows: DataFrame) -> DataFrame:
    """(table, field, cell): where each field of a table's last header row stands; the first of a name counts."""
    @F.arrow_udf("string")
    def field(texts: pa.Array) -> pa.Array:
        plain = ["".join(unicodedata.normalize("NFKC", t).split()) for t in texts.to_pylist()]
        return pa.array([SAME_FIELDS.get(t, t) for t in plain], pa.string())

    headers = rows.where("is_header").groupBy(*PAGE, "table_idx").agg(F.max_by("cells", "row_idx").alias("_header"))
    cells = headers.select(*PAGE, "table_idx", F.posexplode("_header").alias("cell", "_text"))
    named = cells.where(F.col("_text").isNotNull()).withColumn("field", field("_text"))
    return named.groupBy(*PAGE, "table_idx", "field").agg(F.min("cell").alias("cell"))


def with_named_cells(rows: DataFrame, all_rows: DataFrame, columns: list[str], fields: list[str]) -> DataFrame:
    """Adds ``columns`` from the cells under the headers ``fields``, so a moved or extra column shifts nothing.

    A field that no header names is taken from its usual position, unless
    another field's header stands there.
    """
    known = header_fields(all_rows).where(F.col("field").isin(*fields))
    places = known.groupBy(*PAGE, "table_idx").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "cell"))).alias("_at"))
    joined = rows.join(places, PAGE + ["table_idx"], "left")
    free = lambda i: ~F.coalesce(F.array_contains(F.map_values("_at"), i), F.lit(False))
    return joined.withColumns({
        column: F.get("cells", F.coalesce(F.try_element_at("_at", F.lit(field)), F.when(free(i), F.lit(i))))
        for i, (column, field) in enumerate(zip(columns, fields, strict=True))})


def page_cells(elements: DataFrame) -> DataFrame:
    """Every cell of the result, history and card tables, named by its header.

    The table is the result table of race pages, the first with a date and a
    finish column on horse pages and the first of card pages.
    """
    rows = table_rows(elements)
    fields = header_fields(rows)
    both = fields.groupBy(*PAGE, "table_idx").agg(F.collect_set("field").alias("_fields"))
    past = F.array_contains("_fields", HISTORY_FIRST_HEADER) & F.array_contains("_fields", RESULT_FIELDS[0])
    found = tables(elements).join(both, PAGE + ["table_idx"], "left")
    chosen = found.where(F.when(F.col("kind") == "race", F.col("summary") == RESULT_SUMMARY)
                         .when(F.col("kind") == "horse", past).otherwise(F.col("kind") == "card"))
    chosen = chosen.groupBy(*PAGE).agg(F.min("table_idx").alias("table_idx"))
    data = with_data_pos(rows.where(F.exists("cell_tags", lambda t: t == "td")).join(chosen, PAGE + ["table_idx"]))
    return data.join(fields, PAGE + ["table_idx"]).select(
        *PAGE, F.col("data_pos").alias("row_pos"), "field", F.get("cells", F.col("cell")).alias("value"))


def html_tables(elements: DataFrame) -> DataFrame:
    """Every table of every page, one row per table row, in document order.

    ``header`` is the table's first header row (its second, when the
    header spans two rows); ``data_pos`` numbers the rows that hold data
    cells, from 0.
    """
    rows = table_rows(elements)
    headers = rows.where("is_header").groupBy(*PAGE, "table_idx").agg(
        F.max_by("cells", "row_idx").alias("header"))
    data = with_data_pos(rows.where(~F.col("is_header")))
    return (data.join(tables(elements), PAGE + ["table_idx"], "left")
            .join(headers, PAGE + ["table_idx"], "left")
            .select(*PAGE, "table_idx", "summary", "header", "row_idx", "data_pos", "cells"))


def with_data_pos(data_rows: DataFrame) -> DataFrame:
    """Numbers the data rows of each table from 0 in document order.

    The window is one table of one page, a group bounded by the page.
    """
    w = Window.partitionBy(*PAGE, "table_idx").orderBy("row_idx")
    return data_rows.withColumn("data_pos", (F.row_number().over(w) - 1).cast("int"))


def _row_links(elements: DataFrame) -> DataFrame:
    return elements.where((F.col("tag") == "a") & F.col("row_idx").isNotNull())


# ---------------------------------------------------------------------------
# Race pages.

def result_rows(elements: DataFrame) -> DataFrame:
    """Result rows of race pages with their place in the table, and IDs from each row's own links."""
    race = _of_kind(elements, "race")
    result_tables = tables(race).where(F.col("summary") == RESULT_SUMMARY).select(*PAGE, "table_idx")
    all_rows = table_rows(race).join(result_tables, PAGE + ["table_idx"])
    rows = with_named_cells(all_rows.where(~F.col("is_header")), all_rows, RESULT_COLUMNS, RESULT_FIELDS)
    links = _row_links(race).groupBy(*PAGE, "table_idx", "row_idx").agg(
        F.min_by(F.when(F.col("href").startswith("/horse"), F.col("href")),
                 F.when(F.col("href").startswith("/horse"), F.col("pos"))).alias("_h"),
        F.min_by(F.when(F.col("href").startswith("/jockey"), F.col("href")),
                 F.when(F.col("href").startswith("/jockey"), F.col("pos"))).alias("_j"))
    joined = rows.join(links, PAGE + ["table_idx", "row_idx"], "left")
    return joined.select(
        F.col("page_key").alias("race_id"),
        R.first_digit_run("_h").alias("horse_id"),
        R.first_digit_run("_j").alias("jockey_id"),
        *RESULT_COLUMNS,
        "captured_at",
        "row_idx",
    )


def extract_results(elements: DataFrame) -> DataFrame:
    """Result rows of race pages in the form of the stored table."""
    return result_rows(elements).drop("row_idx")


def whole_result_pages(elements: DataFrame) -> DataFrame:
    """The newest capture of each race that has a result table."""
    found = tables(_of_kind(elements, "race")).where(F.col("summary") == RESULT_SUMMARY)
    return found.groupBy("kind", "page_key").agg(F.max("captured_at").alias("captured_at"))


def corrections(stored: DataFrame, elements: DataFrame) -> DataFrame:
    """Fields in which the newest result page of a race differs from its stored rows.

    A runner on one side only differs in every field that it has there.  Races that
    are missing on either side don't count.
    """
    key, fields = ["race_id", "horse_id"], ["jockey_id", *RESULT_COLUMNS]
    newest = whole_result_pages(elements)
    rows = result_rows(elements.join(newest, PAGE, "left_semi")).where(F.col("horse_id").isNotNull())
    own = F.struct(*(clean_text(c).alias(c) for c in fields))
    page = rows.groupBy(*key).agg(F.min_by(own, "row_idx").alias("page"))
    kept = stored.groupBy(*key).agg(F.min(own).alias("stored"))
    races = newest.select(F.col("page_key").alias("race_id"), "captured_at").join(stored.select("race_id").distinct(), "race_id")
    both = kept.join(page, key, "full").join(races, "race_id")
    values = F.inline(F.array(*(F.struct(F.lit(c).alias("field"), F.col("stored")[c].alias("stored_value"),
                                         F.col("page")[c].alias("page_value")) for c in fields)))
    return both.select(*key, "captured_at", values).where(~F.col("stored_value").eqNullSafe(F.col("page_value"))).select(
        *key, "field", "stored_value", "page_value", "captured_at")


def extract_payout_rows(elements: DataFrame) -> DataFrame:
    """Payout table rows as stored: one row per bet type, items one per line."""
    race = _of_kind(elements, "race")
    pay_tables = tables(race).where(F.col("summary") == PAYOUT_SUMMARY).select(*PAGE, "table_idx")
    rows = table_rows(race).join(pay_tables, PAGE + ["table_idx"])
    head = F.array_position("cell_tags", "th")
    tds = F.filter(F.arrays_zip("cell_tags", "cells"), lambda z: z["cell_tags"] == "td")
    return rows.where(head > 0).select(
        F.col("page_key").alias("race_id"), "captured_at",
        F.element_at("cells", head.cast("int")).alias("bet_type"),
        *[F.get(tds, i)["cells"].alias(n) for i, n in enumerate(["selection", "payout", "popularity"])],
    ).select("race_id", "bet_type", "selection", "payout", "popularity", "captured_at")


def _words(text_col) -> F.Column:
    return F.regexp_extract_all(text_col, F.lit(r"(?U)\w+"), 0)


def _last(words, rule) -> F.Column:
    return F.try_element_at(F.filter(words, rule), F.lit(-1))


def extract_race_info(elements: DataFrame) -> DataFrame:
    """Name, surface, distance, going, weather and date from a race page's intro block.

    Words are maximal runs of Unicode word characters in the first two
    paragraphs of ``div.data_intro``; each field takes the last word that
    matches its rule.
    """
    race = _of_kind(elements, "race")
    intro = race.where((F.col("tag") == "div") & has_class("data_intro")).groupBy(*PAGE).agg(
        F.min("pos").alias("_intro"))
    inner = race.where(F.col("tag").isin("h1", "p")).withColumn("_in", nearest("div", "data_intro"))
    parts = inner.join(intro, PAGE).where(F.col("_in") == F.col("_intro")).groupBy(*PAGE).agg(
        F.min_by("text", F.when(F.col("tag") == "h1", F.col("pos"))).alias("_h1"),
        F.array_sort(F.collect_list(F.when(F.col("tag") == "p", F.struct("pos", "text")))).alias("_ps"))
    words = F.flatten(F.transform(F.slice("_ps", 1, 2), lambda p: _words(p["text"])))
    pages = intro.join(parts, PAGE, "left").withColumn("_w", words)
    surface_word = lambda w: F.when(w.contains("障"), F.lit("障害")).when(w.isin("芝", "ダート"), w)
    return pages.select(
        F.col("page_key").alias("race_id"), "captured_at",
        clean_text("_h1").alias("race_name"),
        _last(F.transform("_w", surface_word), lambda s: s.isNotNull()).alias("surface"),
        R.first_digit_run(_last("_w", lambda w: w.contains("m"))).alias("course_len"),
        _last("_w", lambda w: w.isin(*GOINGS)).alias("going"),
        _last("_w", lambda w: w.isin(*WEATHERS)).alias("weather"),
        _last("_w", lambda w: w.contains("年")).alias("date_text"),
    )


# ---------------------------------------------------------------------------
# Horse pages.

def history_tables(elements: DataFrame) -> DataFrame:
    """Per horse page that has one, the ordinal of its history table.

    Table 2 if its first header cell reads 日付, else table 3 where there is one.
    """
    horse = _of_kind(elements, "horse")
    counts = tables(horse).groupBy(*PAGE).agg(F.count(F.lit(1)).alias("n_tables"))
    first_header = horse.where((F.col("tag") == "th") & (F.col("table_idx") == 2)).groupBy(*PAGE).agg(
        F.min_by("text", F.struct("row_idx", "cell_idx")).alias("_first"))
    second = F.coalesce(clean_text("_first") == HISTORY_FIRST_HEADER, F.lit(False))
    chosen = counts.join(first_header, PAGE, "left").select(
        *PAGE, "n_tables", F.when(second, F.lit(2)).otherwise(F.lit(3)).alias("table_idx"))
    return chosen.where(F.col("table_idx") < F.col("n_tables"))


def extract_history(elements: DataFrame) -> DataFrame:
    """Past-start rows of horse pages, with the horse ID and row position."""
    horse = _of_kind(elements, "horse")
    all_rows = table_rows(horse).join(history_tables(horse).select(*PAGE, "table_idx"), PAGE + ["table_idx"])
    rows = all_rows.where(~F.col("is_header") & F.exists("cell_tags", lambda t: t == "td"))
    numbered = with_named_cells(with_data_pos(rows), all_rows, HISTORY_COLUMNS, HISTORY_FIELDS)
    return numbered.select(
        F.col("page_key").alias("horse_id"), "captured_at",
        F.col("data_pos").alias("source_pos"),
        *HISTORY_COLUMNS,
    )


# ---------------------------------------------------------------------------
# Pedigree pages.

def pedigree_links(elements: DataFrame) -> DataFrame:
    """Per pedigree page, the names of its ancestor links in document order."""
    ped = _of_kind(elements, "ped")
    tree = tables(ped).where(F.col("summary") == PEDIGREE_SUMMARY).groupBy(*PAGE).agg(
        F.min("table_idx").alias("table_idx"))
    links = ped.where((F.col("tag") == "a") & F.col("href").rlike(r"/horse/[0-9]+"))
    names = links.join(tree, PAGE + ["table_idx"]).groupBy(*PAGE).agg(
        F.array_sort(F.collect_list(F.struct("pos", first_line("text").alias("name")))).alias("_l"))
    return tree.join(names, PAGE, "left").select(
        *PAGE, F.coalesce(F.transform("_l", lambda s: s["name"]), F.array().cast("array<string>"))
        .alias("ancestors"))


def extract_pedigree(elements: DataFrame) -> DataFrame:
    """Complete pedigrees (exactly 62 ancestor links) of pedigree pages."""
    return pedigree_links(elements).where(F.size("ancestors") == PEDIGREE_SIZE).select(
        F.col("page_key").alias("horse_id"), "captured_at", "ancestors")


def pedigree_quarantine(elements: DataFrame) -> DataFrame:
    """Pedigree pages whose tree does not hold exactly 62 ancestor links."""
    return pedigree_links(elements).where(F.size("ancestors") != PEDIGREE_SIZE).select(
        *PAGE, F.size("ancestors").alias("links"))


# ---------------------------------------------------------------------------
# Card, calendar and race-day pages.

def extract_card(elements: DataFrame) -> DataFrame:
    """Declared runners of race-card pages, with conditions on every runner."""
    card = _of_kind(elements, "card")
    runner_rows = card.where((F.col("tag") == "tr") & has_class("HorseList")).select(
        *PAGE, "table_idx", "row_idx", F.col("pos").alias("_tr"))
    all_rows = table_rows(card)
    rows = with_named_cells(all_rows.join(runner_rows, PAGE + ["table_idx", "row_idx"]), all_rows,
                            CARD_COLUMNS, CARD_FIELDS)
    links = _row_links(card).withColumn("_in_tr", nearest("tr", "HorseList"))
    horse_link = links.where(inside("span", "HorseName")).groupBy(*PAGE, "_in_tr").agg(
        F.min_by("href", "pos").alias("_h"))
    jockey_link = links.where(inside("td", "Jockey")).groupBy(*PAGE, "_in_tr").agg(
        F.min_by("href", "pos").alias("_j"))
    heads = card.where(F.col("tag").isin("h1", "div")).groupBy(*PAGE).agg(
        F.min_by("text", F.when((F.col("tag") == "h1") & has_class("RaceName"), F.col("pos"))).alias("_name"),
        F.min_by("text", F.when((F.col("tag") == "div") & has_class("RaceData01"), F.col("pos"))).alias("_data"))
    joined = (rows.join(horse_link.withColumnRenamed("_in_tr", "_tr"), PAGE + ["_tr"], "left")
              .join(jockey_link.withColumnRenamed("_in_tr", "_tr"), PAGE + ["_tr"], "left")
              .join(heads, PAGE, "left"))
    jockey_parts = F.split("_j", "/")
    return joined.select(
        F.col("page_key").alias("race_id"),
        F.substring_index("_h", "/", -1).alias("horse_id"),
        F.coalesce(F.try_element_at(jockey_parts, F.lit(-2)), F.lit("00000")).alias("jockey_id"),
        *CARD_COLUMNS,
        clean_text("_name").alias("race_name"),
        clean_text("_data").alias("race_data"),
        "captured_at",
    )


def calendar_days(elements: DataFrame) -> DataFrame:
    """Race days listed on calendar pages, with the absolute URL of each day's list."""
    cal = _of_kind(elements, "calendar")
    links = cal.where((F.col("tag") == "a") & F.col("href").isNotNull()).withColumn(
        "_cell", nearest("td", "RaceCellBox")).where(F.col("_cell").isNotNull())
    first = links.groupBy(*PAGE, "_cell").agg(F.min_by("href", "pos").alias("href"))
    day = F.regexp_extract("href", r"=([0-9]{8})$", 1)
    return first.select(F.try_to_date(F.nullif(day, F.lit("")), "yyyyMMdd").alias("race_date"),
                        absolute_url(F.col("href")).alias("url")).distinct()


def day_races(elements: DataFrame) -> DataFrame:
    """Races listed on race-day pages, with the start-time text (23:59 when not shown).

    Where captures of a day differ on a race, the latest counts.
    """
    day = _of_kind(elements, "day")
    inside_item = day.withColumn("_li", nearest("li", "RaceList_DataItem")).where(F.col("_li").isNotNull())
    first_link = inside_item.where(F.col("tag") == "a").groupBy(*PAGE, "_li").agg(
        F.min_by("href", "pos").alias("url"))
    spans = inside_item.where((F.col("tag") == "span") & inside("div", "RaceData")).groupBy(*PAGE, "_li").agg(
        F.array_sort(F.collect_list(F.struct("pos", "text"))).alias("_s"))
    items = first_link.join(spans, PAGE + ["_li"], "left")
    n = F.coalesce(F.size("_s"), F.lit(0))
    picked = F.when(n == 4, F.get("_s", 0)["text"]).when(n == 5, F.get("_s", 1)["text"])
    time_text = F.coalesce(clean_text(picked), F.lit("23:59"))
    listed = items.select(F.col("page_key").alias("list_date"), R.id_from_url("url").alias("race_id"),
                          F.struct("captured_at", "url", time_text.alias("time_text")).alias("_item"))
    latest = listed.groupBy("list_date", "race_id").agg(F.max("_item").alias("_item"))
    return latest.select("list_date", "race_id", "_item.url", "_item.time_text")


def absolute_url(url) -> F.Column:
    """A link of a race-day or calendar page with its leading ``..`` replaced by the site."""
    return F.when(url.startswith(".."), F.concat(F.lit(RACE_SITE), F.substring(url, 3, 1 << 20))).otherwise(url)


def race_day_programme(days: DataFrame, races: DataFrame, date: str | None = None) -> DataFrame:
    """The races of one day of ``calendar_days`` in starting order, from ``day_races``.

    ``date`` reads like 2025-04-06; without it the latest listed day counts.
    A race without a readable time comes last, at 23:59.
    """
    latest = days.agg(F.max("race_date").alias("race_date")) if date is None else None
    day = days.join(latest, "race_date") if date is None else days.where(F.col("race_date") == F.lit(date).cast("date"))
    day = day.groupBy("race_date").agg(F.min("url").alias("day_url"))
    listed = races.join(day.withColumn("list_date", F.date_format("race_date", "yyyyMMdd")), "list_date")
    listed = listed.withColumn("_late", F.lit("23:59")).select(
        "race_id", F.coalesce(post_time("list_date", "time_text"), post_time("list_date", "_late")).alias("post_time"),
        absolute_url(F.col("url")).alias("url"), "day_url")
    order = Window.partitionBy("day_url").orderBy("post_time", "race_id")
    return listed.select((F.row_number().over(order) - 1).cast("int").alias("seq"), "*")


def page_horse_links(elements: DataFrame) -> DataFrame:
    """Every link to a horse page, numbered in document order within its page."""
    links = elements.where((F.col("tag") == "a") & F.col("href").rlike(r"/horse/[0-9]+"))
    w = Window.partitionBy(*PAGE).orderBy("pos")
    return links.select(
        *PAGE, (F.row_number().over(w) - 1).cast("int").alias("pos"),
        F.regexp_extract("href", r"/horse/([0-9]+)", 1).alias("horse_id"),
        first_line("text").alias("text"))


# ---------------------------------------------------------------------------
# Page audit.

def extraction_audit(decoded: DataFrame, elements: DataFrame) -> DataFrame:
    """Usable or not, for every stored page, with the reason when not.

    ``decoded`` is every page with its ``ok`` flag; ``elements`` the
    element rows of the decodable ones.
    """
    n_tables = tables(elements).groupBy(*PAGE).agg(F.count(F.lit(1)).alias("_tables"))
    hist = history_tables(elements)
    hist_rows = table_rows(_of_kind(elements, "horse")).where(
        ~F.col("is_header") & F.exists("cell_tags", lambda t: t == "td")).join(
        hist.select(*PAGE, "table_idx"), PAGE + ["table_idx"]).groupBy(*PAGE).agg(
        F.count(F.lit(1)).alias("_hist_rows"))
    ped = pedigree_links(elements).select(*PAGE, F.size("ancestors").alias("_links"))
    pages = (decoded.select(*PAGE, "ok")
             .join(n_tables, PAGE, "left").join(hist_rows, PAGE, "left").join(ped, PAGE, "left"))
    tables_n = F.coalesce(F.col("_tables"), F.lit(0))
    status = (F.when(~F.col("ok"), F.lit("undecodable"))
              .when((F.col("kind") == "race") & (tables_n == 0), F.lit("no_table"))
              .when((F.col("kind") == "horse") & (tables_n < 3), F.lit("no_history"))
              .when((F.col("kind") == "horse") & (F.coalesce(F.col("_hist_rows"), F.lit(0)) == 0),
                    F.lit("empty_history"))
              .when((F.col("kind") == "ped") & (F.coalesce(F.col("_links"), F.lit(0)) != PEDIGREE_SIZE),
                    F.lit("short_pedigree"))
              .otherwise(F.lit("ok")))
    return pages.select("kind", "page_key", "captured_at", status.alias("status"))

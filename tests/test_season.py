"""Bets and corrections of the season tables: small cases made up here, and plain versions over the stored tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from paddock.operators import betting as B
from paddock.operators import extract as X
from paddock.plans import pages as J
from paddock.sources.tables import RESULT_COLUMNS

DAY = dt.date(2025, 4, 6)


def test_place_and_quinella_bets_are_settled_by_their_numbers(spark):
    scored = [("gbt", "r1", DAY, no, score) for no, score in [(1, 0.9), (2, 0.6), (3, 0.2), (4, 0.2), (None, 0.95), (12, None)]]
    numbers = B.picked_numbers(spark.createDataFrame(scored, "model string, race_id string, race_date date, horse_no int, score double"))
    rows = [("r1", "複勝", "1\n3", "1,100\n250", "1\n2"), ("r1", "馬連", "2 - 1", "870", "1"), ("r1", "馬単", "2 → 1", "9,000", "1"),
            ("r2", "複勝", "2", "100", "1")]
    payouts = B.with_numbers(B.expand_payouts(spark.createDataFrame(
        rows, "race_id string, bet_type string, selection string, payout string, popularity string")))
    found = {(r.bet_type, r.selection): r for r in B.settle_numbers(B.place_and_quinella(numbers), payouts).collect()}
    assert len(found) == 5 + 10
    assert {k[1]: r.returned for k, r in found.items() if r.returned} == {"1": 1100, "3": 250, "1-2": 870}
    assert {k[1] for k, r in found.items() if r.pick_threshold} == {"1", "2", "1-2"}
    # The runner without a number has the best rank, so three ranks leave room for numbers 1 and 2.
    assert {k[1] for k, r in found.items() if r.pick_top_n} == {"1", "2", "1-2"}
    assert found["馬連", "3-12"].profit == -100 and found["複勝", "1"].race_date == DAY


def result_page(rows, end="</html>"):
    head = "".join(f"<th>{h}</th>" for h in X.RESULT_FIELDS)
    body = "".join("<tr>" + "".join(
        f"<td><a href='/{'horse' if c == 'horse_name' else 'jockey'}/{i}/'>{v}</a></td>" if c in ("horse_name", "jockey") and i else f"<td>{v}</td>"
        for c, v in zip(RESULT_COLUMNS, values, strict=True)) + "</tr>" for i, values in rows)
    return (f"<html><head><meta charset='utf-8'></head><body><table summary='{X.RESULT_SUMMARY}'><tr>{head}</tr>{body}</table></body>{end}").encode()


def test_corrections_come_from_the_newest_whole_page(spark, tmp_path):
    values = lambda rank, odds="1.5": [rank, "1", "2", "name", "牡3", "57", "jo", "1:33.5", "", odds, "1", "480(0)", "tr"]
    at = [dt.datetime(2025, 4, 6 + i) for i in range(4)]
    pages = [("race", "1", at[0], result_page([(11, values("1"))])),
             ("race", "1", at[1], result_page([(11, values("失")), (12, values("2")), (12, values("9")), (None, values("3"))])),
             ("race", "1", at[2], result_page([(11, values("5"))], end="")), ("race", "1", at[3], b"<html>error</html>"),
             ("race", "2", at[0], result_page([(11, values("1"))]))]
    stored = [("1", "11", "11", *values("1")), ("1", "11", "11", *values("1")), ("1", "13", "13", *values("4")), ("3", "11", "11", *values("1"))]
    columns = ["race_id", "horse_id", "jockey_id", *RESULT_COLUMNS]
    spark.createDataFrame(pages, "kind string, page_key string, captured_at timestamp_ntz, body binary").write.parquet(str(tmp_path / "season_pages.parquet"))
    spark.createDataFrame(stored, ", ".join(f"{c} string" for c in columns)).write.parquet(str(tmp_path / "season_results.parquet"))
    found = J.stored_race_corrections(spark, str(tmp_path)).collect()
    assert {r.captured_at for r in found} == {at[1]} and {r.race_id for r in found} == {"1"}
    assert [tuple(r)[2:5] for r in found if r.horse_id == "11"] == [("finish_rank", "1", "失")]
    assert Counter(r.horse_id for r in found) == {"11": 1, "12": 13, "13": 13}
    assert {r.page_value for r in found if r.horse_id == "12" and r.field == "finish_rank"} == {"2"}


def test_season_corrections_are_late_disqualifications(spark, small_dir):
    found = J.stored_race_corrections(spark, small_dir)
    assert found.count() > 0
    assert found.where(F.col("page_value").eqNullSafe(F.col("stored_value"))).count() == 0
    assert found.where((F.col("field") == "finish_rank") & (F.col("page_value") == "失")).count() > 0

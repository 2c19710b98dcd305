"""Card streams: the stream equals the batch result, whatever the arrival order.

Card snapshots are written as files into a folder per test; the streams
run with ``availableNow`` triggers and checkpoints in the session's
checkpoint folder.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F
from paddock.plans.cleaning import cleaned_history
from paddock.plans.models import gbt_model, mlp_model
from paddock.session import work_dir
from paddock.sources.tables import read_table
from paddock.streaming import cards as S


def _scratch(spark, name):
    return os.path.join(work_dir(spark), "stream-tests", f"{name}-{uuid.uuid4().hex}")


def _same(a, b):
    """Equal as multisets of rows (the results here are a few hundred rows)."""
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*a.columns).collect()))


def _snapshot_files(spark, small_dir, root, newest_first: bool):
    """The card snapshots as several files in ``root/in``, arriving in capture order or reversed."""
    folder = os.path.join(root, "in")
    os.makedirs(folder)
    cards = read_table(spark, small_dir, "race_cards")
    times = sorted(r.captured_at for r in cards.select("captured_at").distinct().collect())
    cut = [times[0], times[len(times) // 3], times[2 * len(times) // 3], None]
    parts = []
    for lo, hi in zip(cut, cut[1:]):
        cond = F.col("captured_at") >= lo
        if hi is not None:
            cond = cond & (F.col("captured_at") < hi)
        parts.append(cards.where(cond))
    if newest_first:
        parts.reverse()
    # Each file also repeats some rows of the others, as a replayed delivery would.
    parts[0] = parts[0].unionByName(parts[-1].limit(50))
    for i, part in enumerate(parts):
        stage = os.path.join(root, f"stage{i}")
        part.coalesce(1).write.parquet(stage)
        (name,) = [n for n in os.listdir(stage) if n.endswith(".parquet")]
        os.replace(os.path.join(stage, name), os.path.join(folder, f"cards-{i:02d}.parquet"))
    return folder


def _tables(spark, small_dir, newest_first):
    root = _scratch(spark, "due")
    return _snapshot_files(spark, small_dir, root, newest_first), read_table(spark, small_dir, "race_schedule"), root


def test_due_cards_restart_from_checkpoint_changes_nothing(spark, small_dir):
    source, schedule, root = _tables(spark, small_dir, True)
    before = S.replay_due_cards(spark, source, schedule, root)
    before = spark.createDataFrame(before.collect(), before.schema)
    assert _same(S.replay_due_cards(spark, source, schedule, root), before)


def test_a_live_stream_emits_a_card_once_its_race_has_started(spark):
    """Captures and races made up here: each card appears with a later race's card or with the clock."""
    root = _scratch(spark, "live")
    out, clock, source = (os.path.join(root, name) for name in ("out", "clock", "in"))
    schedule = spark.createDataFrame([(f"r{i}", "20240106", "u", f"1{i}:00") for i in range(4)],
                                     "race_id string, list_date string, url string, time_text string")

    def capture(race, time, horses="ab"):
        rows = [(f"r{race}", datetime.fromisoformat(f"2024-01-06 {time}"), h, h, "j", "1.0") for h in horses]
        spark.createDataFrame(rows, "race_id string, captured_at timestamp_ntz, horse_id string, horse_no string, "
                              "jockey_id string, odds string").coalesce(1).write.mode("append").parquet(source)

    def tick(time):
        S.set_clock(spark, clock, spark.createDataFrame([(datetime.fromisoformat(time),)], "at timestamp_ntz"))

    def emitted():
        query = S.due_cards_stream(spark, source, schedule, out, os.path.join(root, "ckpt"), clock,
                                   trigger={"processingTime": "0 seconds"})
        query.processAllAvailable()
        query.stop()
        rows = spark.read.schema(S.DUE_SCHEMA).parquet(out).collect()
        return sorted((r.race_id, r.captured_at.strftime("%H:%M"), r.horse_id) for r in rows)

    tick("1970-01-01")
    capture(0, "09:58")
    capture(0, "09:57", "a")
    capture(0, "09:50")
    assert emitted() == []
    capture(0, "09:57", "ba")  # the rest of the earliest due capture, and one runner again
    capture(1, "10:59")
    first = [("r0", "09:57", "a"), ("r0", "09:57", "b")]
    assert emitted() == first
    capture(0, "09:58", "c")  # too late to count
    assert emitted() == first
    tick("2024-01-06 11:30")
    assert emitted() == first + [("r1", "10:59", "a"), ("r1", "10:59", "b")]


def test_messages_do_not_depend_on_how_cards_arrive(spark, small_dir):
    """Cards in one file, in four that split every capture, and those in reverse order."""
    cards = read_table(spark, small_dir, "race_cards")
    schedule = read_table(spark, small_dir, "race_schedule")
    args = (schedule, cleaned_history(spark, small_dir), gbt_model(spark, small_dir), mlp_model(spark, small_dir))
    messages = []
    for name, order in (("one", [None]), ("four", [0, 1, 2, 3]), ("reverse", [3, 2, 1, 0])):
        root = _scratch(spark, f"split-{name}")
        source = os.path.join(root, "in")
        os.makedirs(source)
        for i, part in enumerate(order):
            rows = cards if part is None else cards.where(F.pmod(F.xxhash64("horse_id"), F.lit(4)) == part)
            stage = os.path.join(root, f"stage{i}")
            rows.coalesce(1).write.parquet(stage)
            (file,) = [n for n in os.listdir(stage) if n.endswith(".parquet")]
            os.replace(os.path.join(stage, file), os.path.join(source, f"cards-{i}.parquet"))
            os.utime(os.path.join(source, f"cards-{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
        out = os.path.join(root, "out")
        S.outbox_stream(spark, source, *args, out, os.path.join(root, "ckpt"), files_per_batch=1).awaitTermination()
        rows = S.outbox(spark, out).collect()
        messages.append(sorted((r.race_id, r.due_at, r.text) for r in rows))
    assert messages[0] and messages[0] == messages[1] == messages[2]

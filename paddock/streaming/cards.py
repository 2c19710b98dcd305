"""Race-day scoring as Structured Streaming jobs over card snapshots.

Card snapshots arrive as files.  Each micro-batch is joined to the static
schedule (a stream-static join) to keep only captures taken in a race's
due range, ``post_time - 3 minutes <= captured_at < post_time``.

* ``due_cards_stream`` keeps the due captures of each race as state.  When the
  watermark passes the start of the race, the runners of the earliest capture are
  appended to the result and the state is dropped, so nothing stored is ever
  rewritten.  Captures may arrive in any order within the allowed lateness.
* ``outbox_stream`` keeps one report message per race.  Messages are due before
  the start, so it doesn't wait for the watermark: each batch merges its due cards
  into a versioned table and writes the message of every race that it touches anew.
  A card that arrives in several files ends up whole, and a restart or a replayed
  batch never adds a second message.

Both run from a checkpoint, with ``trigger(availableNow=True)`` for
batch-style runs; the same code runs continuously with a processing-time
trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.report import earliest_capture
from paddock.operators.schedule import post_and_due_times
from paddock.plans.cleaning import cleaned_history
from paddock.plans.models import both_models
from paddock.plans.scoring import card_inputs, report_messages, score_cards
from paddock.session import dataset_dir
from paddock.sources.store import write_table
from paddock.sources.tables import read_table, table_path
from paddock.sources.versions import append_rows, current_table, replace_rows

DUE_COLUMNS = ["race_id", "captured_at", "horse_id", "horse_no", "jockey_id", "odds", "post_time"]
DUE_SCHEMA = ("race_id string, captured_at timestamp_ntz, horse_id string, horse_no string, "
              "jockey_id string, odds string, post_time timestamp_ntz, race_day date")
CLOCK_SCHEMA = "at timestamp"
OUTBOX_SCHEMA = "race_id string, due_at timestamp_ntz, text string, race_day date"

# How long after a race's start its captures may still arrive on a live stream, and
# a span that no order of stored captures exceeds.
LATENESS = "10 minutes"
ANY_ORDER = "36500 days"


def card_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Card snapshots read as a file stream.

    A batch takes all files that have arrived, or ``files_per_batch`` at most.
    ``path`` is a folder that receives snapshot files; a single local
    file is streamed from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if "://" not in path and os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def due_rows(batch: DataFrame, schedule: DataFrame) -> DataFrame:
    """Rows of captures taken in their race's due range, with post and due times."""
    times = post_and_due_times(schedule).where(F.col("post_time").isNotNull())
    rows = batch.dropDuplicates(["race_id", "captured_at", "horse_id"]).join(times, "race_id")
    return rows.where((F.col("captured_at") >= F.col("due_at")) & (F.col("captured_at") < F.col("post_time")))


def _race_day(df: DataFrame) -> DataFrame:
    return df.withColumn("race_day", F.to_date("post_time"))


def due_cards(cards: DataFrame, schedule: DataFrame, lateness: str = LATENESS,
              clock: DataFrame | None = None) -> DataFrame:
    """The due card of every race: the runners of its earliest capture in the due range.

    The same plan serves tables and streams.  On a stream, the state of a race holds
    the captures of the few minutes before its start, each runner once however often
    it is delivered.  Rows of ``clock`` (a timestamp ``at``) move the watermark on when
    no further capture does.
    """
    times = post_and_due_times(schedule).where(F.col("post_time").isNotNull())
    due = cards.join(times, "race_id").where(
        (F.col("captured_at") >= F.col("due_at")) & (F.col("captured_at") < F.col("post_time")))
    runner = F.struct("captured_at", "horse_id", "horse_no", "jockey_id", "odds")
    rows = due.select("race_id", F.col("post_time").cast("timestamp").alias("start"), runner.alias("runner"))
    if clock is not None:
        nobody = F.lit(None)
        rows = rows.unionByName(clock.select(nobody.cast("string").alias("race_id"), F.col("at").alias("start"),
                                             nobody.cast(rows.schema["runner"].dataType).alias("runner")))
    races = rows.withWatermark("start", lateness).groupBy("race_id", "start").agg(F.collect_set("runner").alias("runners"))
    # Rows of the clock have no runner and vanish here. A filter on race_id would be moved below the watermark.
    first = F.array_min(F.transform("runners", lambda r: r["captured_at"]))
    chosen = races.withColumn("first", first).select(
        "race_id", "start", F.explode(F.filter("runners", lambda r: r["captured_at"] == F.col("first"))).alias("r"))
    post_time = F.col("start").cast("timestamp_ntz")
    return chosen.select("race_id", "r.captured_at", "r.horse_id", "r.horse_no", "r.jockey_id", "r.odds",
                         post_time.alias("post_time"), F.to_date(post_time).alias("race_day"))


def due_cards_stream(spark: SparkSession, cards_path: str, schedule: DataFrame, out: str, checkpoint: str,
                     clock_path: str, files_per_batch: int | None = None, lateness: str = LATENESS,
                     trigger: dict | None = None):
    """Start the stream that appends each race's due card to ``out`` once the race has started.

    ``clock_path`` is a folder of times that ``set_clock`` writes; a batch reads one of
    them.  ``trigger`` is how the stream runs, by default until all files are read.
    """
    cards = card_stream(spark, cards_path, spark.read.parquet(cards_path).schema, files_per_batch)
    clock = spark.readStream.schema(CLOCK_SCHEMA).option("maxFilesPerTrigger", 1).parquet(clock_path)
    return (due_cards(cards, schedule, lateness, clock).writeStream.format("parquet").outputMode("append")
            .partitionBy("race_day").option("path", out).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def set_clock(spark: SparkSession, clock_path: str, times: DataFrame) -> None:
    """Tell the stream the time: rows of a timestamp ``at``."""
    times.select(F.col("at").cast("timestamp")).coalesce(1).write.mode("append").parquet(clock_path)


def replay_due_cards(spark: SparkSession, cards_path: str, schedule: DataFrame, root: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """The due cards of all captures stored so far, by a stream that goes on where the last call ended.

    Stored captures come in no order, so all races are held until the files are read.
    Then the clock is set past the last start in the schedule, twice: a batch moves the
    watermark for the batch after it, which appends every card.
    """
    clock, out = f"{root}/clock", f"{root}/table"
    last = post_and_due_times(schedule).agg(F.max("post_time").alias("post")).dropna()
    set_clock(spark, clock, last.select(F.lit("1970-01-01").alias("at")))
    due_cards_stream(spark, cards_path, schedule, out, f"{root}/checkpoint", clock, files_per_batch, ANY_ORDER).awaitTermination()
    for days in (1, 2):
        set_clock(spark, clock, last.select((F.col("post") + F.expr(f"INTERVAL {ANY_ORDER} + INTERVAL {days} DAYS")).alias("at")))
    due_cards_stream(spark, cards_path, schedule, out, f"{root}/checkpoint", clock, files_per_batch, ANY_ORDER).awaitTermination()
    return spark.read.schema(DUE_SCHEMA).parquet(out).select(*DUE_COLUMNS)


def merge_due(spark: SparkSession, due: DataFrame, out: str) -> DataFrame:
    """Merge due rows of a batch into the due cards stored at ``out``; returns the stored table.

    Only the race days of the batch are rewritten.  A capture that is earlier
    than the stored one replaces it, and rows of the same capture complete it.
    """
    stored = current_table(spark, out, due.schema)
    if stored is None:
        return append_rows(due, out, ["race_day"])
    days = due.select("race_day").distinct()
    merged = earliest_capture(stored.join(days, "race_day", "left_semi").unionByName(due))
    return replace_rows(merged.dropDuplicates(["race_id", "captured_at", "horse_id"]), out, ["race_day"], days)


def outbox_stream(spark: SparkSession, cards_path: str, schedule: DataFrame, history: DataFrame,
                  gbt, mlp, out: str, checkpoint: str, files_per_batch: int | None = None):
    """Start the stream that keeps one report message per race in the outbox at ``out``.

    The models are loaded once by the caller and reused by every batch.  The
    due cards that the messages are written from are stored beside the outbox.
    """
    schema = spark.read.parquet(cards_path).schema

    def deliver(batch: DataFrame, batch_id: int) -> None:
        found = _race_day(earliest_capture(due_rows(batch, schedule))).persist()
        try:
            if found.isEmpty():
                return
            days, races = found.select("race_day").distinct(), found.select("race_id").distinct()
            due = merge_due(spark, found, f"{out}__cards").join(days, "race_day", "left_semi")
            due = due.join(races, "race_id", "left_semi")
            scored = score_cards(card_inputs(due, history), gbt, mlp)
            messages = report_messages(due, scored).join(
                due.select("race_id", "due_at", "post_time").distinct(), "race_id")
            messages = _race_day(messages).select("race_id", "due_at", "text", "race_day")
            stored = outbox(spark, out)
            others = stored.join(days, "race_day", "left_semi").join(races, "race_id", "left_anti")
            replace_rows(others.unionByName(messages), out, ["race_day"], days)
        finally:
            found.unpersist()

    return (card_stream(spark, cards_path, schema, files_per_batch).writeStream
            .foreachBatch(deliver).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def outbox(spark: SparkSession, out: str) -> DataFrame:
    """The messages that the outbox at ``out`` holds now."""
    schema = spark.createDataFrame([], OUTBOX_SCHEMA).schema
    stored = current_table(spark, out, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def stream_due_cards(spark: SparkSession, base: str) -> DataFrame:
    """Each race's due card, from a checkpointed stream over the card snapshots."""
    return replay_due_cards(spark, table_path(base, "race_cards"), read_table(spark, base, "race_schedule"),
                            dataset_dir(spark, base, "streams", "due_cards"))


def stream_prediction_outbox(spark: SparkSession, base: str) -> DataFrame:
    """One report message per race with a due card, written exactly once by a stream.

    The history is cleaned once when the stream starts and stored beside
    it, so each batch reads the typed, de-duplicated rows of its card
    horses instead of cleaning the whole history again.
    """
    root = dataset_dir(spark, base, "streams", "outbox")
    write_table(cleaned_history(spark, base), f"{root}/history")
    query = outbox_stream(spark, table_path(base, "race_cards"), read_table(spark, base, "race_schedule"),
                          spark.read.parquet(f"{root}/history"), *both_models(spark, base),
                          f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return outbox(spark, f"{root}/table").select("race_id", "due_at", "text")

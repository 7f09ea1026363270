"""Streaming word and bigram statistics over a message feed.

The feed (`msg_id, channel, event_ts, arrival_ts, line`) is read with
`spark.readStream` in arrival order. A message may be delivered several times;
each `msg_id` counts once, as its earliest delivery. A message is late when it
arrived more than two hours after it was written; hourly statistics leave late
messages out and send them to a late-message table instead.

De-duplication is a streaming aggregation keyed by `msg_id` (update output
mode): Spark's state store keeps each message's earliest delivery and number of
copies, so a micro-batch only looks up its own keys, never the whole history.
The micro-batch timestamp is recorded as each key's first and last batch, and
a message is new in a batch exactly when both are that batch's timestamp.

Files may come in another order than the messages that they hold. When an
earlier delivery of a known message turns up, the batch hands on two changes:
the version that counted so far with the sign -1, and the earlier one with +1.
Every output adds up signs, so results don't depend on the order of files.

The updated keys of each micro-batch go to `foreachBatch`, which writes every
output to a `BatchLog` that accepts a batch once; the checkpoint keeps source
offsets, state and batch timestamps together, so a restart replays a stopped
batch identically and nothing is lost or counted twice.

An event hour [h, h+1) can no longer change once the feed has delivered a
message that arrived at or after h+1 plus the two-hour lateness allowance:
every later message for that hour would be late. When a batch moves the feed
past that point, the hour's final rows are emitted to a `closed` table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.counts import explode_bigrams, explode_tokens, token_count
from lexicount.operators.ranking import by_count_desc, top_k, top_k_per_group
from lexicount.streaming.batch_log import BatchLog

FEED_SCHEMA = "msg_id bigint, channel string, event_ts timestamp, arrival_ts timestamp, line string"
LATE_AFTER_SECONDS = 2 * 3600
HOUR_SECONDS = 3600
TOP_K = 10


def read_parquet_stream(spark: SparkSession, path: str, schema: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving in a folder (or one file).

    A stream source needs a folder or a pattern; the last letter in brackets is
    a pattern that only the table itself matches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if path.endswith(".parquet"):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "append") -> None:
    """Process everything the source holds now, batch by batch, then stop.

    The checkpoint records which source files and batches are done, so a
    second call resumes where the first one stopped.
    """
    query = (
        stream.writeStream.outputMode(output_mode).foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def deliveries(feed: DataFrame) -> DataFrame:
    """Per message: its earliest delivery, its copies and the batches it was seen in.

    A streaming aggregation keyed by `msg_id`; in update mode each micro-batch
    emits only the messages it delivered, with their state so far.
    """
    stamped = feed.withColumn("_batch_ts", F.current_timestamp())
    return stamped.groupBy("msg_id").agg(
        F.min_by(F.struct("channel", "event_ts", "line"), "arrival_ts").alias("_first"),
        F.min("arrival_ts").alias("first_arrival_ts"),
        F.max("arrival_ts").alias("_last_arrival_ts"),
        F.count(F.lit(1)).alias("copies"),
        F.min_by("_batch_ts", "arrival_ts").alias("_earliest_batch"),
        F.min("_batch_ts").alias("_first_batch"),
        F.max("_batch_ts").alias("_last_batch"),
    )


_UPDATE_SCHEMA = (
    "msg_id bigint, channel string, event_ts timestamp, first_arrival_ts timestamp, line string, "
    "last_arrival_ts timestamp, copies bigint, is_new boolean, is_earlier boolean"
)


_MESSAGE = ["msg_id", "channel", "event_ts", "first_arrival_ts", "line"]


def _latest(updates: DataFrame) -> DataFrame:
    """The last logged state of each message, the one with the most copies."""
    state = F.struct("channel", "event_ts", "first_arrival_ts", "line", "copies")
    return updates.groupBy("msg_id").agg(F.max_by(state, "copies").alias("_state")).select("msg_id", "_state.*")


class FeedState:
    """The logs that every feed query keeps under one output folder."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out.rstrip("/")
        # Every message delivered in a batch, with its state after the batch: new
        # ones, known ones with an earlier delivery than before, and the others.
        self.updates = BatchLog(spark, f"{self.out}/updates", _UPDATE_SCHEMA)
        # One row per batch: the latest arrival the feed had delivered by then.
        self.progress = BatchLog(spark, f"{self.out}/progress", "arrived_us bigint")

    def log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.out}/{name}", schema)

    def progress_before(self, batch_id: int) -> int | None:
        """Latest arrival delivered by earlier batches, in epoch microseconds (None at first)."""
        earlier = self.progress.read().where(F.col("batch_id") < batch_id)
        return earlier.agg(F.max("arrived_us").alias("p")).collect()[0]["p"]

    def run(self, source: str, handle: Callable[[DataFrame, DataFrame, int], None]) -> None:
        """Run the feed through `handle(updates, changes, batch_id)` until caught up.

        The batch's updated messages are committed to the `updates` log first
        and read back, so the stateful aggregation runs once per batch and a
        replayed batch sees exactly what its first attempt wrote. `updates`
        then holds every message delivered in the batch with its state;
        `changes` what that means for the feed without copies: messages to add
        (sign 1) and to take back (sign -1), with msg_id, channel, event_ts,
        first_arrival_ts and line.
        """
        is_new = F.col("_first_batch") == F.col("_last_batch")

        def each(batch: DataFrame, batch_id: int) -> None:
            self.updates.append(batch_id, batch.select(
                "msg_id",
                F.col("_first.channel").alias("channel"),
                F.col("_first.event_ts").alias("event_ts"),
                "first_arrival_ts",
                F.col("_first.line").alias("line"),
                F.col("_last_arrival_ts").alias("last_arrival_ts"),
                "copies",
                is_new.alias("is_new"),
                (~is_new & (F.col("_earliest_batch") == F.col("_last_batch"))).alias("is_earlier"),
            ))
            updates = self.updates.read().where(F.col("batch_id") == batch_id).drop("batch_id")
            changes = updates.where("is_new OR is_earlier").select(*_MESSAGE, F.lit(1).alias("sign"))
            earlier = updates.where("is_earlier").select("msg_id")
            if not earlier.isEmpty():
                known = self.updates.read().where(F.col("batch_id") < batch_id).join(earlier, "msg_id", "left_semi")
                changes = changes.unionByName(_latest(known).select(*_MESSAGE, F.lit(-1).alias("sign")))
            handle(updates, changes, batch_id)
            self.progress.append(
                batch_id, updates.agg(F.max(F.unix_micros("last_arrival_ts")).alias("arrived_us"))
            )

        stream = deliveries(read_parquet_stream(self.spark, source, FEED_SCHEMA))
        run_until_caught_up(stream, each, f"{self.out}/_checkpoint", output_mode="update")


def _delay_us():
    return F.unix_micros("first_arrival_ts") - F.unix_micros("event_ts")


def _on_time(messages: DataFrame) -> DataFrame:
    return messages.where(_delay_us() <= LATE_AFTER_SECONDS * 1_000_000)


def _late(messages: DataFrame) -> DataFrame:
    delay_us = _delay_us()
    return messages.where(delay_us > LATE_AFTER_SECONDS * 1_000_000).select(
        "msg_id",
        "channel",
        "event_ts",
        F.col("first_arrival_ts").alias("arrival_ts"),
        F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"),
        "sign",
    )


def _hour(ts: str = "event_ts"):
    """The UTC hour that contains `ts`, whatever the session time zone."""
    hour_us = HOUR_SECONDS * 1_000_000
    start = F.floor(F.unix_micros(F.col(ts)) / hour_us) * hour_us
    return F.timestamp_micros(start.cast("bigint")).alias("window_start")


def _closing(state: FeedState, batch_id: int, updates: DataFrame):
    """Predicate on `window_start`: hours this batch moves past their closing time.

    An hour h closes at h + 1 hour + the lateness allowance. The hours that
    close in this batch are those whose closing time falls in (progress
    before the batch, progress after it]; only those two numbers are gathered.
    """
    before = state.progress_before(batch_id)
    latest = updates.agg(F.max(F.unix_micros("last_arrival_ts")).alias("p")).collect()[0]["p"]
    known = [v for v in (before, latest) if v is not None]
    now = max(known) if known else None
    if now is None or now == before:
        return F.lit(False)
    closes = F.unix_micros("window_start") + F.lit((HOUR_SECONDS + LATE_AFTER_SECONDS) * 1_000_000)
    cond = closes <= F.lit(now)
    return cond if before is None else cond & (closes > F.lit(before))


def _batches_since_open_hours(state: FeedState, batch_id: int) -> list[int]:
    """Batches that can hold rows of the hours closing in `batch_id`.

    Every hour closing now started after (progress before this batch) minus
    one hour and the allowance, and on-time rows of an hour arrive after it
    starts; a batch whose latest arrival is older holds none of them. Only the
    ids of the remaining batches -- those of the last few hours of the feed --
    are gathered, and reads of the partial log are pruned to them.
    """
    before = state.progress_before(batch_id)
    ids = [batch_id]
    if before is None:
        return ids
    since = before - (HOUR_SECONDS + LATE_AFTER_SECONDS) * 1_000_000
    recent = state.progress.read().where((F.col("batch_id") < batch_id) & (F.col("arrived_us") > since))
    return sorted(ids + [r.batch_id for r in recent.select("batch_id").collect()])


def _signed(terms: DataFrame, *keys: str) -> DataFrame:
    """Changes of the count of each key; `terms` has one row per occurrence with its sign."""
    return terms.groupBy(*keys).agg(F.sum("sign").alias("count"))


def _merged(changes: DataFrame, *keys: str) -> DataFrame:
    """Counts from all changes so far."""
    return changes.groupBy(*keys).agg(F.sum("count").alias("count")).where("count > 0")


# ------------------------------------------------------------------ queries

_LATE_SCHEMA = "msg_id bigint, channel string, event_ts timestamp, arrival_ts timestamp, delay_seconds bigint, sign int"


def feed_dedup(spark: SparkSession, source: str, out: str) -> DataFrame:
    """The feed with each message once: msg_id, channel, event_ts, first_arrival_ts, copies, line.

    Every batch logs the state of the messages that it delivered; the last state
    of a message is the result.
    """
    state = FeedState(spark, out)
    state.run(source, lambda updates, changes, batch_id: None)
    return _latest(state.updates.read()).select(
        "msg_id", "channel", "event_ts", "first_arrival_ts", "copies", "line"
    )


def feed_word_counts(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Running raw word counts over distinct messages: word, count."""
    state = FeedState(spark, out)
    counts = state.log("counts", "word string, count bigint")

    def handle(updates: DataFrame, changes: DataFrame, batch_id: int) -> None:
        counts.append(batch_id, _signed(explode_tokens(changes, "line", "word", keep="sign"), "word"))

    state.run(source, handle)
    return _merged(counts.read(), "word")


def feed_top_bigrams(spark: SparkSession, source: str, out: str) -> DataFrame:
    """The ten most frequent normalized bigrams over distinct messages: position, bigram, count."""
    state = FeedState(spark, out)
    counts = state.log("counts", "bigram string, count bigint")

    def handle(updates: DataFrame, changes: DataFrame, batch_id: int) -> None:
        counts.append(batch_id, _signed(explode_bigrams(changes, "line", "bigram", keep="sign"), "bigram"))

    state.run(source, handle)
    return top_k(_merged(counts.read(), "bigram"), by_count_desc("count", "bigram"), TOP_K).select("position", "bigram", "count")


def _hourly(spark: SparkSession, source: str, out: str, schema: str,
            per_batch: Callable[[DataFrame], DataFrame],
            merge: Callable[[DataFrame], DataFrame],
            present: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Shared loop of the hourly queries.

    `per_batch` turns on-time changes into partial rows keyed by
    `window_start`; `merge` sums partial rows into one row per key and
    `present` shapes merged rows into the result. Late messages go to the
    `late` table, hours that can no longer change go to the `closed` table
    once, and the return value is the result over all partial rows.
    """
    state = FeedState(spark, out)
    partial = state.log("partial", schema)
    late = state.log("late", _LATE_SCHEMA)
    closed_cols = present(merge(spark.createDataFrame([], schema)))
    closed = state.log("closed", ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                           for f in closed_cols.schema.fields))

    def handle(updates: DataFrame, changes: DataFrame, batch_id: int) -> None:
        partial.append(batch_id, per_batch(_on_time(changes)))
        late.append(batch_id, _late(changes))
        closing = _closing(state, batch_id, updates)
        recent = F.col("batch_id").isin(_batches_since_open_hours(state, batch_id))
        done = partial.read().where(recent & closing).drop("batch_id")
        closed.append(batch_id, present(merge(done)))

    state.run(source, handle)
    return present(merge(partial.read().drop("batch_id")))


def hourly_word_counts(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Raw word counts per event hour of on-time messages: window_start, word, count."""

    def per_batch(msgs: DataFrame) -> DataFrame:
        words = explode_tokens(msgs.select(_hour(), "sign", "line"), "line", "word", keep=["window_start", "sign"])
        return _signed(words, "window_start", "word")

    def merge(rows: DataFrame) -> DataFrame:
        return _merged(rows, "window_start", "word")

    return _hourly(spark, source, out, "window_start timestamp, word string, count bigint",
                   per_batch, merge)


def hourly_top_bigrams(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Ten most frequent normalized bigrams per event hour: window_start, position, bigram, count."""

    def per_batch(msgs: DataFrame) -> DataFrame:
        pairs = explode_bigrams(msgs.select(_hour(), "sign", "line"), "line", "bigram", keep=["window_start", "sign"])
        return _signed(pairs, "window_start", "bigram")

    def merge(rows: DataFrame) -> DataFrame:
        return _merged(rows, "window_start", "bigram")

    def present(merged: DataFrame) -> DataFrame:
        ranked = top_k_per_group(merged, "window_start", by_count_desc("count", "bigram"), TOP_K)
        return ranked.select("window_start", "position", "bigram", "count")

    return _hourly(spark, source, out, "window_start timestamp, bigram string, count bigint",
                   per_batch, merge, present)


def channel_token_totals(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Per channel and event hour: on-time messages, raw tokens and messages without tokens."""

    def per_batch(msgs: DataFrame) -> DataFrame:
        n = token_count("line")
        return msgs.groupBy("channel", _hour()).agg(
            F.sum("sign").alias("messages"),
            F.sum(F.col("sign") * n).alias("tokens"),
            F.sum(F.col("sign") * (n == 0).cast("bigint")).alias("empty_messages"),
        ).select("channel", "window_start", "messages", "tokens", "empty_messages")

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("channel", "window_start").agg(
            F.sum("messages").alias("messages"),
            F.sum("tokens").alias("tokens"),
            F.sum("empty_messages").alias("empty_messages"),
        ).where("messages > 0")

    schema = "channel string, window_start timestamp, messages bigint, tokens bigint, empty_messages bigint"
    return _hourly(spark, source, out, schema, per_batch, merge)


def late_messages(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Messages whose first delivery came more than two hours after they were written."""
    state = FeedState(spark, out)
    late = state.log("late", _LATE_SCHEMA)

    def handle(updates: DataFrame, changes: DataFrame, batch_id: int) -> None:
        late.append(batch_id, _late(changes))

    state.run(source, handle)
    columns = [c for c in late.read().columns if c not in ("batch_id", "sign")]
    return late.read().groupBy(*columns).agg(F.sum("sign").alias("_n")).where("_n > 0").drop("_n")

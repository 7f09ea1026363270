"""Feed and file streams: first delivery wins, late messages leave the hours, restarts are exact."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from lexicount.streaming import feed
from lexicount.streaming.batch_log import BatchLog
from lexicount.streaming.files import text_file_word_counts

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# Made-up feed messages: (msg_id, channel, event minute, arrival minute, line).
PART1 = [
    (1, "room-a", 0, 1, "Hello world"),
    (2, "room-a", 5, 6, "hello there world"),
    (1, "room-a", 0, 7, "Hello world"),  # redelivery
    (3, "room-b", 10, 200, "late one"),  # more than two hours late
    (4, "room-b", 20, 21, None),
]
PART2 = [
    (2, "room-a", 5, 300, "hello there world"),  # redelivery in a later batch
    (5, "room-a", 250, 251, "world peace world"),
    (6, "room-c", 260, 262, "   "),
    (7, "room-a", 400, 401, "far later"),
]


def write_feed(spark, folder, name, rows):
    data = [(m, c, ts(e), ts(a), line) for m, c, e, a, line in rows]
    spark.createDataFrame(data, feed.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def expected_firsts(rows):
    firsts = {}
    for r in sorted(rows, key=lambda r: r[3]):
        firsts.setdefault(r[0], r)
    return firsts


def words_of(line):
    return [t for t in (line or "").replace("\t", " ").split(" ") if t]


def test_feed_word_counts_survive_a_restart(spark, tmp_out):
    src = f"{tmp_out}/feed"
    write_feed(spark, src, "p1", PART1)
    feed.feed_word_counts(spark, src, f"{tmp_out}/state")
    write_feed(spark, src, "p2", PART2)
    got = dict(feed.feed_word_counts(spark, src, f"{tmp_out}/state").collect())
    want = Counter(w for r in expected_firsts(PART1 + PART2).values() for w in words_of(r[4]))
    assert got == dict(want)


def test_feed_dedup_keeps_earliest_delivery_and_counts_copies(spark, tmp_out):
    src = f"{tmp_out}/feed"
    write_feed(spark, src, "p1", PART1)
    write_feed(spark, src, "p2", PART2)
    got = {r.msg_id: (r.copies, r.first_arrival_ts) for r in feed.feed_dedup(spark, src, f"{tmp_out}/s").collect()}
    assert got[1] == (2, ts(1)) and got[2] == (2, ts(6)) and got[7] == (1, ts(401))
    assert len(got) == 7


def test_hourly_counts_leave_out_late_messages_and_close_hours(spark, tmp_out):
    src = f"{tmp_out}/feed"
    write_feed(spark, src, "p1", PART1)
    feed.hourly_word_counts(spark, src, f"{tmp_out}/state")
    write_feed(spark, src, "p2", PART2)
    got = {(r.window_start, r.word): r["count"] for r in feed.hourly_word_counts(spark, src, f"{tmp_out}/state").collect()}
    h10, h14, h16 = dt.datetime(2026, 1, 5, 10), dt.datetime(2026, 1, 5, 14), dt.datetime(2026, 1, 5, 16)
    assert got == {(h10, "Hello"): 1, (h10, "world"): 2, (h10, "hello"): 1, (h10, "there"): 1,
                   (h14, "world"): 2, (h14, "peace"): 1, (h16, "far"): 1, (h16, "later"): 1}
    late = BatchLog(spark, f"{tmp_out}/state/late", "msg_id bigint").read().collect()
    assert [r.msg_id for r in late] == [3]
    closed = BatchLog(spark, f"{tmp_out}/state/closed", "window_start timestamp, word string, count bigint").read()
    # Hour 10 closed once the feed passed 13:00; hour 14 only after 17:00 (message 7 at 16:41 is not enough).
    assert {r.window_start for r in closed.collect()} == {h10}
    assert closed.where(F.col("word") == "world").collect()[0]["count"] == 2


def test_channel_totals_and_late_messages(spark, tmp_out):
    src = f"{tmp_out}/feed"
    write_feed(spark, src, "p1", PART1 + PART2)
    totals = {(r.channel, r.window_start.hour): (r.messages, r.tokens, r.empty_messages)
              for r in feed.channel_token_totals(spark, src, f"{tmp_out}/a").collect()}
    assert totals == {("room-a", 10): (2, 5, 0), ("room-b", 10): (1, 0, 1), ("room-a", 14): (1, 3, 0),
                      ("room-c", 14): (1, 0, 1), ("room-a", 16): (1, 2, 0)}
    late = feed.late_messages(spark, src, f"{tmp_out}/b").collect()
    assert [(r.msg_id, r.delay_seconds) for r in late] == [(3, 190 * 60)]


def test_text_file_stream_counts_each_file_once(spark, tmp_out):
    src = f"{tmp_out}/files"
    schema = "line_id bigint, file_path string, byte_offset bigint, line string, loaded_at timestamp"
    first = [(1, "f1", 0, "\ufeffa b", T0), (2, "f1", 4, "b c", T0)]
    second = [(3, "f2", 0, "c c", ts(5)), (4, "f1", 0, "\ufeffa b", ts(9))]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(src)
    text_file_word_counts(spark, src, f"{tmp_out}/state")
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(src)
    got = dict(text_file_word_counts(spark, src, f"{tmp_out}/state").collect())
    assert got == {"a": 2, "b": 3, "c": 3}


# Made-up deliveries whose files come in the wrong order: 1 and 2 were first delivered earlier, 2 even in time.
LATER = [(1, "room-a", 0, 9, "second copy"), (2, "room-b", 0, 130, "was late"), (3, "room-a", 3, 4, "once")]
EARLIER = [(1, "room-a", 0, 3, "first copy"), (2, "room-b", 0, 5, "in time"), (4, "room-b", 0, 190, "too late")]


def test_results_do_not_depend_on_the_order_of_files(spark, tmp_out):
    queries = (feed.feed_dedup, feed.feed_word_counts, feed.feed_top_bigrams, feed.hourly_word_counts,
               feed.hourly_top_bigrams, feed.channel_token_totals, feed.late_messages)
    write_feed(spark, f"{tmp_out}/whole", "all", LATER + EARLIER)
    write_feed(spark, f"{tmp_out}/parts", "one", LATER)
    for query in queries:
        query(spark, f"{tmp_out}/parts", f"{tmp_out}/parts-{query.__name__}")
    write_feed(spark, f"{tmp_out}/parts", "two", EARLIER)
    for query in queries:
        want = query(spark, f"{tmp_out}/whole", f"{tmp_out}/whole-{query.__name__}").collect()
        got = query(spark, f"{tmp_out}/parts", f"{tmp_out}/parts-{query.__name__}").collect()
        assert want
        assert sorted(map(str, got)) == sorted(map(str, want)), query.__name__

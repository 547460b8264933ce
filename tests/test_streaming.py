"""Streaming jobs: same result as the batch ingest, and restarts add nothing."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fixture import golden, ts, write_tables
from starvote.plans import gateway
from starvote.plans.shared import shared_root
from starvote.streaming import feed

COLS = ["viewerid", "votedate", "partname", "votemode", "vote", "edition_year", "batch_id",
        "line_no"]


def feed_parts(spark, root, parts=4):
    """The feed cut into ``parts`` slices in arrival order."""
    lines = spark.read.parquet(f"{root}/vote_batches.parquet")
    ranked = lines.withColumn("_part", F.ntile(parts).over(
        Window.orderBy("received_at", "batch_id", "line_no")))
    return [ranked.where(F.col("_part") == i).drop("_part") for i in range(1, parts + 1)]


def batch_appended(spark, root):
    return {tuple(r) for r in gateway.ingest_vote_batches(spark, root, store_root=None)
            .where(F.col("status") == "appended").select(*COLS).collect()}


@pytest.fixture(scope="module")
def expected(spark, sf001):
    return batch_appended(spark, sf001)


def test_stream_equals_batch_and_restart_adds_nothing(spark, sf001, scratch_dir, expected):
    first = {tuple(r) for r in feed.stream_ingest_votes(spark, sf001, scratch_dir).collect()}
    assert first == expected
    again = {tuple(r) for r in feed.stream_ingest_votes(spark, sf001, scratch_dir).collect()}
    assert again == expected


def test_feed_arriving_in_files_across_restarts(spark, sf001, scratch_dir, expected):
    landing = os.path.join(scratch_dir, "landing")
    shared = shared_root(spark, sf001, scratch_dir)
    for part in feed_parts(spark, sf001):
        # A gateway delivers the next slice; the job is restarted each time.
        part.coalesce(1).write.mode("append").parquet(landing)
        out = feed.stream_ingest(spark, shared, landing, f"{scratch_dir}/checkpoint", files_per_trigger=1)
    got = {tuple(r) for r in out.select(*COLS).collect()}
    assert got == expected
    assert out.groupBy("viewerid", "votedate", "partname").count().where("count > 1").count() == 0


def test_live_tally_matches_a_batch_count(spark, sf001, scratch_dir):
    got = {(r.edition_year, r.partname): (r.total_votes, r.last_received_at)
           for r in feed.live_vote_tally(spark, sf001, scratch_dir).collect()}
    lines = spark.read.parquet(f"{sf001}/vote_batches.parquet").dropDuplicates(
        ["batch_id", "line_no"]).collect()
    want = {}
    for r in lines:
        year = (r.edition_year or "").strip(" \t\n\r\f\v")
        if not year.isdigit() or not year.isascii() or r.partname is None:
            continue
        key = (int(year), r.partname)
        vote = (r.vote or "").strip(" \t\n\r\f\v")
        n, last = want.get(key, (0, r.received_at))
        want[key] = (n + (1 if vote in {"1", "2", "3", "4", "5"} else 0), max(last, r.received_at))
    assert got == want
    again = {(r.edition_year, r.partname): (r.total_votes, r.last_received_at)
             for r in feed.live_vote_tally(spark, sf001, scratch_dir).collect()}
    assert again == want


def test_windowed_tally_matches_a_batch_count(spark, sf001, scratch_dir):
    import datetime as dt
    import re
    out = feed.windowed_live_tally(spark, sf001, scratch_dir)
    got = {(r.window_start, r.partname): (r.vote_lines, r.scored_votes) for r in out.collect()}
    # The feed is one file, so it arrives in one micro-batch: no line is late,
    # and a window is published once its end is at most the newest vote time
    # minus the ten-minute lateness.
    lines = spark.read.parquet(f"{sf001}/vote_batches.parquet").dropDuplicates(
        ["batch_id", "line_no"]).collect()
    pattern = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")
    counts, newest = {}, None
    for r in lines:
        text = (r.votedate or "").strip(" \t\n\r\f\v")
        if r.partname is None or not pattern.fullmatch(text):
            continue
        try:
            ts = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        newest = ts if newest is None else max(newest, ts)
        start = ts.replace(minute=ts.minute - ts.minute % 5, second=0)
        n, scored = counts.get((start, r.partname), (0, 0))
        vote = (r.vote or "").strip(" \t\n\r\f\v")
        counts[(start, r.partname)] = (n + 1, scored + (vote in {"1", "2", "3", "4", "5"}))
    horizon = newest - dt.timedelta(minutes=10)
    want = {k: v for k, v in counts.items() if k[0] + dt.timedelta(minutes=5) <= horizon}
    assert got == want


def line(batch, number, received, vote="3", viewer="1", voted="2021-05-22 21:00:00", act="Ann"):
    return (batch, number, ts(received), viewer, voted, "Web", vote, "2021", act)


def deliver(spark, folder, lines):
    """Let one more file land in the feed, made up for the test."""
    spark.createDataFrame(lines, feed.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_tally_counts_late_batches_once(spark, scratch_dir):
    landing, store = f"{scratch_dir}/landing", f"{scratch_dir}/store"
    new, old = line(2, 1, "2021-09-01 00:00:00"), [line(1, n, "2021-05-22 21:05:00") for n in (1, 2, 3)]
    for lines in ([new], old, [new, old[0]]):
        deliver(spark, landing, lines)
        out = feed.live_tally(spark, landing, store, files_per_trigger=1)
    assert [tuple(r) for r in out.collect()] == [(2021, "Ann", 4, ts("2021-09-01 00:00:00"))]


def test_ingest_sets_a_redelivered_line_aside_once_and_survives_a_new_checkpoint(spark, scratch_dir):
    root = write_tables(spark, f"{scratch_dir}/tables", golden())
    landing, shared = f"{scratch_dir}/landing", shared_root(spark, root, scratch_dir)
    bad = line(1, 1, "2021-05-22 21:05:00", viewer="nobody")
    for lines in ([bad, line(1, 2, "2021-05-22 21:05:00")], [bad]):
        deliver(spark, landing, lines)
        assert feed.stream_ingest(spark, shared, landing, f"{scratch_dir}/first").count() == 1
    assert spark.read.parquet(f"{shared}/quarantine.parquet").count() == 1
    deliver(spark, landing, [line(2, 1, "2021-05-22 22:05:00", voted="2021-05-22 22:00:00")])
    assert feed.stream_ingest(spark, shared, landing, f"{scratch_dir}/second").count() == 2


def test_a_vote_time_in_the_future_does_not_make_others_late(spark, scratch_dir):
    landing, store = f"{scratch_dir}/landing", f"{scratch_dir}/store"
    for lines in ([line(1, 1, "2021-05-22 21:05:00", voted="2099-01-01 00:00:00")],
                  [line(1, 2, "2021-05-22 21:05:00")],
                  [line(1, 3, "2021-05-22 22:05:00", voted="2021-05-22 22:00:00")]):
        deliver(spark, landing, lines)
        out = feed.windowed_tally(spark, landing, store, files_per_trigger=1)
    assert [(r.window_start, r.vote_lines) for r in out.collect()] == [(ts("2021-05-22 21:00:00"), 1)]

"""Gateway feed jobs against a plain-Python parse of the same lines."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from starvote.plans import gateway
from starvote.plans.shared import shared_root, votes_with_origin
from starvote.sources.tables import VotingTables

EDGE = " \t\n\r\f\v"
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")
MODES = {"Phone", "Facebook", "Instagram", "Web"}


def py_ts(text):
    if text is None:
        return None
    t = text.strip(EDGE)
    if not TS.fullmatch(t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def py_int(text):
    if text is None:
        return None
    t = text.strip(EDGE)
    return int(t) if re.fullmatch(r"[0-9]+", t) and int(t) < 2**63 else None


def py_lines(spark, root):
    """Expected (batch_id, line_no) -> (typed columns, status)."""
    raw = {}
    for r in spark.read.parquet(f"{root}/vote_batches.parquet").collect():
        raw[(r.batch_id, r.line_no)] = r
    viewers = {r.viewerid for r in spark.read.parquet(f"{root}/viewers.parquet").collect()}
    acts = {r.partname for r in spark.read.parquet(f"{root}/participants.parquet").collect()}
    years = {r.edyear for r in spark.read.parquet(f"{root}/edition.parquet").collect()}
    known = {(r.viewerid, r.votedate, r.partname) for r in
             spark.read.parquet(f"{root}/votes.parquet").select("viewerid", "votedate", "partname")
             .collect()}
    out, valid = {}, []
    for key, r in raw.items():
        vote_text = None if r.vote is None else r.vote.strip(EDGE)
        score_ok = vote_text is None or vote_text == "" or re.fullmatch("[1-5]", vote_text)
        mode = None if r.votemode is None else r.votemode.strip(EDGE)
        typed = (py_int(r.viewerid), py_ts(r.votedate), mode,
                 int(vote_text) if vote_text and re.fullmatch("[1-5]", vote_text) else None,
                 py_int(r.edition_year), r.partname)
        ok = (typed[0] is not None and typed[0] in viewers and typed[1] is not None
              and mode in MODES and score_ok and typed[4] in years and r.partname in acts)
        out[key] = [typed, "rejected"]
        if ok:
            valid.append((r.received_at, key[0], key[1], typed))
    seen = set()
    for received, batch, line, typed in sorted(valid):
        vote_key = (typed[0], typed[1], typed[5])
        out[(batch, line)][1] = "duplicate" if vote_key in known or vote_key in seen else "appended"
        seen.add(vote_key)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_ingest_vote_batches(spark, root, scratch_dir):
    want = py_lines(spark, root)
    got = {(r.batch_id, r.line_no): [tuple(r)[2:8], r.status]
           for r in gateway.ingest_vote_batches(spark, root, store_root=scratch_dir).collect()}
    assert got == want


def test_ingest_rerun_adds_nothing_twice(spark, root, scratch_dir):
    runs = [sorted(map(tuple, gateway.ingest_vote_batches(spark, root, store_root=scratch_dir).collect()), key=str)
            for _ in range(2)]
    assert runs[0] == runs[1]
    appended = {r[:2] for r in runs[0] if r[-1] == "appended"}
    stored = votes_with_origin(spark, shared_root(spark, root, scratch_dir)).where("batch_id is not null").collect()
    assert len(stored) == len(appended) and {(r.batch_id, r.line_no) for r in stored} == appended


def test_matching_reads_only_the_days_of_the_feed(spark, sf001, scratch_dir):
    shared = shared_root(spark, sf001, scratch_dir)
    classified = gateway.classify_lines(VotingTables(spark, shared), None, votes_with_origin(spark, shared))
    plan = classified._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "vote_day" in line]
    assert scans and all("dynamicpruning" in line.split("PartitionFilters")[1] for line in scans), plan


def test_parse_vote_timestamps(spark, root):
    got = {(r.batch_id, r.line_no): r.votedate
           for r in gateway.parse_vote_timestamps(spark, root).collect()}
    want = {(r.batch_id, r.line_no): py_ts(r.votedate)
            for r in spark.read.parquet(f"{root}/vote_batches.parquet").collect()}
    assert got == want


def test_votes_year_layout_keeps_every_row(spark, root, scratch_dir):
    stored = gateway.votes_year_layout(spark, root, store_root=scratch_dir)
    source = spark.read.parquet(f"{root}/votes.parquet")
    assert stored.columns == source.columns
    assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0
    assert stored.where(F.col("edition_year").isNull()).count() == \
        source.where(F.col("edition_year").isNull()).count()


def test_gateway_lateness_lag_is_whole_seconds(spark, root):
    for r in gateway.gateway_lateness(spark, root).collect():
        if r.last_vote is None:
            assert r.lag_seconds is None
        else:
            assert r.lag_seconds == int((r.received_at - r.last_vote).total_seconds())

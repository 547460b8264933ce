"""Lead changes, store updates and recovered lines, against plain Python."""

import datetime as dt
import json
import re
from collections import Counter

import pytest

from fixture import golden, ts, write_tables
from starvote.plans import gateway, leads, recovery, serving, syncing
from starvote.plans.shared import shared_root
from starvote.sources.tables import VotingTables

NIGHT = "edyear bigint, opens_at timestamp_ntz, closes_at timestamp_ntz"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, sf0001, odd):
    return sf0001 if request.param == "sf0.001" else odd


def table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def replay(votes, nights):
    """Lead changes by counting every act's votes moment by moment."""
    found = []
    for year, opens, closes in nights:
        moments = {}
        for r in votes:
            if r.edition_year == year and r.vote is not None and r.partname is not None and opens <= r.votedate < closes:
                moments.setdefault(r.votedate, []).append(r.partname)
        totals, leader, n = Counter(), None, 0
        for at in sorted(moments):
            totals.update(moments[at])
            (act, most), *others = totals.most_common(2)
            margin = most - (others[0][1] if others else 0)
            if margin and act != leader:
                leader, n = act, n + 1
                found.append((year, n, at, act, most, margin))
    return sorted(found)


def test_lead_changes(spark, root):
    want = replay(table(spark, root, "votes"), table(spark, root, "final_nights"))
    got = leads.lead_changes(spark, root)
    assert sorted(map(tuple, got.collect())) == want and want
    assert dict(got.dtypes)["lead_no"] == "int"


def test_lead_changes_with_ties_and_shared_seconds(spark, tmp_path):
    tables = golden()
    start = ts("2021-05-22 20:00:00")
    # Acts catch up, tie and overtake within single seconds, also two at once.
    cast = "A B . B A . AB C C . CC D . DDDD C ABAB A . A A BB BBBB CC C C".split(" ")
    tables["votes"] = [(viewer, start + dt.timedelta(milliseconds=300 * step), "Web", 4, 2021, act)
                       for step, acts in enumerate(cast) for viewer, act in enumerate(acts) if act != "."]
    root = write_tables(spark, str(tmp_path), tables)
    nights = [(2021, start, start + dt.timedelta(seconds=300)), (2023, start, start)]
    spark.createDataFrame(nights, NIGHT).write.parquet(f"{root}/final_nights.parquet")
    want = replay(table(spark, root, "votes"), nights)
    assert sorted(map(tuple, leads.lead_changes(spark, root).collect())) == want
    assert len(want) > 4


def test_stores_follow_the_votes(spark, root, scratch_dir):
    def document(text):
        try:
            return json.loads(text)
        except ValueError:
            return None

    years, want = (2021, 2023), {}
    votes = serving.vote_documents(spark, root)
    saved = serving.save_order(votes, serving.fact_docs(votes)).where("attempt = 1").selectExpr(
        "_id", "type", "to_json(struct(_id, type, data)) AS body").collect()
    fresh = {r._id: (r.type, json.loads(r.body)) for r in saved}
    stored = {r.doc_id: (r.doc_type, document(r.body)) for r in table(spark, root, "docstore")
              if r.doc_id.startswith(("2021:", "2023:"))}
    maps = {(r.edition_year, r.participant_name): r.votes for r in serving.votes_by_participant(spark, root).collect()}
    old_maps = {(r.edition_year, r.participant_name): dict(map(tuple, r.votes))
                for r in table(spark, root, "vote_maps") if r.edition_year in years}
    for store, new, old in (("documents", fresh, stored), ("wide_rows", maps, old_maps)):
        for key in new.keys() | old.keys():
            if new.get(key) != old.get(key):
                year, entry = key if store == "wide_rows" else (int(key[:4]), key)
                want[store, year, entry] = "insert" if key not in old else "replace" if key in new else "delete"
    got = syncing.sync_serving_stores(spark, root, store_root=scratch_dir).collect()
    assert {tuple(r)[:3]: r.action for r in got} == want and len(got) == len(want)
    assert syncing.sync_serving_stores(spark, root, store_root=scratch_dir).count() == 0
    now = syncing.current_documents(spark, root, scratch_dir).collect()
    assert {r.doc_id: (r.doc_type, json.loads(r.body)) for r in now} == fresh
    now = syncing.current_wide_rows(spark, root, scratch_dir).collect()
    assert {(r.edition_year, r.participant_name): dict(map(tuple, r.votes)) for r in now} == maps


def test_equal_entries_are_not_written(spark, tmp_path, scratch_dir):
    tables = golden()
    long_ago = ts("2022-01-01 00:00:00")
    # Made up for the test: one document right but for spacing and field order, one with a wrong total.
    tables["docstore"] = [
        ("2021:vote:Ann:P", "vote", '{"type": "vote", "data": {"total_votes": 2, "vote_mode": "Phone", '
         '"participant_name": "Ann", "edition_year": 2021}, "_id": "2021:vote:Ann:P"}', long_ago),
        ("2021:vote:Ann:F", "vote", '{"_id": "2021:vote:Ann:F", "type": "vote", "data": {"total_votes": 9}}', long_ago),
        ("2021:vote:Zoe:F", "vote", "{", long_ago), ("2019:vote:Zoe:F", "vote", "{", long_ago)]
    tables["vote_maps"] = [(2021, "Ann", [("Phone", 2), ("Facebook", 1)], long_ago), (2019, "Ann", [], long_ago)]
    root = write_tables(spark, str(tmp_path), tables)
    got = {(r.entry, r.action) for r in syncing.sync_serving_stores(spark, root, store_root=scratch_dir).collect()
           if r.edition_year == 2021}
    assert got == {("2021:vote:Ann:F", "replace"), ("2021:vote:Zoe:F", "delete"), ("2021:vote:Bo:P", "insert"),
                   ("2021:fact:Ann", "insert"), ("2021:fact:Bo", "insert"), ("Bo", "insert")}
    kept = {r.doc_id for r in syncing.current_documents(spark, root, scratch_dir).collect() if r.saved_at == long_ago}
    assert kept == {"2021:vote:Ann:P"}
    kept = [r for r in syncing.current_wide_rows(spark, root, scratch_dir).collect() if r.written_at == long_ago]
    assert [r.participant_name for r in kept] == ["Ann"]


def recovered(spark, root, ingested):
    """What becomes of every rejected line, decided line by line."""
    def spelling(text):
        return " ".join(filter(None, re.split("[ \t\n\r]+", text))).lower()

    def when(text):
        for layout, form in ((r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
                             (r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"), (r"\d\d/\d\d/\d{4} \d\d:\d\d", "%d/%m/%Y %H:%M")):
            if re.fullmatch(layout, text):
                try:
                    return dt.datetime.strptime(text, form)
                except ValueError:
                    return None

    def number(text):
        return int(text) if re.fullmatch("[0-9]+", text) else None

    acts = {r.partname for r in table(spark, root, "participants")} - {None}
    viewers = {r.viewerid for r in table(spark, root, "viewers")}
    editions = {r.edyear for r in table(spark, root, "edition")}
    modes = {m.lower(): m for m in ("Phone", "Facebook", "Instagram", "Web")}
    alike = {}
    for act in acts:
        alike.setdefault(spelling(act), []).append(act)
    taken = {(r.viewerid, r.votedate, r.partname) for r in table(spark, root, "votes")}
    taken |= {(r.viewerid, r.votedate, r.partname) for r in ingested if r.status == "appended"}
    rejected = {(r.batch_id, r.line_no) for r in ingested if r.status == "rejected"}
    lines = {(r.received_at, r.batch_id, r.line_no): r for r in table(spark, root, "vote_batches")}
    want = {}
    for order in sorted(lines):
        r = lines[order]
        if order[1:] not in rejected:
            continue
        text = {c: (r[c] or "").strip() for c in ("viewerid", "votedate", "votemode", "vote", "edition_year")}
        mode = None if r.votemode is None else modes.get(spelling(text["votemode"]), text["votemode"])
        act = r.partname
        if act is not None and act not in acts and len(alike.get(spelling(act), [])) == 1:
            act = alike[spelling(act)][0]
        score = int(text["vote"]) if re.fullmatch("[1-5]", text["vote"]) else None
        row = (number(text["viewerid"]), when(text["votedate"]), mode, score, number(text["edition_year"]), act)
        right = (row[0] in viewers and row[1] is not None and mode in modes.values() and act in acts
                 and row[4] in editions and (score is not None or text["vote"] == ""))
        key = (row[0], row[1], act)
        want[order[1:]] = (*row, "rejected" if not right else "duplicate" if key in taken else "recovered")
        if right:
            taken.add(key)
    return want


def test_recover_rejected_lines(spark, root, scratch_dir):
    ingested = gateway.ingest_vote_batches(spark, root, scratch_dir).collect()
    want = recovered(spark, root, ingested)
    shared = shared_root(spark, root, scratch_dir)
    before = VotingTables(spark, shared).votes.count()
    for _ in range(2):  # a rerun tells the same and adds nothing
        got = recovery.recover_rejected_lines(spark, root, scratch_dir).collect()
        assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)
        outcome = Counter(row[-1] for row in want.values())
        assert outcome["recovered"] and VotingTables(spark, shared).votes.count() == before + outcome["recovered"]
        aside = recovery.quarantined_lines(spark, shared).collect()
        assert {(r.batch_id, r.line_no) for r in aside} == {k for k, row in want.items() if row[-1] == "rejected"}
    again = gateway.ingest_vote_batches(spark, root, scratch_dir).collect()
    assert sorted(again, key=str) == sorted(ingested, key=str)

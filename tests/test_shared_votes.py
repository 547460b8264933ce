"""Loading, repairing and publishing votes, and selecting documents, against plain Python."""

import datetime as dt
import json
import os
from collections import Counter
from itertools import combinations

import pytest

from fixture import golden, ts, write_tables
from starvote.plans import analytics, loading, official, publishing, repairs
from starvote.plans.shared import shared_root
from starvote.sources.store import TableStore
from starvote.sources.tables import VotingTables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, sf0001, odd):
    return sf0001 if request.param == "sf0.001" else odd


def table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def test_acts_scored_together(spark, root):
    ballots = {}
    for r in table(spark, root, "votes"):
        if r.edition_year is not None and r.partname is not None:
            ballots.setdefault((r.viewerid, r.votedate, r.edition_year), set()).add(r.partname)
    n, named, pairs = Counter(), Counter(), Counter()
    for (_, _, year), acts in ballots.items():
        n[year] += 1
        named.update((year, act) for act in acts)
        pairs.update((year, *pair) for pair in combinations(sorted(acts), 2))
    want = {(y, a, b): (k, pytest.approx(k * n[y] / (named[y, a] * named[y, b]))) for (y, a, b), k in pairs.items()}
    got = analytics.acts_scored_together(spark, root).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_county_voting_blocs(spark, root):
    counties = {r.countyid for r in table(spark, root, "county")}
    years = {r.edyear for r in table(spark, root, "edition")}
    viewers = {r.viewerid: r.county for r in table(spark, root, "viewers")}
    acts = {r.partname: r.countyid for r in table(spark, root, "participants")}
    cells = Counter()
    for r in table(spark, root, "votes"):
        pair = viewers.get(r.viewerid), acts.get(r.partname)
        if r.vote is not None and r.edition_year in years and counties.issuperset(pair):
            cells[r.edition_year, *pair] += 1
    total, cast, received = Counter(), Counter(), Counter()
    for (year, voter, act), k in cells.items():
        total[year] += k
        cast[year, voter] += k
        received[year, act] += k
    expected = {(y, v, a): cast[y, v] * received[y, a] / total[y] for y, v, a in cells}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in analytics.county_voting_blocs(spark, root).collect()}
    assert got == {c: (k, pytest.approx(expected[c]), pytest.approx(k / expected[c])) for c, k in cells.items()}


def test_repair_votes(spark, root, scratch_dir):
    def plain(text):
        return " ".join(text.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ")).strip(" ")

    def spelling(text):
        return " ".join(part for part in plain(text).split(" ") if part).lower()

    modes = {m.lower(): m for m in ("Phone", "Facebook", "Instagram", "Web")}
    names = {r.partname for r in table(spark, root, "participants")} - {None}
    alike = {}
    for name in names:
        alike.setdefault(spelling(name), []).append(name)
    want = Counter()
    for r in table(spark, root, "votes"):
        mode = r.votemode if r.votemode is None else modes.get(spelling(r.votemode), r.votemode)
        name = r.partname
        if name is not None and name not in names and len(alike.get(spelling(name), [])) == 1:
            name = alike[spelling(name)][0]
        want[r.viewerid, r.votedate, mode, r.vote, r.edition_year, name, mode != r.votemode, name != r.partname] += 1
    got = repairs.repair_votes(spark, root, store_root=scratch_dir)
    assert Counter(map(tuple, got.collect())) == want
    log = TableStore(spark, scratch_dir).read("corrections").collect()
    for column, at in (("votemode", -2), ("partname", -1)):
        assert sum(r.rows for r in log if r.column_name == column) == sum(n for row, n in want.items() if row[at])


# Made up for the test: documents with text and numbers that look alike.
BODIES = [
    '{"_id": "a", "type": "vote", "data": {"edition_year": 2021, "vote_mode": "Web", "total_votes": null}}',
    '{"_id": "b", "type": "vote", "data": {"edition_year": "2021", "vote_mode": "Web", "total_votes": 4}}',
    '{"_id": "c", "type": "vote", "data": {"edition_year": 2.021e3, "vote_mode": "Web", "more": {"x": [1, "é"]}}}',
    '{"edition_year": 2021, "vote_mode": "Web"}', '{"_id": "d", "type": "vo', '[1]', '"vote"']


def test_refusals_pass_down(spark, tmp_path, scratch_dir):
    tables = golden()
    tables["viewercategory"][0] = (1, "Critics")  # not a known category: viewer 3 and their vote go too
    tables["votes"] += [tables["votes"][0], (1, ts("2021-05-22 20:00:00"), "Phone", 4, 2021, "Bo"),
                        (9, ts("2021-05-22 20:00:00"), "Phone", 4, 2021, "Bo"),
                        (3, ts("2021-05-22 21:00:00"), "phone", 4, 2021, "Bo")]
    root = write_tables(spark, str(tmp_path), tables)
    got = {r.table_name: tuple(r)[1:] for r in loading.load_voting_tables(spark, root, store_root=scratch_dir).collect()}
    assert got == {"agegroup": (2, 2, 0, 0), "county": (3, 3, 0, 0), "edition": (4, 4, 0, 0),
                   "viewercategory": (2, 1, 1, 0), "participants": (2, 2, 0, 0), "viewers": (4, 3, 1, 1),
                   "votes": (13, 8, 5, 1)}
    store = TableStore(spark, scratch_dir)
    assert store.read("votes").count() == 8
    reasons = Counter()
    for r in store.read("refused").where("table_name = 'votes'").collect():
        reasons[r.reason] += r.copies
    assert reasons == {"refused_reference": 1, "repeated_key": 2, "unknown_reference": 1, "value_not_allowed": 1}


def test_repeated_parent_key_stores_nothing(spark, tmp_path, scratch_dir):
    tables = golden()
    tables["viewers"].append((1, 2, 20, 2))
    root = write_tables(spark, str(tmp_path), tables)
    for job in (loading.load_voting_tables, publishing.publish_new_votes):
        with pytest.raises(ValueError, match="1 in viewers"):
            job(spark, root, store_root=scratch_dir)
    assert not os.listdir(scratch_dir)


def test_published_votes_reach_every_store(spark, tmp_path, scratch_dir):
    tables = golden()
    at = ts("2023-05-28 00:00:00")
    tables["vote_batches"] = [
        (1, 1, at, "2", "2023-05-27 21:00:00", "Web", "4", "2023", "Ann"),
        (1, 2, at, "2", "2023-05-27 20:05:00", "Phone", "4", "2023", "Bo"),  # its key is in votes
        (1, 3, at, "8", "2023-05-27 21:00:00", "Web", "4", "2023", "Ann")]
    root = write_tables(spark, str(tmp_path), tables)
    want = {2019: (1, 0, 1, 0), 2021: (4, 0, 4, 4), 2022: (1, 0, 1, 0), 2023: (4, 1, 3, 3)}
    for _ in range(2):
        out = publishing.publish_new_votes(spark, root, store_root=scratch_dir).collect()
        assert {r.edition_year: tuple(r)[1:] for r in out} == want
    assert VotingTables(spark, shared_root(spark, root, scratch_dir)).votes.count() == 10
    assert VotingTables(spark, root).votes.count() == 9


def test_official_results(spark, tmp_path, scratch_dir):
    tables = golden()
    noon = ts("2021-05-22 20:00:00")
    tables["votes"] += [tables["votes"][0], (4, noon, " phone", 4, 2021, "bo "), (2, noon, "SMS", 4, 2021, "Bo"),
                        (2, ts("2021-05-22 22:00:00"), "Web", 4, 2021, "Bo")]
    root = write_tables(spark, str(tmp_path), tables)
    spark.createDataFrame([(2021, noon, ts("2021-05-22 22:00:00")), (2023, noon, ts("2023-05-27 20:06:00"))],
                          "edyear bigint, opens_at timestamp_ntz, closes_at timestamp_ntz").write.parquet(
        f"{root}/final_nights.parquet")
    got = official.official_results(spark, root, scratch_dir).collect()
    assert sorted(map(tuple, got)) == [(2021, "Ann", 4, 3, 1, 1), (2021, "Bo", 4, 2, 1, 2),
                                       (2023, "Ann", 1, 1, 1, 1), (2023, "Bo", 1, 0, 1, 2)]
    out = Counter()
    for r in TableStore(spark, f"{scratch_dir}/results").read("left_out").collect():
        out[r.reason] += r.copies
    assert out == {"repeated_row": 1, "bad_mode": 1, "after_closing": 2, "no_score": 1, "no_final_night": 2}


def test_counties_of_one_name_are_merged(spark, tmp_path, scratch_dir):
    tables = golden()
    tables["county"] += [(5, " CORK "), (40, None), (41, None), (42, " ")]
    tables["participants"].append(("Cy", 5))
    tables["viewers"] += [(5, 1, 5, 2), (6, 1, None, 2), (7, 1, 99, 2)]
    root = write_tables(spark, str(tmp_path), tables)
    got = {tuple(r) for r in repairs.merge_duplicate_counties(spark, root, scratch_dir).collect()}
    assert got == {(10, 5, 1, 2), (5, 5, 0, 0), (20, 20, 0, 0), (30, 30, 0, 0), (40, 40, 0, 0), (41, 41, 0, 0),
                   (42, 42, 0, 0)}
    store = TableStore(spark, scratch_dir)
    assert {r.countyid for r in store.read("participants").collect()} == {5, 20}
    assert sorted(str(r.county) for r in store.read("viewers").collect()) == ["20", "30", "5", "5", "5", "99", "None"]

"""Hand-checked results on the nine-vote database, and bad or boundary inputs."""

import copy
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture import golden, ts, write_tables
from starvote.plans import analytics, checks, serving, warehouse
from starvote.sources.store import TableStore


def rows(df):
    return [tuple(str(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden())


def changed(spark, tmp_path, edit):
    tables = copy.deepcopy(golden())
    edit(tables)
    return write_tables(spark, str(tmp_path), tables)


def test_mode_totals_maps_and_documents(spark, gold):
    assert sorted(rows(serving.mode_totals(spark, gold))) == sorted([
        (2021, "Ann", "Facebook", 1), (2021, "Ann", "Phone", 2), (2021, "Bo", "Phone", 1),
        (2023, "Ann", "Web", 1), (2023, "Bo", "Instagram", 1), (2023, "Bo", "Phone", 0)])
    maps = {(r.edition_year, r.participant_name): r.votes
            for r in serving.votes_by_participant(spark, gold).collect()}
    assert len(maps) == 4 and maps[(2021, "Ann")] == {"Facebook": 1, "Phone": 2}
    votes = {r["_id"]: r for r in serving.vote_documents(spark, gold).collect()}
    assert len(votes) == 6
    assert votes["2021:vote:Ann:P"].data.asDict() == {
        "edition_year": 2021, "participant_name": "Ann", "vote_mode": "Phone", "total_votes": 2}
    facts = {r["_id"]: r for r in serving.fact_documents(spark, gold).collect()}
    assert len(facts) == 4
    assert facts["2021:fact:Ann"].data.votes == ["2021:vote:Ann:F", "2021:vote:Ann:P"]
    listed = {i for f in facts.values() for i in f.data.votes}
    assert listed <= set(votes)


# -- bad and boundary inputs --------------------------------------------------

def test_repeated_vote_is_a_duplicate_key(spark, tmp_path):
    root = changed(spark, tmp_path, lambda t: t["votes"].append(t["votes"][0]))
    out = rows(checks.duplicate_vote_keys(spark, root))
    assert out == [(1, ts("2021-05-22 20:00:00"), "Ann", 2, 1)]


def test_unknown_viewer_is_an_orphan(spark, tmp_path):
    root = changed(spark, tmp_path, lambda t: t["votes"].append(
        (99, ts("2021-05-22 21:00:00"), "Web", 3, 2021, "Ann")))
    assert rows(checks.orphan_references(spark, root)) == [("votes", "viewerid", "99", 1)]


def test_null_act_is_missing(spark, tmp_path):
    root = changed(spark, tmp_path, lambda t: t["votes"].append(
        (3, ts("2021-05-22 21:00:00"), "Web", 3, 2021, None)))
    nulls = {(r.table_name, r.column_name): r.null_rows
             for r in checks.missing_required_values(spark, root).collect()}
    assert len(nulls) == 10 and nulls[("votes", "partname")] == 1
    assert sum(nulls.values()) == 1


def test_bad_scores_and_mode_break_the_domain(spark, tmp_path):
    def edit(t):
        t["votes"] += [(3, ts("2021-05-22 21:00:00"), "Web", 0, 2021, "Bo"),
                       (3, ts("2021-05-22 21:01:00"), "Web", 6, 2021, "Bo"),
                       (3, ts("2021-05-22 21:02:00"), "SMS", 3, 2021, "Bo")]
    root = changed(spark, tmp_path, edit)
    assert sorted(rows(checks.domain_violations(spark, root))) == [
        ("votes", "vote", "0", 1), ("votes", "vote", "6", 1), ("votes", "votemode", "SMS", 1)]
    summary = {(r.table_name, r.rule): r.bad_rows
               for r in checks.data_quality_report(spark, root).collect()}
    assert len(summary) == 25 and summary[("votes", "domain")] == 3


def test_long_act_name_fits_the_act_table_but_not_votes(spark, tmp_path):
    name = "A" * 51

    def edit(t):
        t["participants"].append((name, 10))
        t["votes"].append((3, ts("2021-05-22 21:00:00"), "Web", 3, 2021, name))
    root = changed(spark, tmp_path, edit)
    assert rows(checks.overlong_names(spark, root)) == [("votes", "partname", name, 51, 1)]


def test_category_default_applies_to_an_omitted_column_only(spark, tmp_path):
    viewers = spark.createDataFrame([(1, 1, 10), (2, 2, 20)],
                                    "viewerid bigint, age_group bigint, county bigint")
    filled = warehouse.viewers_with_default_category(viewers)
    assert [r.category for r in filled.collect()] == [1, 1]
    explicit = spark.createDataFrame([(1, 1, 10, None)],
                                     "viewerid bigint, age_group bigint, county bigint, "
                                     "category bigint")
    assert warehouse.viewers_with_default_category(explicit).first().category is None


def test_empty_votes_give_an_empty_document_store(spark, tmp_path):
    root = changed(spark, tmp_path / "tables", lambda t: t["votes"].clear())
    counts = serving.build_document_store(spark, root, store_root=str(tmp_path / "a"))
    assert sorted(rows(counts)) == [("fact", 0, 0), ("vote", 0, 0)]
    assert serving.export_documents(spark, root, store_root=str(tmp_path / "b")).count() == 0


def test_quarantine_stores_clean_and_rejected_votes(spark, tmp_path):
    root = changed(spark, tmp_path / "tables", lambda t: t["votes"].append(
        (3, ts("2021-05-22 21:00:00"), "SMS", 3, 2021, "Bo")))
    assert checks.quarantine_bad_votes(spark, root, str(tmp_path / "store")).count() == 10
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.read("votes").count() == 9
    assert rows(store.read("quarantine").select("votemode", "reason")) == [("SMS", "bad_mode")]


def test_charges_turnout_and_retention(spark, gold):
    charges = {(r.edition_year, r.vote_mode): (r.vote_rows, str(r.charge))
               for r in analytics.vote_charges(spark, gold).collect()}
    assert charges == {(2021, "Phone"): (3, "1.50"), (2021, "Facebook"): (1, "0.20"), (2023, "Web"): (1, "1.00"),
                       (2023, "Phone"): (1, "1.00"), (2023, "Instagram"): (1, "0.50"), (2022, "Web"): (1, "0.00"),
                       (2019, "Facebook"): (1, "0.00")}
    assert sorted(rows(analytics.voter_retention(spark, gold))) == [
        (2019, 2019, 1, 1, 1.0), (2019, 2021, 1, 1, 1.0), (2019, 2023, 1, 1, 1.0),
        (2021, 2021, 2, 2, 1.0), (2021, 2022, 1, 2, 0.5), (2021, 2023, 1, 2, 0.5), (2023, 2023, 1, 1, 1.0)]


def test_refunds_cover_votes_outside_the_opening_times(spark, tmp_path):
    root = changed(spark, tmp_path, lambda t: None)
    spark.createDataFrame([(2021, ts("2021-05-22 20:05:00"), ts("2021-05-22 20:10:00")),
                           (2022, ts("2022-05-21 21:00:00"), ts("2022-05-21 22:00:00"))],
                          "edyear bigint, opens_at timestamp_ntz, closes_at timestamp_ntz").write.parquet(
        f"{root}/final_nights.parquet")
    assert sorted(rows(analytics.refund_closed_line_votes(spark, root))) == [
        (1, 2021, 2, 0, "1.00"), (3, 2021, 0, 1, "0.50")]


def test_stale_maps_count_absent_sides_as_zero(spark, tmp_path):
    def edit(t):
        t["vote_maps"] = [(2021, "Ann", [("Phone", 2), ("Facebook", 1)], ts("2022-01-01 00:00:00")),
                          (2021, "Zed", [("Web", 1)], ts("2022-01-01 00:00:00"))]
    out = rows(serving.stale_vote_maps(spark, changed(spark, tmp_path, edit)))
    assert sorted(out) == [(2021, "Bo", "missing", 0, 1), (2021, "Zed", "extra", 1, 0),
                           (2023, "Ann", "missing", 0, 1), (2023, "Bo", "missing", 0, 2)]

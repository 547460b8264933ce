"""Physical plans: filters reach the scan, small dimensions are broadcast, and
no Python function or cartesian product appears."""

import pytest

from oracle import physical_plan

from starvote.plans import analytics, checks, gateway, loading, serving
from starvote.sources.tables import VotingTables


def plan(df) -> str:
    return physical_plan(df)


@pytest.mark.parametrize("query", [
    
    
     checks.quarantine_bad_votes,
    checks.data_quality_report, analytics.top_participants_by_edition,
    analytics.heavy_voters, analytics.voter_demographics, serving.vote_documents,
])
def test_no_python_or_cartesian_product(spark, sf001, query):
    text = plan(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def shuffles_of_votes(text: str) -> list[str]:
    return [line for line in text.split("\n") if "Exchange hashpartitioning" in line and
            ("votedate" in line or "REPARTITION_BY_COL" in line)]


def test_checks_shuffle_the_votes_once(spark, sf001):
    tables = VotingTables(spark, sf001)
    parents = {name: tables.table(name).selectExpr("*", "1L as copies", "1L as loaded") for name in loading.PARENTS}
    for checked in (checks.vote_flags(tables), loading.judge("votes", tables.votes, parents)):
        assert len(shuffles_of_votes(plan(checked))) == 1


def test_viewers_repeated_for_all_parts_are_not_broadcast(spark, sf001):
    joins = [line for line in plan(checks.vote_flags(VotingTables(spark, sf001))).split("\n")
             if "Join" in line and "viewerid" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_few_votes_unlike_the_feed_pass_by(spark):
    votes = spark.range(2000).selectExpr("id as viewerid", "timestamp_ntz'2023-05-27 20:00:00' as votedate",
                                         "'Ann' as partname")
    kept = {r.viewerid for r in gateway.possibly_known(votes, votes.where("viewerid % 100 = 0")).collect()}
    assert kept >= set(range(0, 2000, 100)) and len(kept) < 40


def test_votes_are_not_sorted_to_find_those_of_the_feed(spark, sf001):
    tables = VotingTables(spark, sf001)
    votes = gateway.with_origin(tables.votes)
    text = plan(gateway.known_keys(votes, tables.votes.limit(10)))
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" in text


def test_ballots_are_gathered_after_votes_are_dealt(spark, sf001):
    text = plan(analytics.acts_scored_together(spark, sf001))
    assert text.rindex("partial_collect_set") < text.rindex("REPARTITION_BY_COL")
    assert "REPARTITION_BY_NUM" in text

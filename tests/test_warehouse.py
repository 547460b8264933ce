"""Warehouse load, serving stores and estimates at sf0.01."""

import json

from pyspark.sql import functions as F

from starvote.plans import analytics, serving, warehouse
from starvote.schemas import SOURCE_SCHEMAS
from starvote.sources.tables import VotingTables


def test_reconciliation_balances(spark, sf001, scratch_dir):
    rows = warehouse.warehouse_reconciliation(spark, sf001, store_root=scratch_dir).collect()
    assert rows and all(r.balanced for r in rows)
    assert all(r.summary_total <= r.fact_votes_total for r in rows)


def test_approx_distinct_voters_within_five_percent(spark, sf001):
    votes = VotingTables(spark, sf001).votes.where("edition_year IS NOT NULL AND partname IS NOT NULL")
    exact = {(r.edition_year, r.partname): r.n for r in votes.groupBy("edition_year", "partname")
             .agg(F.count_distinct("viewerid").alias("n")).collect()}
    approx = {(r.edition_year, r.partname): r.approx_voters
              for r in analytics.approx_distinct_voters(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


def test_migrate_wide_rows_upserts_whole_rows(spark, sf001, scratch_dir):
    merged = {(r.edition_year, r.participant_name): r.votes
              for r in serving.migrate_wide_rows(spark, sf001, store_root=scratch_dir).collect()}
    fresh = {(r.edition_year, r.participant_name): r.votes
             for r in serving.votes_by_participant(spark, sf001).collect()}
    stored = {(r.edition_year, r.participant_name): {e.vote_mode: e.total_votes for e in r.votes}
              for r in spark.read.parquet(f"{sf001}/vote_maps.parquet").collect()}
    assert set(merged) == set(fresh) | set(stored)
    for key, votes in merged.items():
        assert votes == (fresh[key] if key in fresh else stored[key])


def test_upsert_adds_rows_and_leaves_other_years_files_alone(spark, sf001, scratch_dir):
    def files():
        years = {}
        for path in spark.read.parquet(f"{scratch_dir}/vote_maps.parquet").inputFiles():
            years.setdefault(path.split("edition_year=")[1].split("/")[0], set()).add(path)
        return years

    first = serving.migrate_wide_rows(spark, sf001, store_root=scratch_dir)
    maps, before = {(r.edition_year, r.participant_name): r.votes for r in first.collect()}, files()
    new = spark.createDataFrame([(2021, "Nobody", {"Web": 3}), (2021, min(a for y, a in maps if y == 2021), {"Web": 1})],
                                "edition_year bigint, participant_name string, votes map<string,bigint>")
    after = serving.store_maps(new, None, scratch_dir).collect()
    assert {(r.edition_year, r.participant_name): r.votes for r in after} == maps | {tuple(r)[:2]: r.votes for r in new.collect()}
    assert {year for year, paths in files().items() if paths != before[year]} == {"2021"}
    assert all(before[year] <= paths for year, paths in files().items())


def test_document_store_counts_and_export(spark, sf001, scratch_dir):
    counts = {r.doc_type: (r.n_docs, r.n_conflicts) for r in
              serving.build_document_store(spark, sf001, store_root=scratch_dir).collect()}
    votes = serving.vote_documents(spark, sf001)
    facts = serving.fact_documents(spark, sf001)
    distinct_votes = votes.select("_id").distinct().count()
    assert counts["vote"] == (distinct_votes, votes.count() - distinct_votes)
    assert counts["fact"] == (facts.count(), 0)
    exported = serving.export_documents(spark, sf001, store_root=scratch_dir)
    assert exported.count() == distinct_votes + facts.count()
    assert exported.select("_id").distinct().count() == exported.count()
    # Exact round trip: each exported document is the first one saved for its id.
    saved = {}
    for r in sorted(votes.collect(), key=lambda r: (r["_id"], r.data.vote_mode)):
        saved.setdefault(r["_id"], ("vote", r.data.asDict()))
    for r in facts.collect():
        saved.setdefault(r["_id"], ("fact", r.data.asDict()))
    got = {r["_id"]: (r.type, json.loads(r.data_json)) for r in exported.collect()}
    assert got == saved


def test_insert_new_documents_never_overwrites(spark, sf001, scratch_dir):
    decided = serving.insert_new_documents(spark, sf001, store_root=scratch_dir).collect()
    stored = {r.doc_id for r in spark.read.parquet(f"{sf001}/docstore.parquet").collect()}
    for r in decided:
        if r["_id"] in stored:
            assert not r.saved and r.conflict == "docstore"
        elif r.attempt > 1:
            assert not r.saved and r.conflict == "batch"
        else:
            assert r.saved and r.conflict is None
    collection = serving.document_collection(spark, sf001, store_root=scratch_dir)
    assert collection.count() == len(stored) + sum(1 for r in decided if r.saved)
    assert collection.schema == SOURCE_SCHEMAS["docstore"]
    serving.insert_new_documents(spark, sf001, store_root=scratch_dir).collect()
    again = serving.document_collection(spark, sf001, store_root=scratch_dir)
    assert again.count() == collection.count()
    assert again.select("doc_id").distinct().count() == again.count()

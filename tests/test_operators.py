"""Generic operators against brute-force versions on small built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from oracle import physical_plan

from starvote.functions import parsing
from starvote.functions.tariff import EXACT_YEAR_TARIFF, THRESHOLD_TARIFF
from starvote.operators.mutate import number_values, surrogate_key, update_from
from starvote.operators.ranking import top_k_with_ties
from starvote.operators.relational import with_match_flag
from starvote.operators.reshape import first_per_key, to_map, upsert


def test_surrogate_keys_are_dense_and_ordered(spark):
    rng = random.Random(7)
    ids = [rng.randrange(10**10, 10**11) for _ in range(3000)] + [None, None]
    ids += ids[:50]  # repeated ids
    df = spark.createDataFrame([(i,) for i in ids], "viewerid bigint")
    want = {v: k for k, v in enumerate(sorted({i for i in ids if i is not None}), start=1)}
    for number in (surrogate_key, number_values):
        assert {r.viewerid: r.k for r in number(df, "viewerid", "k").collect()} == want
    names = df.select(F.when(F.col("viewerid").isNotNull(),
                             F.format_string("v%d", "viewerid")).alias("name"))
    assert {r.name: r.k for r in surrogate_key(names, "name", "k").collect()} == {
        name: rank for rank, name in enumerate(sorted(f"v{v}" for v in want), start=1)}


def test_top_k_with_ties_matches_brute_force(spark):
    rng = random.Random(3)
    data = [(g, f"m{i}", rng.randrange(6)) for g in range(3) for i in range(200)]
    df = spark.createDataFrame(data, "g int, member string, n int")
    got = {(r.g, r.member, r.rank)
           for r in top_k_with_ties(df, ["g"], "n", 5, member="member", salt_buckets=8).collect()}
    want = set()
    for g, member, n in data:
        rank = 1 + sum(1 for g2, _, n2 in data if g2 == g and n2 > n)
        if rank <= 5:
            want.add((g, member, rank))
    assert got == want


def test_match_flag_reads_its_input_once_and_keeps_null_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), (None, 3)], "k string, v int")
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    out = with_match_flag(rows, keys, "k", "found")
    assert sorted(map(tuple, out.collect()), key=str) == [
        ("a", 1, True), ("b", 2, False), (None, 3, False), (None, 3, False)]
    assert "Union" not in physical_plan(out)


@pytest.mark.parametrize("end", ["\u2028", "\u0085", "\u2029"])
def test_a_line_terminator_after_a_value_is_not_accepted(spark, end):
    df = spark.createDataFrame([("2021-05-22 20:00:00" + end, "3" + end)], "t string, n string")
    parsed = df.select(parsing.strict_timestamp("t"), parsing.strict_long("n"), parsing.score_digit("n"),
                       parsing.score_is_valid("n")).first()
    assert tuple(parsed) == (None, None, None, False)


def test_update_from_keeps_unmatched_rows_and_rejects_repeated_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "k string, v bigint")
    source = spark.createDataFrame([("a", None), ("c", 5)], "k string, w bigint")
    out = dict(update_from(target, source, ["k"], {"v": "w"}).collect())
    assert out == {"a": None, "b": 2, "c": 5}
    guarded = dict((r.k, r.v) for r in update_from(
        target, source, ["k"], {"v": "w"}, where=F.col("v") != F.col("new_v")).collect())
    assert guarded == {"a": 1, "b": 2, "c": None}
    repeated = source.unionByName(source)
    with pytest.raises(ValueError):
        update_from(target, repeated, ["k"], {"v": "w"})


def test_upsert_replaces_whole_rows(spark):
    stored = to_map(spark.createDataFrame(
        [(2021, "Ann", "Phone", 2), (2021, "Ann", "Facebook", 1), (2023, "Bo", "Web", 4)],
        "edition_year int, participant_name string, vote_mode string, total_votes bigint"),
        ["edition_year", "participant_name"], "vote_mode", "total_votes")
    new = spark.createDataFrame([(2021, "Ann", {"Web": 9})],
                                "edition_year int, participant_name string, "
                                "votes map<string,bigint>")
    out = {(r.edition_year, r.participant_name): r.votes
           for r in upsert(stored, new, ["edition_year", "participant_name"]).collect()}
    assert out == {(2021, "Ann"): {"Web": 9}, (2023, "Bo"): {"Web": 4}}


def test_first_save_wins_per_id(spark):
    docs = spark.createDataFrame([("x", 0, "b"), ("x", 0, "a"), ("y", 1, None), ("x", 1, None)],
                                 "_id string, seq int, mode string")
    ranked = first_per_key(docs, "_id", [F.col("seq"), F.col("mode").asc_nulls_first()])
    kept = {(r["_id"], r.mode) for r in ranked.where("attempt = 1").collect()}
    assert kept == {("x", "a"), ("y", None)}


@pytest.mark.parametrize("text,expected", [
    ("2025-05-31 21:12:47", dt.datetime(2025, 5, 31, 21, 12, 47)),
    ("  2025-05-31 21:12:47\t", dt.datetime(2025, 5, 31, 21, 12, 47)),
    ("2024-02-29 00:00:00", dt.datetime(2024, 2, 29)),
    ("2025-02-29 00:00:00", None),
    ("2025-02-30 10:00:00", None),
    ("2025-05-31T21:12:47", None),
    ("31/05/2025 21:12", None),
    ("2025-05-31 24:00:00", None),
    ("2025-05-31 23:59:60", None),
    ("2025-5-31 21:12:47", None),
    ("2025-05-31 21:12", None),
    ("yesterday", None),
    ("", None),
    (None, None),
])
def test_strict_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parsing.strict_timestamp("t")).first()[0] == expected


@pytest.mark.parametrize("text,number,score", [
    ("12", 12, None), (" 3 ", 3, 3), ("3.0", None, None), ("five", None, None),
    ("", None, None), (None, None, None), ("-4", None, None), ("0", 0, None), ("6", 6, None),
    ("99999999999999999999", None, None),
])
def test_strict_numbers(spark, text, number, score):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parsing.strict_long("t"), parsing.score_digit("t"),
                    parsing.score_is_valid("t")).first()
    assert row[0] == number and row[1] == score
    assert row[2] == (score is not None or text is None or text.strip() == "")


def test_tariffs(spark):
    cases = [(2021, "Facebook"), (2021, "Phone"), (2023, "Instagram"), (2023, "Web"),
             (2019, "Web"), (2022, "Facebook"), (2025, "Phone"), (2021, "phone"),
             (2021, None), (None, "Web")]
    df = spark.createDataFrame(cases, "y bigint, m string")
    got = [(str(r[0]), str(r[1])) for r in df.select(
        EXACT_YEAR_TARIFF.price(F.col("y"), F.col("m")),
        THRESHOLD_TARIFF.price(F.col("y"), F.col("m"))).collect()]
    assert got == [("0.20", "0.20"), ("0.50", "0.50"), ("0.50", "0.50"), ("1.00", "1.00"),
                   ("0.00", "0.50"), ("0.00", "0.50"), ("0.00", "1.00"), ("0.00", "0.00"),
                   ("0.00", "0.00"), ("0.00", "0.00")]


def test_store_publishes_whole_refreshes(spark, scratch_dir):
    from starvote.sources.store import TableStore, append_rows, newest_rows, stored_rows
    store = TableStore(spark, scratch_dir)
    assert store.published() is None
    rows = spark.createDataFrame([(1, 2021), (2, 2023)], "id int, edition_year int")
    for kept in (rows, rows.where("id = 1")):
        before = store.published()
        run = store.begin()
        run.write("t", kept, partition_by=("edition_year",))
        assert store.published() == before  # readers see nothing of an unpublished run
        assert run.publish() == store.published()
        assert sorted(r.id for r in store.read("t").collect()) == sorted(r.id for r in kept.collect())
    path = f"{scratch_dir}/more.parquet"
    assert stored_rows(spark, path, rows.schema).count() == 0
    assert append_rows(rows, path) == 2 and append_rows(rows.limit(1), path) == 1
    assert stored_rows(spark, path, rows.schema).count() == 3
    dated = spark.createDataFrame([(1, 5, "a"), (1, 6, "b"), (None, 1, "c")], "id int, at int, name string")
    assert sorted(r.name for r in newest_rows(dated, ["id"], "at").collect()) == ["b", "c"]


def test_evolve_and_update_expression(spark):
    from starvote.operators.mutate import evolve_columns, update_expression
    df = spark.createDataFrame([(2019, "Web"), (2023, "Phone")], "year int, mode string")
    evolved = evolve_columns(df, add={"income": "decimal(10,2)"}, drop=["mode"])
    assert evolved.columns == ["year", "income"]
    assert [r.income for r in evolved.collect()] == [None, None]
    priced = update_expression(evolved, {"income": F.lit(1).cast("decimal(10,2)")},
                               where=F.col("year") > 2021)
    assert [str(r.income) for r in priced.orderBy("year").collect()] == ["None", "1.00"]


def test_bare_vote_export(spark, scratch_dir):
    import json

    from starvote.plans.serving import rebuild_document_store
    from starvote.sources.store import TableStore
    totals = spark.createDataFrame(
        [(2021, "Ann", "Phone", 2), (2021, "Ann", "Facebook", 1)],
        "edition_year bigint, participant_name string, vote_mode string, total_votes bigint")
    out = rebuild_document_store(totals, TableStore(spark, f"{scratch_dir}/c"),
                                 f"{scratch_dir}/x", bare_votes=True)
    docs = [json.loads(r.value) for r in spark.read.text(out["export"]).collect()]
    bare = [d for d in docs if "_id" not in d]
    wrapped = [d for d in docs if "_id" in d]
    assert sorted(d["vote_mode"] for d in bare) == ["Facebook", "Phone"]
    assert [d["_id"] for d in wrapped] == ["2021:fact:Ann"]

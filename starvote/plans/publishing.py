"""Publishing gateway votes to everything that is built from votes.

The feed's new votes join the votes of the shared root.  The warehouse and both
serving stores are then rebuilt from that root, as any later job can be.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_YEARS
from ..session import default_store_root
from ..sources.store import TableStore
from ..schemas import FACT_TABLES, STAR_SCHEMAS
from ..sources.tables import VotingTables
from . import reports
from .gateway import ingest_lines
from .loading import require_unique_parents
from .serving import mode_maps, rebuild_document_store, store_maps, totals_by_mode
from .shared import shared_root, votes_with_origin
from .star import Star, StoredStar
from .warehouse import load_warehouse


def publish_new_votes(spark: SparkSession, root: str, years=DEFAULT_YEARS,
                      store_root: str | None = None) -> DataFrame:
    """Append the feed's valid new votes, then rebuild the warehouse and both serving stores.

    Returns, per edition year, the rows in the shared votes, those from the feed,
    and the totals that the stored vote fact and vote documents carry.  A second
    run over the same feed finds every line appended already and changes nothing.
    """
    require_unique_parents(VotingTables(spark, root))
    store_root = store_root or default_store_root(spark, "shared", root)
    shared = shared_root(spark, root, store_root)
    ingest_lines(spark, shared, VotingTables(spark, root).vote_batches)
    warehouse, documents = (TableStore(spark, f"{store_root}/{name}") for name in ("warehouse", "documents"))
    tables = VotingTables(spark, shared)
    load_warehouse(tables, warehouse)
    star = StoredStar(warehouse)
    totals = totals_by_mode(star, years)
    rebuild_document_store(totals, documents, f"{store_root}/export")
    store_maps(mode_maps(totals), tables.vote_maps, f"{store_root}/wide_rows")

    votes = votes_with_origin(spark, shared)
    saved = documents.read("documents").where("type = 'vote'").select(
        "edition_year", F.col("data.total_votes").alias("total_votes"))
    counts = {"vote_rows": (votes, F.count(F.lit(1))), "feed_rows": (votes, F.count("batch_id")),
              "fact_total": (star.fact_votes, F.sum("total_votes")), "document_total": (saved, F.sum("total_votes"))}
    measured = [rows.groupBy(F.col("edition_year").cast("long").alias("edition_year")).agg(value.alias(name))
                for name, (rows, value) in counts.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), measured)
    return together.groupBy("edition_year").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in counts]).where("vote_rows > 0")


def all_reports(tables: VotingTables, star: Star, years) -> dict[str, DataFrame]:
    """The six reports for ``years``, each with its edition year."""
    spark, root = tables.spark, tables.root
    return {
        "votes_by_demographic": reports.demographic_counts(tables, years),
        "votes_by_demographic_star": reports.votes_by_demographic_star(spark, root, years, star),
        "home_county_votes": reports.home_county_counts(tables, years, include_year=True),
        "home_county_votes_star": reports.home_county_votes_star(spark, root, years, star=star, include_year=True),
        "income_by_voter_county": reports.voter_county_income(tables, years),
        "income_by_participant_county": reports.income_by_participant_county(spark, root, years, star)}


def refresh_reports(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Append the feed's new votes, rebuild the star schema, rerun all six reports and store them.

    Returns for every report and edition its rows, their total, and how much of
    the total the feed's votes have added.
    """
    store_root = store_root or default_store_root(spark, "shared", root)
    shared = shared_root(spark, root, store_root)
    ingest_lines(spark, shared, VotingTables(spark, root).vote_batches)
    tables, earlier = VotingTables(spark, shared), VotingTables(spark, shared)
    editions = tables.edition.select(F.col("edyear").alias("edition_year"))
    years = [row.edition_year for row in editions.collect()]  # one row per yearly edition

    store = TableStore(spark, f"{store_root}/stars")
    run = store.begin()
    # Every fact and half of the reports need the viewers: they are looked up once.
    cast = votes_with_origin(spark, shared).select(*tables.votes.columns, "batch_id").join(tables.viewers, "viewerid")
    cast = spark.read.schema(cast.schema).parquet(run.write("votes_with_viewers", cast))
    tables.votes, earlier.votes = cast, cast.where("batch_id is null")
    star = Star(tables)
    run.write_many([(name, star.table(name), {}) for name in STAR_SCHEMAS if name not in FACT_TABLES])
    run.write_many([(name, star.table(name), {"partition_by": ("edition_year",)}) for name in FACT_TABLES])
    run.publish()

    results = TableStore(spark, f"{store_root}/reports")
    run = results.begin()
    run.write_many([(name, rows, {}) for name, rows in all_reports(tables, StoredStar(store), years).items()])
    run.publish()

    def totals(name: str, rows: DataFrame, total: str, *counts) -> DataFrame:
        value = "total_income" if "total_income" in rows.columns else "total_votes"
        return rows.groupBy("edition_year").agg(F.sum(value).cast("decimal(18,2)").alias(total), *counts).select(
            F.lit(name).alias("report"), "*")

    before = all_reports(earlier, Star(earlier), years)
    now = reduce(DataFrame.unionByName, [totals(name, results.read(name), "total", F.count("*").alias("report_rows"))
                                         for name in before])
    then = reduce(DataFrame.unionByName, [totals(name, rows, "before") for name, rows in before.items()])
    every = editions.select("edition_year", F.explode(F.array(*map(F.lit, before))).alias("report"))
    key, zero = ["report", "edition_year"], F.lit(0).cast("decimal(18,2)")
    total, gone = F.coalesce("total", zero), F.coalesce("before", zero)
    return every.join(now, key, "left").join(then, key, "left").select(
        *key, F.coalesce("report_rows", F.lit(0)).cast("long").alias("report_rows"), total.alias("total"),
        (total - gone).cast("decimal(18,2)").alias("gained"))

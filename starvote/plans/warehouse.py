"""The warehouse load: validate, quarantine, build and publish the star schema.

One run checks the seven source tables, splits the votes into clean and
rejected rows, writes the split once (cutting lineage: everything after it
reads the written rows, so a lost executor recomputes from files, not from
the source joins), builds five dimensions and three facts from the clean
rows into one new folder, which is named as the published one at the end.  A
failure before that publishes nothing; a rerun publishes a complete new set and
nothing from earlier runs stays visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.mutate import surrogate_key, with_defaults
from ..schemas import DEFAULT_CATEGORY, FACT_TABLES, SOURCE_SCHEMAS, STAR_SCHEMAS
from ..session import default_store_root
from ..sources.store import TableStore
from ..sources.tables import VotingTables, read_table, table_path
from .checks import VIEWER_COLUMNS, VOTE_COLUMNS, reject_reason, rule_summary, vote_flags
from .loading import require_unique_parents
from .star import Star

DIMENSIONS = ("dim_edition", "dim_age", "dim_category", "dim_county", "dim_participant")
PUBLISHED = (*DIMENSIONS, *FACT_TABLES, "quarantine_votes")
SPLIT_SCHEMA = T.StructType(list(SOURCE_SCHEMAS["votes"].fields) + [
    T.StructField("copies", T.LongType()), T.StructField("versions", T.LongType()),
    T.StructField("key_rows", T.LongType()), T.StructField("viewer_ok", T.BooleanType()),
    T.StructField("viewer_complete", T.BooleanType()), T.StructField("act_ok", T.BooleanType()),
    T.StructField("year_ok", T.BooleanType()), *[SOURCE_SCHEMAS["viewers"][c] for c in VIEWER_COLUMNS],
    T.StructField("reason", T.StringType())])


def load_warehouse(tables: VotingTables, store: TableStore) -> dict[str, int]:
    """Build and publish the star schema from ``tables``; row counts per table."""
    spark = tables.spark
    require_unique_parents(tables)  # a repeated viewer or act would multiply the facts
    run = store.begin()
    # One flagged pass over the votes, written once; the checks, the
    # quarantine and the facts all read the written rows.
    flags = vote_flags(tables)
    split_path = run.write("vote_split", flags.withColumn("reason", reject_reason()))
    split = spark.read.schema(SPLIT_SCHEMA).parquet(split_path)
    clean = split.where(F.col("reason").isNull()).select(*VOTE_COLUMNS, *VIEWER_COLUMNS)
    star = Star(tables, votes=clean)
    # Checks, quarantine and dimensions do not depend on each other.
    run.write_many(
        [("source_checks", rule_summary(tables, split), {}),
         ("quarantine_votes", split.where(F.col("reason").isNotNull())
          .select(*VOTE_COLUMNS, "copies", "reason"), {})]
        + [(name, star.table(name), {}) for name in DIMENSIONS])
    # Facts are computed from the written dimensions, not re-derived.
    written = Star(tables, votes=clean).use(**{
        name: spark.read.schema(STAR_SCHEMAS[name]).parquet(table_path(run.root, name))
        for name in DIMENSIONS})
    by_year = {"partition_by": ("edition_year",), "sort_by": ("participant_name",)}
    run.write_many([("fact_votes", written.fact_votes, by_year),
                    ("fact_county_votes", written.fact_county_votes, by_year)])
    written.use(fact_votes=spark.read.schema(STAR_SCHEMAS["fact_votes"])
                .parquet(table_path(run.root, "fact_votes")))
    run.write("fact_votes_summary", written.fact_votes_summary, **by_year)
    run.publish()
    return {name: run.row_counts[name] for name in PUBLISHED}


def build_warehouse(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Validate the sources, quarantine bad votes, build and publish the star
    schema; one row per published table with its row count."""
    store = TableStore(spark, store_root or default_store_root(spark, "warehouse", root))
    counts = load_warehouse(VotingTables(spark, root), store)
    return spark.createDataFrame([(name, counts[name]) for name in PUBLISHED],
                                 "table_name string, row_count bigint")


def reconcile(store: TableStore) -> DataFrame:
    """Per edition: scored clean votes against totals carried by the stored facts."""
    clean = (store.read("vote_split", SPLIT_SCHEMA).where(F.col("reason").isNull())
             .where(F.col("edition_year").isNotNull())
             .groupBy("edition_year").agg(F.count("vote").alias("source_votes")))
    facts = {}
    for name, alias in (("fact_votes", "fact_votes_total"),
                        ("fact_votes_summary", "summary_total")):
        facts[alias] = (store.read(name, STAR_SCHEMAS[name]).groupBy("edition_year")
                        .agg(F.sum("total_votes").cast("long").alias(alias)))
    out = clean
    for alias, df in facts.items():
        out = out.join(df, "edition_year", "left").withColumn(
            alias, F.coalesce(F.col(alias), F.lit(0)).cast("long"))
    return out.withColumn("balanced", F.col("source_votes") == F.col("fact_votes_total"))


def warehouse_reconciliation(spark: SparkSession, root: str,
                             store_root: str | None = None) -> DataFrame:
    """Load the warehouse, then compare per-edition vote totals of the clean
    source with those carried by the stored facts."""
    store = TableStore(spark, store_root or default_store_root(spark, "warehouse", root))
    load_warehouse(VotingTables(spark, root), store)
    return reconcile(store)


# -- viewer dimension helpers ------------------------------------------------

def viewers_with_default_category(viewers: DataFrame) -> DataFrame:
    """Viewers in the declared shape; an omitted category column becomes the
    default category, while an explicit null stays null."""
    schema = SOURCE_SCHEMAS["viewers"]
    filled = with_defaults(viewers, {"category": (DEFAULT_CATEGORY, "bigint")})
    return filled.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def viewer_category_default(spark: SparkSession, root: str) -> DataFrame:
    """Viewers read against the declared schema with the category default applied."""
    return viewers_with_default_category(read_table(spark, root, "viewers", declared=False))


def viewer_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """A dense, repeatable surrogate key per viewer, in viewer-id order."""
    viewers = VotingTables(spark, root).viewers
    return surrogate_key(viewers, "viewerid", "viewer_key")


# -- reference SQL (DuckDB) --------------------------------------------------

VIEWER_CATEGORY_DEFAULT_SQL = """
SELECT viewerid, age_group, county, category FROM viewers
"""

VIEWER_SURROGATE_KEYS_SQL = """
SELECT viewerid, CAST(row_number() OVER (ORDER BY viewerid) AS BIGINT) AS viewer_key
FROM (SELECT DISTINCT viewerid FROM viewers WHERE viewerid IS NOT NULL)
"""

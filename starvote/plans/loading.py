"""Loading the exported voting tables under their declared keys and rules.

Tables load parents first.  A row that breaks a rule is refused, and so is every
row that refers to a refused one.  Each table's verdicts are written before the
tables that depend on it are judged, so nothing is judged twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.quality import too_long
from ..operators.relational import collapse_copies, dealt_by, for_all_parts
from ..schemas import NORMALIZED_TABLES, SOURCE_RULES, SOURCE_SCHEMAS
from ..session import default_store_root
from ..sources.store import TableStore
from ..sources.tables import VotingTables
from .checks import domain_rules

PARENTS = tuple(name for name in NORMALIZED_TABLES if name != "votes")


def require_unique_parents(tables: VotingTables) -> None:
    """Raise if a table that others refer to holds a key twice."""
    repeated = [
        tables.table(name).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1").agg(F.count(F.lit(1)).alias("keys")).select(F.lit(name).alias("table_name"), "keys")
        for name in PARENTS for key in SOURCE_RULES[name].key]
    found = reduce(DataFrame.unionByName, repeated).where("keys > 0").collect()  # one row per table
    if found:
        raise ValueError("repeated keys: " + ", ".join(f"{r.keys} in {r.table_name}" for r in found))


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def judge(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows with ``copies``, the ``reason`` to refuse them (null: none) and ``loaded`` copies.

    ``parents`` holds the judged tables that this one refers to.  Votes are shuffled
    once, by viewer, for all steps.
    """
    rules, columns = SOURCE_RULES[table], rows.columns
    dealt = ["_part"] if table == "votes" else []
    if dealt:
        judged = collapse_copies(dealt_by(rows, *rules.key), *rules.key, *[c for c in columns if c not in rules.key])
    else:
        judged = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    unknown, refused = [], []
    for i, key in enumerate(rules.foreign_keys):
        states = parents[key.parent].where(F.col(key.parent_column).isNotNull()).select(
            F.col(key.parent_column).alias(f"_key{i}"), (F.col("loaded") > 0).alias(f"_loaded{i}"))
        same = F.col(key.column) == F.col(f"_key{i}")
        if dealt and key.column == "viewerid":
            states = for_all_parts(states).withColumnRenamed("_part", "_part_of_key")
            same = same & (F.col("_part") == F.col("_part_of_key"))
        judged = judged.join(states, same, "left")
        unknown.append(F.col(key.column).isNotNull() & F.col(f"_loaded{i}").isNull())
        refused.append(F.coalesce(~F.col(f"_loaded{i}"), F.lit(False)))
    reason = (F.when(_any([F.col(c).isNull() for c in rules.required]), "missing_value")
              .when(_any([too_long(c, n) for c, n in rules.lengths.items()]), "too_long")
              .when(_any([F.col(c).isNotNull() & ~allowed for c, allowed in domain_rules().get(table, {}).items()]),
                    "value_not_allowed")
              .when(_any(unknown), "unknown_reference").when(_any(refused), "refused_reference"))
    judged = judged.select(*dealt, *columns, "copies", reason.alias("reason"))
    loaded = F.col("copies")
    if table == "votes":  # of the good votes under one key, one copy of one row is loaded
        versions = Window.partitionBy(*rules.key, *dealt, F.col("reason").isNull()).orderBy("edition_year", "votemode", "vote")
        loaded = F.when(F.row_number().over(versions) == 1, 1).otherwise(0)
    return judged.withColumn("loaded", F.when(F.col("reason").isNull(), loaded).otherwise(0).cast("long")).drop(*dealt)


def load_tables(tables: VotingTables, store: TableStore) -> DataFrame:
    """Judge and store all tables in one refresh; rows read, loaded and refused of each."""
    require_unique_parents(tables)
    run = store.begin()
    judged: dict[str, DataFrame] = {}
    for name in NORMALIZED_TABLES:
        verdicts = judge(name, tables.table(name), judged)
        path = run.write(f"{name}_verdicts", verdicts)
        judged[name] = tables.spark.read.schema(verdicts.schema).parquet(path)
    refused = [rows.where("copies > loaded").select(
        F.lit(name).alias("table_name"), F.coalesce("reason", F.lit("repeated_key")).alias("reason"),
        (F.col("copies") - F.col("loaded")).alias("copies"),
        F.to_json(F.struct(*SOURCE_SCHEMAS[name].fieldNames())).alias("row")) for name, rows in judged.items()]
    run.write_many([(name, rows.where("loaded > 0").select(*SOURCE_SCHEMAS[name].fieldNames()), {})
                    for name, rows in judged.items()] + [("refused", reduce(DataFrame.unionByName, refused), {})])
    run.publish()

    def total(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return reduce(DataFrame.unionByName, [rows.agg(
        total("copies").alias("rows_read"), total("loaded").alias("rows_loaded"),
        total(F.col("copies") - F.col("loaded")).alias("rows_refused"),
        total(F.when(F.col("reason") == "refused_reference", F.col("copies"))).alias("rows_cascaded"))
        .select(F.lit(name).alias("table_name"), "*") for name, rows in judged.items()])


def load_voting_tables(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the seven voting tables, refusing bad rows and all rows that depend on them."""
    store = TableStore(spark, store_root or default_store_root(spark, "voting", root))
    return load_tables(VotingTables(spark, root), store)

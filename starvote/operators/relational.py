"""Join, lookup and ordering helpers for star and snowflake queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPREAD = 8  # tasks that share the rows of one key


def dealt_by(df: DataFrame, key: str, *parts: str) -> DataFrame:
    """``df`` dealt to tasks once, by ``key`` and ``_part``.

    ``_part`` follows from the columns ``parts`` and spreads a frequent key over
    ``SPREAD`` tasks.  Groups, windows and joins that hold both columns then find
    their rows together and move none.
    """
    part = F.pmod(F.xxhash64(*parts), F.lit(SPREAD)).cast("int")
    return df.repartition(key, part).withColumn("_part", part)  # worked out again rather than sent along


def collapse_copies(dealt: DataFrame, *columns: str) -> DataFrame:
    """Distinct rows of a frame from ``dealt_by`` with ``copies``, the rows that each stands for.

    ``columns`` are all columns but ``_part``, the key first.  One sort in place serves
    this and every later step that begins with the same columns.
    """
    equal = Window.partitionBy(columns[0], "_part", *columns[1:])
    return (dealt.withColumn("_copy", F.row_number().over(equal.orderBy(columns[0])))
            .withColumn("copies", F.count(F.lit(1)).over(equal)).where("_copy = 1").drop("_copy"))


def for_all_parts(df: DataFrame) -> DataFrame:
    """``df`` with a row for every ``_part``, to be joined to rows from ``dealt_by``.

    The rows are dealt in the same way.  Spark takes them for a table as small as
    ``df`` and would otherwise send all of them to the driver and to every executor.
    """
    return df.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))).hint("merge")


def label_id(dim: DataFrame, label_col: str, id_col: str, label: str) -> Column:
    """The id whose label equals ``label`` exactly, as an uncorrelated subquery.

    No match gives null (so every comparison with it fails and the query is
    empty); two or more matches make the query fail when it runs.  The id is
    never assumed.
    """
    return dim.where(F.col(label_col) == F.lit(label)).select(id_col).scalar()


def ordered(df: DataFrame, *keys: str | Column, nulls_last: bool = True) -> DataFrame:
    """Sort ascending on ``keys`` with an explicit null order."""
    cols = []
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        cols.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return df.orderBy(*cols)


def with_match_flag(df: DataFrame, keys: DataFrame, on: str, flag: str,
                    key_col: str | None = None) -> DataFrame:
    """Add boolean ``flag``: whether ``df[on]`` occurs in ``keys[key_col]``.

    The key side is reduced to distinct non-null values first, so the join
    never multiplies rows.  Rows whose ``on`` is null match nothing; a second
    key, a hash of the row, spreads them over all tasks.
    """
    key_col = key_col or on
    distinct_keys = (keys.select(F.col(key_col).alias(on)).where(F.col(on).isNotNull())
                     .distinct().withColumns({"_spread": F.lit(0).cast("long"), flag: F.lit(True)}))
    spread = F.when(F.col(on).isNull(), F.xxhash64(*df.columns)).otherwise(F.lit(0).cast("long"))
    return (df.withColumn("_spread", spread).join(distinct_keys, [on, "_spread"], "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_spread"))

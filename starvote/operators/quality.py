"""Table-wide integrity checks.

Parquet files enforce no key, reference, NOT NULL, domain or length rule, so
each rule becomes a query that returns the offending values with their row
counts.  Every check aggregates before it joins or shuffles: a hot value (one
act holding a tenth of all votes) collapses to one row per task in the
map-side partial aggregate, so no task ever holds a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, cols: list[str] | tuple[str, ...],
                 count_name: str = "rows_with_key") -> DataFrame:
    """Keys held by two or more rows, with the number of rows holding each.

    Null key parts group together (as one value), as GROUP BY treats them.
    """
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame,
                      parent_column: str, count_name: str = "orphan_rows") -> DataFrame:
    """Values of ``child.column`` with no parent row; a null reference passes.

    The child is first reduced to its distinct values with their row counts,
    so the anti join shuffles one row per value rather than every child row.
    """
    values = (child.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return values.join(parents, on=column, how="left_anti")


def null_counts(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """One row with the number of null rows of each column, in one scan."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def check_domain(df: DataFrame, column: str, allowed: Column,
                 count_name: str = "bad_rows") -> DataFrame:
    """Non-null values of ``column`` for which ``allowed`` is false."""
    return (df.where(F.col(column).isNotNull() & ~allowed)
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def too_long(column: str, limit: int) -> Column:
    """True where the text has more characters (code points) than ``limit``."""
    return F.coalesce(F.length(F.col(column)) > F.lit(limit), F.lit(False))


def check_length(df: DataFrame, column: str, limit: int,
                 count_name: str = "bad_rows") -> DataFrame:
    """Values longer than ``limit`` characters, with their length; never truncated."""
    return (df.where(too_long(column, limit))
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .withColumn("length", F.length(F.col(column)).cast("int")))

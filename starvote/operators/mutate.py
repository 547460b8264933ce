"""Table changes as DataFrame transformations.

Parquet tables cannot be updated in place, so every change returns a new
DataFrame that a writer then publishes: adding or dropping columns, setting
a column from an expression, filling columns from another table, numbering
rows with surrogate keys and filling omitted columns with defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema``, in its order and types (ANSI casts fail on overflow)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def evolve_columns(df: DataFrame, add: dict[str, T.DataType | str] | None = None,
                   drop: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Add typed, null-filled columns and drop others."""
    out = df.drop(*drop) if drop else df
    if add:
        out = out.withColumns({name: F.lit(None).cast(t) for name, t in add.items()})
    return out


def update_expression(df: DataFrame, assignments: dict[str, Column],
                      where: Column | None = None) -> DataFrame:
    """Set columns from expressions, on every row or only where ``where`` holds."""
    if where is None:
        return df.withColumns(assignments)
    cond = F.coalesce(where, F.lit(False))
    return df.withColumns({name: F.when(cond, expr).otherwise(F.col(name))
                           for name, expr in assignments.items()})


def update_from(df: DataFrame, source: DataFrame, on: list[str], assignments: dict[str, str],
                where: Column | None = None, changed_flag: str | None = None) -> DataFrame:
    """Fill columns of ``df`` from matching ``source`` rows.

    ``assignments`` maps a target column to a source column.  Rows without a
    match keep their values; a match may set a null (so this is not a
    ``coalesce``).  ``where`` may compare old (target) and new (``new_<col>``)
    values; where it is false or null the row keeps its values.  ``source``
    must hold each key once, which is checked, since a join with a repeated
    key would multiply rows.
    """
    repeated = source.groupBy(*on).count().where("count > 1").limit(1).count()
    if repeated:
        raise ValueError(f"update source repeats a key on {on}")
    renamed = source.select(*on, *[F.col(src).alias(f"new_{dst}")
                                   for dst, src in assignments.items()],
                            F.lit(True).alias("_matched"))
    joined = df.join(renamed, on=on, how="left")
    cond = F.coalesce(F.col("_matched"), F.lit(False))
    if where is not None:
        cond = cond & F.coalesce(where, F.lit(False))
    # Evaluate the condition on the old values, before any column changes.
    flag = changed_flag or "_apply"
    out = joined.withColumn(flag, cond)
    out = out.withColumns({dst: F.when(F.col(flag), F.col(f"new_{dst}")).otherwise(F.col(dst))
                           for dst in assignments})
    drop = ["_matched", *[f"new_{dst}" for dst in assignments]]
    if not changed_flag:
        drop.append(flag)
    return out.drop(*drop)


def with_defaults(df: DataFrame, defaults: dict[str, tuple[object, T.DataType | str]]) -> DataFrame:
    """Add columns the input omits, filled with their default.

    Columns already present keep their values, nulls included: a default
    applies to an omitted column, never to an explicit null.
    """
    present = set(df.columns)
    missing = {name: F.lit(value).cast(t) for name, (value, t) in defaults.items()
               if name not in present}
    return df.withColumns(missing) if missing else df


def number_values(df: DataFrame, order_col: str, key_name: str) -> DataFrame:
    """Number the distinct values of ``order_col`` 1..n in ascending order, for tables of fixed size.

    One task orders all values; use :func:`surrogate_key` for tables that grow.
    """
    values = df.select(order_col).where(F.col(order_col).isNotNull()).distinct()
    return values.withColumn(key_name, F.row_number().over(Window.orderBy(order_col)).cast("long"))


def surrogate_key(df: DataFrame, order_col: str, key_name: str) -> DataFrame:
    """Number the distinct values of ``order_col`` 1..n, dense, in ascending order.

    The keys depend only on the set of values, so every run over the same
    input gives the same keys.  Values are cut into contiguous ranges, one per
    shuffle partition, and frozen with a checkpoint in the shared folder, so
    counting and numbering see the same cut.  Each range is numbered by its own
    task and shifted by the row count of all earlier ranges.
    """
    shared_dir(df.sparkSession)
    values = df.select(order_col).where(F.col(order_col).isNotNull()).distinct()
    ranged = values.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range reaches this window and the broadcast below.
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    w = Window.partitionBy("_range").orderBy(F.col(order_col))
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(key_name, (F.row_number().over(w) + F.col("_offset")).cast("long"))
            .drop("_range", "_offset"))

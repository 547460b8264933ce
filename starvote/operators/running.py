"""Running totals and maxima over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import durable


def running(rows: DataFrame, group: list[str], part: str, order: str, fold: str, value: str, name: str,
            inclusive: bool = True) -> DataFrame:
    """Add ``name``: the ``fold`` ("sum" or "max") of ``value`` over a group's rows up to each row.

    ``part`` cuts a group into consecutive stretches of ``order``.  Each stretch is
    folded in a task of its own and starts from the result of all earlier ones, so
    a task holds the rows of one stretch or one row for each stretch, never a
    whole group.  With ``inclusive=False`` a row's own value is left out.  Where
    there is nothing to fold, a sum is 0 and a maximum null.
    """
    folded = {"sum": F.sum, "max": F.max}[fold]
    rows = durable(rows)
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(*group, part).agg(folded(value).alias("_part"))
             .select(*group, part, folded("_part").over(earlier).alias("_earlier")))
    inside = Window.partitionBy(*group, part).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    joined = rows.join(parts, [*group, part]).withColumn("_inside", folded(value).over(inside))
    if fold == "sum":
        result = F.coalesce("_earlier", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    else:
        result = F.greatest("_earlier", "_inside")
    return joined.withColumn(name, result).drop("_earlier", "_inside")

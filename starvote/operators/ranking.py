"""Exact top-k per group without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group: list[str], measure: str, k: int,
                    rank_name: str = "rank", member: str | None = None,
                    salt_buckets: int = 64) -> DataFrame:
    """Rows whose rank within their group is at most ``k``; ties share a rank.

    rank = 1 + number of rows in the group with a strictly larger ``measure``.
    A group (an edition with millions of acts) is first split into
    ``salt_buckets`` sub-groups by a hash of ``member``; each sub-group keeps
    its own top ``k`` with ties.  Every row of the global top ``k`` survives
    that step (a row beaten by fewer than ``k`` rows overall is beaten by
    fewer than ``k`` within its sub-group), and every row beating a survivor
    survives too, so ranks computed over the survivors are exact.

    The final ranks are computed per distinct ``measure`` value, not per row:
    a sub-group's survivors hold at most ``k`` distinct values, so a group's
    ranking window holds at most ``salt_buckets * k`` rows however many rows
    tie, and the ranks are joined back to the surviving rows.
    """
    candidates = df
    if member is not None and salt_buckets > 1:
        salt = F.pmod(F.xxhash64(F.col(member)), F.lit(salt_buckets))
        w_local = Window.partitionBy(*group, salt).orderBy(F.col(measure).desc())
        candidates = (df.withColumn("_local_rank", F.rank().over(w_local))
                      .where(F.col("_local_rank") <= k).drop("_local_rank"))
    levels = candidates.groupBy(*group, measure).agg(F.count(F.lit(1)).alias("_ties"))
    above = Window.partitionBy(*group).orderBy(F.col(measure).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranks = (levels.withColumn(rank_name, (F.lit(1) + F.coalesce(F.sum("_ties").over(above),
                                                                   F.lit(0))).cast("int"))
             .where(F.col(rank_name) <= k).drop("_ties"))
    return candidates.join(ranks, [*group, measure])

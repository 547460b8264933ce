"""The shared voting tables: a published root whose votes grow with the gateway feed.

The root is an ordinary folder of ``<table>.parquet`` tables, so any job that
takes a root counts the votes appended so far.  Its votes are partitioned by the day
of the vote, and each appended vote carries the feed line that it came from.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import SOURCE_SCHEMAS
from ..session import default_store_root
from ..sources.store import TableStore
from ..sources.tables import read_table

# The votes of one ballot stay together: they share most of their values, and so pack well.
LAYOUT = {"partition_by": ("vote_day",), "sort_by": ("votedate",), "split_by": ("viewerid",)}
# Where a vote came from and when it was appended; null for votes that were there before.
ORIGIN = {"batch_id": "bigint", "line_no": "int", "received_at": "timestamp_ntz", "added_at": "string"}


def with_origin(votes: DataFrame) -> DataFrame:
    """``votes`` with ``vote_day`` and the columns of ``ORIGIN``, null where they have none."""
    missing = {name: F.lit(None).cast(kind) for name, kind in ORIGIN.items() if name not in votes.columns}
    if "vote_day" not in votes.columns:
        missing["vote_day"] = F.to_date("votedate")
    return votes.withColumns(missing)


def votes_with_origin(spark: SparkSession, root: str) -> DataFrame:
    """The votes of any root as ``with_origin`` gives them; a shared root is read by partition."""
    return with_origin(read_table(spark, root, "votes", declared=False))


def shared_root(spark: SparkSession, root: str, store_root: str | None = None) -> str:
    """Folder of the shared tables; the first call fills it with the tables of ``root``."""
    store = TableStore(spark, f"{store_root or default_store_root(spark, 'shared', root)}/shared")
    published = store.published()
    if published:
        return published
    refresh = store.begin()
    others = []
    for name in (*SOURCE_SCHEMAS, "final_nights"):
        if name != "votes":
            try:
                others.append((name, read_table(spark, root, name), {}))
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
    refresh.write("votes", with_origin(read_table(spark, root, "votes")), **LAYOUT)
    refresh.write_many(others)
    return refresh.publish()

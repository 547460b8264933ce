"""Loading the result of a query run inside an external relational database.

The query (an aggregate over the source database, say) runs in the
database; Spark reads its result.  With ``split`` the read is cut into
parallel range reads on a numeric column of the result, one task per range;
Spark's JDBC source needs the query as a derived table (``dbtable``) for
that, as the ``query`` option cannot be combined with a partition column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RangeSplit:
    column: str
    lower: int
    upper: int
    parts: int


def read_jdbc(spark: SparkSession, url: str, query: str, split: RangeSplit | None = None,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """The rows ``query`` returns in the database at ``url``.

    ``properties`` carries the driver class and credentials; they are passed
    through and never logged.  Without ``split`` one task reads the result.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split is None:
        return reader.option("query", query).load()
    return (reader.option("dbtable", f"({query}) AS extract")
            .option("partitionColumn", split.column)
            .option("lowerBound", split.lower).option("upperBound", split.upper)
            .option("numPartitions", split.parts).load())

"""A nine-vote voting database, small enough to check results by hand.

It has a jury vote, a null score, a county without an act, two unreported
years and ids that do not start at 1.  ``write_tables`` stores it (or a
changed copy) as Parquet tables under a folder.
"""

from __future__ import annotations

import datetime as dt
import os

from starvote.schemas import SOURCE_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def golden() -> dict[str, list[tuple]]:
    return {
        "county": [(10, "Cork"), (20, "Dublin"), (30, "Galway")],
        "agegroup": [(1, "18-24"), (2, "25-34")],
        "viewercategory": [(1, "Jury"), (2, "Audience")],
        "edition": [(2019, "Host A"), (2021, "Host B"), (2022, "Host C"), (2023, "Host D")],
        "participants": [("Ann", 10), ("Bo", 20)],
        "viewers": [(1, 1, 10, 2), (2, 2, 20, 2), (3, 1, 10, 1), (4, 2, 30, 2)],
        "votes": [
            (1, ts("2021-05-22 20:00:00"), "Phone", 5, 2021, "Ann"),
            (1, ts("2021-05-22 20:00:00"), "Phone", 2, 2021, "Bo"),
            (2, ts("2021-05-22 20:05:00"), "Facebook", 3, 2021, "Ann"),
            (3, ts("2021-05-22 20:10:00"), "Phone", 4, 2021, "Ann"),
            (1, ts("2023-05-27 20:00:00"), "Web", 1, 2023, "Ann"),
            (2, ts("2023-05-27 20:05:00"), "Phone", None, 2023, "Bo"),
            (4, ts("2023-05-27 20:10:00"), "Instagram", 5, 2023, "Bo"),
            (2, ts("2022-05-21 20:00:00"), "Web", 4, 2022, "Bo"),
            (1, ts("2019-05-25 20:00:00"), "Facebook", 3, 2019, "Ann"),
        ],
        "vote_batches": [],
        "docstore": [],
        "vote_maps": [],
    }


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder

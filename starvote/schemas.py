"""Table specifications of the voting warehouse.

Each source table has a declared ``StructType`` plus the rules the normalized
database declares for it: primary key, required columns, character limits,
foreign keys and allowed values.  The rules are data so the checks in
``operators.quality`` and the reports in ``plans.checks`` share one source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    # Every field is nullable: files do not enforce NOT NULL, the checks do.
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "agegroup": _struct(("age_groupid", LONG), ("age_group_desc", STR)),
    "county": _struct(("countyid", LONG), ("countyname", STR)),
    "edition": _struct(("edyear", LONG), ("edpresenter", STR)),
    "viewercategory": _struct(("catid", LONG), ("catname", STR)),
    "participants": _struct(("partname", STR), ("countyid", LONG)),
    "viewers": _struct(("viewerid", LONG), ("age_group", LONG), ("county", LONG),
                       ("category", LONG)),
    "votes": _struct(("viewerid", LONG), ("votedate", TS), ("votemode", STR),
                     ("vote", INT), ("edition_year", LONG), ("partname", STR)),
    "vote_batches": _struct(("batch_id", LONG), ("line_no", INT), ("received_at", TS),
                            ("viewerid", STR), ("votedate", STR), ("votemode", STR),
                            ("vote", STR), ("edition_year", STR), ("partname", STR)),
    "docstore": _struct(("doc_id", STR), ("doc_type", STR), ("body", STR),
                        ("saved_at", TS)),
    "vote_maps": _struct(
        ("edition_year", LONG), ("participant_name", STR),
        ("votes", T.ArrayType(_struct(("vote_mode", STR), ("total_votes", LONG)), True)),
        ("written_at", TS)),
}

# The seven tables of the normalized voting database, parents first.
NORMALIZED_TABLES = ("agegroup", "county", "edition", "viewercategory",
                     "participants", "viewers", "votes")

# Allowed voting modes and score range of the votes table.
VOTE_MODES = ("Phone", "Facebook", "Instagram", "Web")
SCORE_RANGE = (1, 5)
# Allowed viewer category names.
CATEGORY_NAMES = ("Jury", "Audience")
# Category a viewer gets when the column is omitted.
DEFAULT_CATEGORY = 1


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableRules:
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()


# Integrity rules of the normalized schema.  Required columns are the primary
# key plus those declared NOT NULL; lengths are the VARCHAR limits.
SOURCE_RULES: dict[str, TableRules] = {
    "agegroup": TableRules(key=("age_groupid",), required=("age_groupid",),
                           lengths={"age_group_desc": 50}),
    "county": TableRules(key=("countyid",), required=("countyid",),
                         lengths={"countyname": 50}),
    "edition": TableRules(key=("edyear",), required=("edyear", "edpresenter"),
                          lengths={"edpresenter": 255}),
    "viewercategory": TableRules(key=("catid",), required=("catid",),
                                 lengths={"catname": 50}),
    "participants": TableRules(
        key=("partname",), required=("partname",), lengths={"partname": 255},
        foreign_keys=(ForeignKey("countyid", "county", "countyid"),)),
    "viewers": TableRules(
        key=("viewerid",), required=("viewerid",),
        foreign_keys=(ForeignKey("age_group", "agegroup", "age_groupid"),
                      ForeignKey("county", "county", "countyid"),
                      ForeignKey("category", "viewercategory", "catid"))),
    "votes": TableRules(
        key=("viewerid", "votedate", "partname"),
        required=("viewerid", "votedate", "partname"),
        lengths={"partname": 50, "votemode": 10},
        foreign_keys=(ForeignKey("viewerid", "viewers", "viewerid"),
                      ForeignKey("edition_year", "edition", "edyear"),
                      ForeignKey("partname", "participants", "partname"))),
}

# Star schema, as stored.  Facts are partitioned by edition year.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_edition": _struct(("edition_year", LONG), ("presenter_name", STR)),
    "dim_age": _struct(("age_group_id", LONG), ("age_group_desc", STR)),
    "dim_category": _struct(("category_id", LONG), ("category_name", STR)),
    "dim_county": _struct(("county_id", LONG), ("county_name", STR)),
    "dim_participant": _struct(("participant_name", STR), ("county_id", LONG)),
    "fact_votes": _struct(("edition_year", LONG), ("participant_name", STR),
                          ("vote_mode", STR), ("category_id", LONG),
                          ("age_group_id", LONG), ("county_id", LONG),
                          ("total_votes", LONG), ("vote_income", T.DecimalType(10, 2))),
    "fact_votes_summary": _struct(("edition_year", LONG), ("participant_name", STR),
                                  ("county_name", STR), ("vote_mode", STR),
                                  ("age_group_id", LONG), ("total_votes", LONG)),
    "fact_county_votes": _struct(("edition_year", LONG), ("county_id", LONG),
                                 ("participant_name", STR), ("category_id", LONG),
                                 ("total_votes", LONG)),
}

FACT_TABLES = ("fact_votes", "fact_votes_summary", "fact_county_votes")

"""Integrity checks of the normalized voting tables and the vote quarantine.

The voting database declared keys, references, NOT NULL columns, allowed
values and character limits; Parquet enforces none of them.  These jobs find
every violation table-wide, summarize them per table and rule, and split the
votes into clean rows for the warehouse load and rejected rows with a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import valid_mode
from ..operators.quality import (check_domain, check_foreign_key, check_length, check_unique,
                                 null_counts, too_long)
from ..operators.relational import collapse_copies, dealt_by, for_all_parts, with_match_flag
from ..schemas import (CATEGORY_NAMES, NORMALIZED_TABLES, SCORE_RANGE, SOURCE_RULES)
from ..session import default_store_root
from ..sources.store import TableStore
from ..sources.tables import VotingTables

VOTE_KEY = ["viewerid", "votedate", "partname"]
VOTE_COLUMNS = ["viewerid", "votedate", "votemode", "vote", "edition_year", "partname"]
VIEWER_COLUMNS = ["age_group", "county", "category"]
FLAG_COLUMNS = ["copies", "versions", "key_rows", "viewer_ok", "viewer_complete", "act_ok",
                "year_ok"]


def _as_text(c: Column) -> Column:
    # Integers print in plain decimal; strings stay unchanged.
    return c.cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def domain_rules() -> dict[str, dict[str, Column]]:
    """Allowed-value tests per table and column; a null always passes."""
    low, high = SCORE_RANGE
    return {
        "viewercategory": {"catname": F.col("catname").isin(*CATEGORY_NAMES)},
        "votes": {"votemode": valid_mode("votemode"),
                  "vote": F.col("vote").between(low, high)},
    }


# -- single-rule reports -----------------------------------------------------

def duplicate_keys(votes: DataFrame) -> DataFrame:
    """Vote keys held by two or more rows; ``distinct_versions`` = 1 means copies only."""
    versions = F.struct("votemode", "vote", "edition_year")
    return (votes.groupBy(*VOTE_KEY)
            .agg(F.count(F.lit(1)).alias("rows_with_key"),
                 F.count_distinct(versions).alias("distinct_versions"))
            .where(F.col("rows_with_key") > 1))


def duplicate_vote_keys(spark: SparkSession, root: str) -> DataFrame:
    """Vote keys (viewer, time, act) held by more than one row."""
    return duplicate_keys(VotingTables(spark, root).votes)


def orphans(tables: VotingTables) -> DataFrame:
    """Reference values with no parent row, for every foreign key."""
    frames = []
    for child, rules in SOURCE_RULES.items():
        for fk in rules.foreign_keys:
            found = check_foreign_key(tables.table(child), fk.column, tables.table(fk.parent),
                                      fk.parent_column)
            frames.append(found.select(F.lit(child).alias("child_table"),
                                       F.lit(fk.column).alias("child_column"),
                                       _as_text(F.col(fk.column)).alias("value"),
                                       "orphan_rows"))
    return _union(frames)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values that point at no parent row, with their row counts."""
    return orphans(VotingTables(spark, root))


def missing_values(tables: VotingTables) -> DataFrame:
    """Null counts of every required column, one scan per table."""
    frames = []
    for table in NORMALIZED_TABLES:
        cols = SOURCE_RULES[table].required
        counts = null_counts(tables.table(table), cols)
        frames.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("long").alias("null_rows")) for c in cols])).alias("r"))
            .select("r.*"))
    return _union(frames)


def missing_required_values(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in every required column (primary keys included), zero counts kept."""
    return missing_values(VotingTables(spark, root))


def domain_failures(tables: VotingTables) -> DataFrame:
    frames = []
    for table, rules in domain_rules().items():
        for column, allowed in rules.items():
            bad = check_domain(tables.table(table), column, allowed)
            frames.append(bad.select(F.lit(table).alias("table_name"),
                                     F.lit(column).alias("column_name"),
                                     _as_text(F.col(column)).alias("value"), "bad_rows"))
    return _union(frames)


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Vote modes, scores and category names outside their allowed values."""
    return domain_failures(VotingTables(spark, root))


def length_failures(tables: VotingTables) -> DataFrame:
    frames = []
    for table in NORMALIZED_TABLES:
        for column, limit in SOURCE_RULES[table].lengths.items():
            bad = check_length(tables.table(table), column, limit)
            frames.append(bad.select(F.lit(table).alias("table_name"),
                                     F.lit(column).alias("column_name"),
                                     F.col(column).alias("value"), "length", "bad_rows"))
    return _union(frames)


def overlong_names(spark: SparkSession, root: str) -> DataFrame:
    """Strings longer than their column allows, never truncated."""
    return length_failures(VotingTables(spark, root))


# -- per-table rule summary --------------------------------------------------

def _reference_flags(tables: VotingTables, table: str) -> tuple[DataFrame, Column]:
    """Rows of ``table`` reduced to distinct reference tuples with row counts,
    and a column that is true where any reference has no parent."""
    fks = SOURCE_RULES[table].foreign_keys
    cols = [fk.column for fk in fks]
    df = tables.table(table).groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    bad = F.lit(False)
    for i, fk in enumerate(fks):
        flag = f"_has_parent_{i}"
        df = with_match_flag(df, tables.table(fk.parent), fk.column, flag, fk.parent_column)
        bad = bad | (F.col(fk.column).isNotNull() & ~F.col(flag))
    return df, bad


def vote_rule_counts(flags: DataFrame) -> DataFrame:
    """Offending vote rows per rule, from the flagged distinct vote rows.

    Each distinct row stands for ``copies`` source rows, so the counts are
    over source rows, repeats included.
    """
    rules = SOURCE_RULES["votes"]
    nulls = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rules.required])
    length = reduce(lambda a, b: a | b, [too_long(c, n) for c, n in rules.lengths.items()])
    domain = reduce(lambda a, b: a | b, [F.coalesce(F.col(c).isNotNull() & ~test, F.lit(False))
                                         for c, test in domain_rules()["votes"].items()])
    orphan = ((F.col("viewerid").isNotNull() & ~F.col("viewer_ok"))
              | (F.col("edition_year").isNotNull() & ~F.col("year_ok"))
              | (F.col("partname").isNotNull() & ~F.col("act_ok")))
    checks = {"unique": F.col("key_rows") > 1, "not_null": nulls, "length": length,
              "domain": domain, "foreign_key": orphan}
    counts = flags.agg(*[F.sum(F.when(cond, F.col("copies"))).alias(name)
                         for name, cond in checks.items()])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit("votes").alias("table_name"), F.lit(name).alias("rule"),
                 F.coalesce(F.col(name), F.lit(0)).cast("long").alias("bad_rows"))
        for name in checks])).alias("r")).select("r.*")


def rule_summary(tables: VotingTables, vote_flags_df: DataFrame | None = None) -> DataFrame:
    """Rows breaking each rule at least once, per table; 25 (table, rule) pairs.

    The votes rules come from one flagged pass over the votes (``vote_flags``),
    which may be given when it has already been computed or stored.
    """
    frames = [vote_rule_counts(vote_flags(tables) if vote_flags_df is None else vote_flags_df)]

    def row(table: str, rule: str, count: DataFrame) -> DataFrame:
        return count.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("bad_rows"))

    domains = domain_rules()
    for table in NORMALIZED_TABLES:
        if table == "votes":
            continue
        rules = SOURCE_RULES[table]
        df = tables.table(table)
        key = list(rules.key) if table == "votes" else [df.columns[0]]
        dup = check_unique(df, key, "c").agg(F.sum("c").alias("n"))
        frames.append(row(table, "unique", dup))
        nulls = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rules.required])
        checks = [("not_null", nulls)]
        if rules.lengths:
            checks.append(("length", reduce(lambda a, b: a | b,
                                            [too_long(c, n) for c, n in rules.lengths.items()])))
        if table in domains:
            checks.append(("domain", reduce(lambda a, b: a | b, [
                F.coalesce(F.col(c).isNotNull() & ~test, F.lit(False))
                for c, test in domains[table].items()])))
        one_scan = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks])
        for name, _ in checks:
            frames.append(row(table, name, one_scan.select(F.col(name).alias("n"))))
        if rules.foreign_keys:
            flagged, bad = _reference_flags(tables, table)
            frames.append(row(table, "foreign_key",
                              flagged.agg(F.sum(F.when(bad, F.col("_rows"))).alias("n"))))
    return _union(frames)


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One count of offending rows per table and integrity rule, zeros included."""
    return rule_summary(VotingTables(spark, root))


# -- vote quarantine ---------------------------------------------------------

REJECT_REASONS = ("null_key", "conflicting_key", "unknown_viewer", "unknown_participant",
                  "too_long", "bad_year", "bad_mode", "bad_score", "incomplete_viewer")


def vote_flags(tables: VotingTables) -> DataFrame:
    """Distinct vote rows with their copy count and the facts every vote rule needs.

    The votes are shuffled once: collapsing copies, counting the rows and versions
    of a key and looking up the viewer all work on votes dealt by viewer.  A viewer
    with many votes is spread over several tasks.  ``versions`` and ``key_rows`` count the distinct
    rows and the source rows holding the row's key; the flags say whether
    the viewer exists (``viewer_ok``), its age group and category exist
    (``viewer_complete``), the act exists (``act_ok``) and the edition exists
    (``year_ok``).  The viewer's own columns come along for later steps.
    """
    rows = collapse_copies(dealt_by(tables.votes, "viewerid", "votedate"),
                           *VOTE_KEY, *[c for c in VOTE_COLUMNS if c not in VOTE_KEY])
    per_key = Window.partitionBy("viewerid", "_part", "votedate", "partname")
    rows = (rows.withColumn("_versions", F.count(F.lit(1)).over(per_key))
            .withColumn("_key_rows", F.sum("copies").over(per_key)))
    ages = (tables.agegroup.select(F.col("age_groupid").alias("_age"))
            .where(F.col("_age").isNotNull()).distinct().withColumn("_age_ok", F.lit(True)))
    cats = (tables.viewercategory.select(F.col("catid").alias("_cat"))
            .where(F.col("_cat").isNotNull()).distinct().withColumn("_cat_ok", F.lit(True)))
    viewers = (tables.viewers.select("viewerid", "county", F.col("age_group").alias("_age"),
                                     F.col("category").alias("_cat"))
               .join(ages, "_age", "left").join(cats, "_cat", "left")
               .select("viewerid", F.col("_age").alias("age_group"), "county", F.col("_cat").alias("category"),
                       (F.coalesce("_age_ok", F.lit(False))
                        & F.coalesce("_cat_ok", F.lit(False))).alias("_complete"),
                       F.lit(True).alias("_viewer_ok")))
    flagged = rows.join(for_all_parts(viewers), ["viewerid", "_part"], "left").drop("_part")
    flagged = with_match_flag(flagged, tables.participants, "partname", "_act_ok")
    editions = (tables.edition.select(F.col("edyear").alias("edition_year"))
                .where(F.col("edition_year").isNotNull()).distinct()
                .withColumn("_year_ok", F.lit(True)))
    flagged = flagged.join(editions, "edition_year", "left")
    return flagged.select(*VOTE_COLUMNS, "copies", F.col("_versions").alias("versions"),
                          F.col("_key_rows").alias("key_rows"),
                          F.coalesce("_viewer_ok", F.lit(False)).alias("viewer_ok"),
                          F.coalesce("_complete", F.lit(False)).alias("viewer_complete"),
                          F.col("_act_ok").alias("act_ok"),
                          F.coalesce("_year_ok", F.lit(False)).alias("year_ok"), *VIEWER_COLUMNS)


def reject_reason() -> Column:
    """The first rule a flagged vote row breaks, in rule order; null when clean."""
    low, high = SCORE_RANGE
    return (F.when(F.col("partname").isNull(), "null_key")
            .when(F.col("versions") > 1, "conflicting_key")
            .when(~F.col("viewer_ok"), "unknown_viewer")
            .when(~F.col("act_ok"), "unknown_participant")
            .when(too_long("partname", 50), "too_long")
            .when(~F.col("year_ok"), "bad_year")
            .when(~valid_mode("votemode"), "bad_mode")
            .when(F.col("vote").isNotNull() & ~F.col("vote").between(low, high), "bad_score")
            .when(~F.col("viewer_complete"), "incomplete_viewer"))


def split_votes(tables: VotingTables, flags: DataFrame | None = None) -> DataFrame:
    """Every distinct vote row with its copy count and the first rule it breaks.

    Exact copies collapse to one row.  A key held by two different rows
    rejects both; then the viewer, act, length, edition, mode, score and
    viewer-completeness rules apply in that order.  ``reason`` is null for a
    clean row.
    """
    flags = vote_flags(tables) if flags is None else flags
    return flags.select(*VOTE_COLUMNS, "copies", reject_reason().alias("reason"))


def clean_votes(split: DataFrame) -> DataFrame:
    """The clean rows of a split, one per distinct row, as votes."""
    return split.where(F.col("reason").isNull()).select(*VOTE_COLUMNS)


def store_split(tables: VotingTables, store: TableStore) -> DataFrame:
    """Store clean vote rows as ``votes`` and rejected ones, with their reasons, as ``quarantine``.

    The split is computed once and written; both tables come from the written
    rows.  Returns all rows as stored, clean ones with a null reason.
    """
    split = split_votes(tables)
    run = store.begin()
    written = tables.spark.read.schema(split.schema).parquet(run.write("split", split))
    run.write("votes", clean_votes(written), partition_by=("edition_year",), sort_by=("partname",),
              split_by=("votedate",))
    run.write("quarantine", written.where(F.col("reason").isNotNull()))
    run.publish()
    return store.read("split", split.schema)


def quarantine_bad_votes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store clean and rejected vote rows; all distinct rows with copy counts and reject reason."""
    store = TableStore(spark, store_root or default_store_root(spark, "quarantine", root))
    return store_split(VotingTables(spark, root), store)


# -- reference SQL (DuckDB) --------------------------------------------------

DUPLICATE_VOTE_KEYS_SQL = """
SELECT viewerid, votedate, partname, COUNT(*) AS rows_with_key,
       COUNT(DISTINCT (votemode, vote, edition_year)) AS distinct_versions
FROM votes GROUP BY viewerid, votedate, partname HAVING COUNT(*) > 1
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'participants' AS child_table, 'countyid' AS child_column,
       CAST(countyid AS VARCHAR) AS value, COUNT(*) AS orphan_rows
FROM participants WHERE countyid IS NOT NULL
  AND countyid NOT IN (SELECT countyid FROM county WHERE countyid IS NOT NULL) GROUP BY countyid
UNION ALL
SELECT 'viewers', 'age_group', CAST(age_group AS VARCHAR), COUNT(*)
FROM viewers WHERE age_group IS NOT NULL
  AND age_group NOT IN (SELECT age_groupid FROM agegroup WHERE age_groupid IS NOT NULL)
GROUP BY age_group
UNION ALL
SELECT 'viewers', 'county', CAST(county AS VARCHAR), COUNT(*)
FROM viewers WHERE county IS NOT NULL
  AND county NOT IN (SELECT countyid FROM county WHERE countyid IS NOT NULL) GROUP BY county
UNION ALL
SELECT 'viewers', 'category', CAST(category AS VARCHAR), COUNT(*)
FROM viewers WHERE category IS NOT NULL
  AND category NOT IN (SELECT catid FROM viewercategory WHERE catid IS NOT NULL)
GROUP BY category
UNION ALL
SELECT 'votes', 'viewerid', CAST(viewerid AS VARCHAR), COUNT(*)
FROM votes WHERE viewerid IS NOT NULL
  AND viewerid NOT IN (SELECT viewerid FROM viewers WHERE viewerid IS NOT NULL) GROUP BY viewerid
UNION ALL
SELECT 'votes', 'edition_year', CAST(edition_year AS VARCHAR), COUNT(*)
FROM votes WHERE edition_year IS NOT NULL
  AND edition_year NOT IN (SELECT edyear FROM edition WHERE edyear IS NOT NULL)
GROUP BY edition_year
UNION ALL
SELECT 'votes', 'partname', partname, COUNT(*)
FROM votes WHERE partname IS NOT NULL
  AND partname NOT IN (SELECT partname FROM participants WHERE partname IS NOT NULL)
GROUP BY partname
"""

MISSING_REQUIRED_VALUES_SQL = """
SELECT 'agegroup' AS table_name, 'age_groupid' AS column_name,
       COUNT(*) FILTER (WHERE age_groupid IS NULL) AS null_rows FROM agegroup
UNION ALL SELECT 'county', 'countyid', COUNT(*) FILTER (WHERE countyid IS NULL) FROM county
UNION ALL SELECT 'edition', 'edyear', COUNT(*) FILTER (WHERE edyear IS NULL) FROM edition
UNION ALL SELECT 'edition', 'edpresenter', COUNT(*) FILTER (WHERE edpresenter IS NULL) FROM edition
UNION ALL SELECT 'viewercategory', 'catid', COUNT(*) FILTER (WHERE catid IS NULL) FROM viewercategory
UNION ALL SELECT 'participants', 'partname', COUNT(*) FILTER (WHERE partname IS NULL) FROM participants
UNION ALL SELECT 'viewers', 'viewerid', COUNT(*) FILTER (WHERE viewerid IS NULL) FROM viewers
UNION ALL SELECT 'votes', 'viewerid', COUNT(*) FILTER (WHERE viewerid IS NULL) FROM votes
UNION ALL SELECT 'votes', 'votedate', COUNT(*) FILTER (WHERE votedate IS NULL) FROM votes
UNION ALL SELECT 'votes', 'partname', COUNT(*) FILTER (WHERE partname IS NULL) FROM votes
"""

DOMAIN_VIOLATIONS_SQL = """
SELECT 'votes' AS table_name, 'votemode' AS column_name, votemode AS value, COUNT(*) AS bad_rows
FROM votes WHERE votemode IS NOT NULL
  AND votemode NOT IN ('Phone', 'Facebook', 'Instagram', 'Web') GROUP BY votemode
UNION ALL
SELECT 'votes', 'vote', CAST(vote AS VARCHAR), COUNT(*)
FROM votes WHERE vote IS NOT NULL AND vote NOT BETWEEN 1 AND 5 GROUP BY vote
UNION ALL
SELECT 'viewercategory', 'catname', catname, COUNT(*)
FROM viewercategory WHERE catname IS NOT NULL AND catname NOT IN ('Jury', 'Audience')
GROUP BY catname
"""

OVERLONG_NAMES_SQL = """
WITH limits(table_name, column_name, lim) AS (VALUES
  ('participants', 'partname', 255), ('votes', 'partname', 50), ('votes', 'votemode', 10),
  ('county', 'countyname', 50), ('agegroup', 'age_group_desc', 50),
  ('viewercategory', 'catname', 50), ('edition', 'edpresenter', 255)),
vals AS (
  SELECT 'participants' AS table_name, 'partname' AS column_name, partname AS value FROM participants
  UNION ALL SELECT 'votes', 'partname', partname FROM votes
  UNION ALL SELECT 'votes', 'votemode', votemode FROM votes
  UNION ALL SELECT 'county', 'countyname', countyname FROM county
  UNION ALL SELECT 'agegroup', 'age_group_desc', age_group_desc FROM agegroup
  UNION ALL SELECT 'viewercategory', 'catname', catname FROM viewercategory
  UNION ALL SELECT 'edition', 'edpresenter', edpresenter FROM edition)
SELECT v.table_name, v.column_name, v.value, CAST(length(v.value) AS INTEGER) AS length,
       COUNT(*) AS bad_rows
FROM vals v JOIN limits l USING (table_name, column_name)
WHERE length(v.value) > l.lim
GROUP BY ALL
"""

QUARANTINE_BAD_VOTES_SQL = """
WITH rows AS (
  SELECT viewerid, votedate, votemode, vote, edition_year, partname, COUNT(*) AS copies
  FROM votes GROUP BY ALL),
keyed AS (
  SELECT r.*, COUNT(*) OVER (PARTITION BY viewerid, votedate, partname) AS versions FROM rows r)
SELECT k.viewerid, k.votedate, k.votemode, k.vote, k.edition_year, k.partname, k.copies,
  CASE
    WHEN k.partname IS NULL THEN 'null_key'
    WHEN k.versions > 1 THEN 'conflicting_key'
    WHEN w.viewerid IS NULL THEN 'unknown_viewer'
    WHEN k.partname NOT IN (SELECT partname FROM participants WHERE partname IS NOT NULL)
      THEN 'unknown_participant'
    WHEN length(k.partname) > 50 THEN 'too_long'
    WHEN k.edition_year IS NULL
      OR k.edition_year NOT IN (SELECT edyear FROM edition WHERE edyear IS NOT NULL) THEN 'bad_year'
    WHEN k.votemode IS NULL OR k.votemode NOT IN ('Phone', 'Facebook', 'Instagram', 'Web')
      THEN 'bad_mode'
    WHEN k.vote IS NOT NULL AND k.vote NOT BETWEEN 1 AND 5 THEN 'bad_score'
    WHEN w.age_group IS NULL OR w.category IS NULL
      OR w.age_group NOT IN (SELECT age_groupid FROM agegroup WHERE age_groupid IS NOT NULL)
      OR w.category NOT IN (SELECT catid FROM viewercategory WHERE catid IS NOT NULL)
      THEN 'incomplete_viewer'
  END AS reason
FROM keyed k LEFT JOIN viewers w ON k.viewerid = w.viewerid
"""

DATA_QUALITY_REPORT_SQL = """
WITH
u_votes AS (SELECT SUM(c) AS n FROM (SELECT COUNT(*) AS c FROM votes
            GROUP BY viewerid, votedate, partname HAVING COUNT(*) > 1)),
fk_votes AS (
  SELECT COUNT(*) AS n FROM votes v
  WHERE (v.viewerid IS NOT NULL AND v.viewerid NOT IN (SELECT viewerid FROM viewers WHERE viewerid IS NOT NULL))
     OR (v.edition_year IS NOT NULL AND v.edition_year NOT IN (SELECT edyear FROM edition WHERE edyear IS NOT NULL))
     OR (v.partname IS NOT NULL AND v.partname NOT IN (SELECT partname FROM participants WHERE partname IS NOT NULL))),
fk_viewers AS (
  SELECT COUNT(*) AS n FROM viewers w
  WHERE (w.age_group IS NOT NULL AND w.age_group NOT IN (SELECT age_groupid FROM agegroup WHERE age_groupid IS NOT NULL))
     OR (w.county IS NOT NULL AND w.county NOT IN (SELECT countyid FROM county WHERE countyid IS NOT NULL))
     OR (w.category IS NOT NULL AND w.category NOT IN (SELECT catid FROM viewercategory WHERE catid IS NOT NULL))),
fk_participants AS (
  SELECT COUNT(*) AS n FROM participants p
  WHERE p.countyid IS NOT NULL AND p.countyid NOT IN (SELECT countyid FROM county WHERE countyid IS NOT NULL))
SELECT 'agegroup' AS table_name, 'unique' AS rule,
  COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) c FROM agegroup GROUP BY age_groupid HAVING COUNT(*) > 1)), 0) AS bad_rows
UNION ALL SELECT 'county', 'unique', COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) c FROM county GROUP BY countyid HAVING COUNT(*) > 1)), 0)
UNION ALL SELECT 'edition', 'unique', COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) c FROM edition GROUP BY edyear HAVING COUNT(*) > 1)), 0)
UNION ALL SELECT 'viewercategory', 'unique', COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) c FROM viewercategory GROUP BY catid HAVING COUNT(*) > 1)), 0)
UNION ALL SELECT 'participants', 'unique', COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) c FROM participants GROUP BY partname HAVING COUNT(*) > 1)), 0)
UNION ALL SELECT 'viewers', 'unique', COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) c FROM viewers GROUP BY viewerid HAVING COUNT(*) > 1)), 0)
UNION ALL SELECT 'votes', 'unique', COALESCE((SELECT n FROM u_votes), 0)
UNION ALL SELECT 'agegroup', 'not_null', COUNT(*) FILTER (WHERE age_groupid IS NULL) FROM agegroup
UNION ALL SELECT 'county', 'not_null', COUNT(*) FILTER (WHERE countyid IS NULL) FROM county
UNION ALL SELECT 'edition', 'not_null', COUNT(*) FILTER (WHERE edyear IS NULL OR edpresenter IS NULL) FROM edition
UNION ALL SELECT 'viewercategory', 'not_null', COUNT(*) FILTER (WHERE catid IS NULL) FROM viewercategory
UNION ALL SELECT 'participants', 'not_null', COUNT(*) FILTER (WHERE partname IS NULL) FROM participants
UNION ALL SELECT 'viewers', 'not_null', COUNT(*) FILTER (WHERE viewerid IS NULL) FROM viewers
UNION ALL SELECT 'votes', 'not_null', COUNT(*) FILTER (WHERE viewerid IS NULL OR votedate IS NULL OR partname IS NULL) FROM votes
UNION ALL SELECT 'agegroup', 'length', COUNT(*) FILTER (WHERE length(age_group_desc) > 50) FROM agegroup
UNION ALL SELECT 'county', 'length', COUNT(*) FILTER (WHERE length(countyname) > 50) FROM county
UNION ALL SELECT 'edition', 'length', COUNT(*) FILTER (WHERE length(edpresenter) > 255) FROM edition
UNION ALL SELECT 'viewercategory', 'length', COUNT(*) FILTER (WHERE length(catname) > 50) FROM viewercategory
UNION ALL SELECT 'participants', 'length', COUNT(*) FILTER (WHERE length(partname) > 255) FROM participants
UNION ALL SELECT 'votes', 'length', COUNT(*) FILTER (WHERE length(partname) > 50 OR length(votemode) > 10) FROM votes
UNION ALL SELECT 'participants', 'foreign_key', (SELECT n FROM fk_participants)
UNION ALL SELECT 'viewers', 'foreign_key', (SELECT n FROM fk_viewers)
UNION ALL SELECT 'votes', 'foreign_key', (SELECT n FROM fk_votes)
UNION ALL SELECT 'viewercategory', 'domain', COUNT(*) FILTER (WHERE catname NOT IN ('Jury', 'Audience')) FROM viewercategory
UNION ALL SELECT 'votes', 'domain', COUNT(*) FILTER (WHERE votemode NOT IN ('Phone', 'Facebook', 'Instagram', 'Web')
                                                  OR vote NOT BETWEEN 1 AND 5) FROM votes
"""

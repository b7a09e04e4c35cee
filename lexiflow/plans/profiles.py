"""Person record enrichment.

Three keyed tables share one id space: names, genders (required) and employment
(optional, possibly several jobs per person). Profiles pair every name with every
gender of its id and add each known job title; unmatched or repeated ids behave
as in relational joins, and values are copied exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow import schemas
from lexiflow.functions.text import prefix_values as prefix_expr
from lexiflow.operators import joins, linkage, records
from lexiflow.session import table_path, work_path
from lexiflow.sources.tables import read_table
from lexiflow.sources.versions import read_newest, replace_table


def person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "person_names"), schemas.PERSON_NAMES)


def person_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "person_genders"), schemas.PERSON_GENDERS)


def employment(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "employment"), schemas.EMPLOYMENT)


def inner_pair_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """``_1`` (a whole name row) and ``_2`` (a whole gender row) for every pair with equal id."""
    return joins.inner_pair_join(person_names(spark, data_dir), person_genders(spark, data_dir))


def left_join_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name row with each employment row of its id, or with a null ``_2``."""
    return joins.left_pair_join(person_names(spark, data_dir), employment(spark, data_dir))


def name_gender_profiles(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Profiles from names and genders; ``jobTitle`` is null. Shows six rows."""
    profiles = joins.name_gender_profiles(person_names(spark, data_dir), person_genders(spark, data_dir))
    if show:
        records.preview(profiles, 6)
    return profiles


def project_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name records widened to the profile shape, ``gender`` and ``jobTitle`` null."""
    return records.project_defaults(person_names(spark, data_dir), schemas.PROFILE)


def not_null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment rows that carry a job title (empty titles included)."""
    return records.not_null_filter(employment(spark, data_dir), "jobTitle")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employment table checked against and shaped to its declared record."""
    raw = spark.read.parquet(table_path(data_dir, "employment"))
    return records.conform(raw, schemas.EMPLOYMENT)


def build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile rows (not written): names x genders x known titles."""
    return joins.profile_enrichment(
        person_names(spark, data_dir), person_genders(spark, data_dir), employment(spark, data_dir)
    )


def _profile_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "profiles", data_dir)


def profile_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The profile table as it was last written to ``table``, or to its place in the work area."""
    return read_newest(spark, table or _profile_path(spark, data_dir), schemas.PROFILE)


def profile_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None, show: bool = True
) -> DataFrame:
    """Build the profile table, write it and return it.

    It replaces an earlier table at ``output`` (by default a place in the work area): readers
    of ``profile_table`` see the new one, while DataFrames read before keep their rows.
    The returned DataFrame reads the written files, so later use does not repeat the joins.
    """
    written = replace_table(build_profiles(spark, data_dir), output or _profile_path(spark, data_dir), schemas.PROFILE)
    if show:
        records.preview(written, 6)
    return written


def profile_title_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite each profile's job title with every matching employment row's title.

    A match with a null title overwrites a known one; profiles without a match stay.
    The updated table replaces the earlier profile table, as in ``profile_enrichment``,
    and is returned.
    """
    profiles = build_profiles(spark, data_dir)
    updated = joins.upsert_field(profiles, employment(spark, data_dir), "jobTitle")
    return replace_table(updated, output or _profile_path(spark, data_dir), schemas.PROFILE)


def full_outer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-and-gender profiles full-outer-joined with known job titles."""
    return joins.full_outer_profile(
        person_names(spark, data_dir), person_genders(spark, data_dir), employment(spark, data_dir)
    )


def consolidated_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person with every distinct name, gender and job title, and whether they conflict."""
    return joins.consolidated_profiles(
        person_names(spark, data_dir), person_genders(spark, data_dir), employment(spark, data_dir)
    )


def person_fields(names: DataFrame, genders: DataFrame, employment: DataFrame) -> DataFrame:
    """``id, first, last, gender, jobTitle``: what tells persons apart, as arrays of comparable values.

    Case and outer white space are dropped, a double-barrelled surname counts as its parts,
    and values that say nothing are left out.
    """
    plain = lambda c: F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
    said = lambda values: F.array_distinct(F.filter(values, lambda v: v.isNotNull() & ~v.isin("", "unknown")))
    gender = F.when(plain("gender") == "f", "female").when(plain("gender") == "m", "male").otherwise(plain("gender"))
    nothing = F.array().cast("array<string>")
    rows = (
        names.select("id", F.array(plain("first")).alias("first"), F.split(plain("last"), "-").alias("last"))
        .unionByName(genders.select("id", F.array(gender).alias("gender")), allowMissingColumns=True)
        .unionByName(employment.select("id", F.array(plain("jobTitle")).alias("jobTitle")), allowMissingColumns=True)
    )
    return rows.select("id", *[said(F.coalesce(c, nothing)).alias(c) for c in ("first", "last", "gender", "jobTitle")])


def person_record_links(spark: SparkSession, data_dir: str, least: float = 0.9) -> DataFrame:
    """``id, other_id, probability, agreed``: person ids that likely belong to one person, so that profiles can be merged."""
    people = person_fields(person_names(spark, data_dir), person_genders(spark, data_dir), employment(spark, data_dir))
    return linkage.record_links(people, ["first", "last", "gender", "jobTitle"], least)


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What job titles changed in the profiles: rows that are there more or less often than before titles were known."""
    before = joins.name_gender_profiles(person_names(spark, data_dir), person_genders(spark, data_dir))
    return records.changed_rows(before, build_profiles(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six profile rows, shown with cells untruncated."""
    return records.preview(build_profiles(spark, data_dir), 6)


def prefix_values(spark: SparkSession, data_dir: str, prefix: str = "number") -> DataFrame:
    """``id, value``: each person id with ``prefix`` put before it."""
    names = person_names(spark, data_dir)
    return names.select("id", prefix_expr(F.col("id"), prefix).alias("value"))


# Reference SQL (DuckDB dialect) over views named after the tables.
INNER_PAIR_JOIN_SQL = """
SELECT struct_pack(id := n.id, first := n.first, last := n.last) AS _1,
       struct_pack(id := g.id, gender := g.gender) AS _2
FROM person_names n JOIN person_genders g ON n.id = g.id
"""

LEFT_PAIR_JOIN_SQL = """
SELECT struct_pack(id := n.id, first := n.first, last := n.last) AS _1,
       CASE WHEN e.id IS NULL THEN NULL
            ELSE struct_pack(id := e.id, jobTitle := e.jobTitle) END AS _2
FROM person_names n LEFT JOIN employment e ON n.id = e.id
"""

NAME_GENDER_PROFILES_SQL = """
SELECT n.id, n.first, n.last, g.gender, CAST(NULL AS VARCHAR) AS jobTitle
FROM person_names n JOIN person_genders g ON n.id = g.id
"""

PROJECT_DEFAULTS_SQL = """
SELECT id, first, last, CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS VARCHAR) AS jobTitle
FROM person_names
"""

NOT_NULL_TITLES_SQL = "SELECT id, jobTitle FROM employment WHERE jobTitle IS NOT NULL"

CONFORMED_EMPLOYMENT_SQL = "SELECT CAST(id AS BIGINT) AS id, CAST(jobTitle AS VARCHAR) AS jobTitle FROM employment"

PROFILES_SQL = f"""
SELECT p.id, p.first, p.last, p.gender, e.jobTitle
FROM ({NAME_GENDER_PROFILES_SQL}) p
LEFT JOIN ({NOT_NULL_TITLES_SQL}) e ON p.id = e.id
"""

PROFILE_TITLE_UPSERT_SQL = f"""
SELECT p.id, p.first, p.last, p.gender,
       CASE WHEN e.id IS NULL THEN p.jobTitle ELSE e.jobTitle END AS jobTitle
FROM ({PROFILES_SQL}) p LEFT JOIN employment e ON p.id = e.id
"""

FULL_OUTER_PROFILE_SQL = f"""
SELECT coalesce(p.id, e.id) AS id, p.first, p.last, p.gender, e.jobTitle
FROM ({NAME_GENDER_PROFILES_SQL}) p
FULL OUTER JOIN ({NOT_NULL_TITLES_SQL}) e ON p.id = e.id
"""

PROFILE_CHANGES_SQL = f"""
SELECT id, first, last, gender, jobTitle,
       CAST(sum(1 - later) AS BIGINT) AS copies_before, CAST(sum(later) AS BIGINT) AS copies_after
FROM (SELECT *, 0 AS later FROM ({NAME_GENDER_PROFILES_SQL}) UNION ALL SELECT *, 1 FROM ({PROFILES_SQL}))
GROUP BY ALL HAVING sum(1 - later) <> sum(later)
"""

PREFIXED_IDS_SQL = "SELECT id, 'number' || CAST(id AS VARCHAR) AS value FROM person_names"

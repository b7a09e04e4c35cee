import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow import schemas
from lexiflow.operators import records
from lexiflow.plans import profiles
from lexiflow.sources import versions

from helpers import duck, duck_rows, rows_of


@pytest.fixture
def people(spark):
    names = spark.createDataFrame(
        [(1, "Ana", "Reyes"), (2, "Bo", "Lind"), (3, "Cy", "Okoro"), (4, "Di", "Marsh"), (5, "Ed", "Voss")],
        schemas.PERSON_NAMES,
    )
    genders = spark.createDataFrame(
        [(1, "female"), (2, "male"), (3, None), (4, "female"), (6, "male")], schemas.PERSON_GENDERS
    )
    jobs = spark.createDataFrame(
        [(1, "Pilot"), (2, None), (4, "Baker"), (4, "Tutor"), (5, "Nurse"), (6, "Clerk")], schemas.EMPLOYMENT
    )
    return names, genders, jobs


def test_project_defaults(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id bigint, first string, last string")
    out = records.project_defaults(df, schemas.PROFILE)
    assert out.columns == ["id", "first", "last", "gender", "jobTitle"]
    assert tuple(out.first()) == (1, "a", "b", None, None)


def test_conform_schema_checks(spark):
    ok = spark.createDataFrame([(1, "x", 5)], "id int, jobTitle string, extra int")
    out = records.conform(ok, schemas.EMPLOYMENT)
    assert out.columns == ["id", "jobTitle"] and out.schema["id"].dataType == T.LongType()
    with pytest.raises(records.SchemaMismatch):
        records.conform(spark.createDataFrame([(1,)], "id bigint"), schemas.EMPLOYMENT)
    with pytest.raises(records.SchemaMismatch):
        records.conform(spark.createDataFrame([(1.5, "x")], "id double, jobTitle string"), schemas.EMPLOYMENT)
    nulls = records.conform(spark.createDataFrame([(None, "x")], "id bigint, jobTitle string"), schemas.EMPLOYMENT)
    with pytest.raises(Exception, match="null in required column id"):
        nulls.collect()


def test_preview_shows_whole_cells(spark, capsys):
    long_title = "Chief " * 40
    df = spark.createDataFrame([(1, long_title)], "id int, jobTitle string")
    rows = records.preview(df, 6).collect()
    assert len(rows) == 1
    assert long_title.strip() in capsys.readouterr().out


SQL_JOBS = [
    (profiles.inner_pair_join, profiles.INNER_PAIR_JOIN_SQL),
    (profiles.left_join_combine, profiles.LEFT_PAIR_JOIN_SQL),
    (profiles.name_gender_profiles, profiles.NAME_GENDER_PROFILES_SQL),
    (profiles.project_defaults, profiles.PROJECT_DEFAULTS_SQL),
    (profiles.not_null_filter, profiles.NOT_NULL_TITLES_SQL),
    (profiles.conform_schema, profiles.CONFORMED_EMPLOYMENT_SQL),
    (profiles.profile_enrichment, profiles.PROFILES_SQL),
    (profiles.profile_title_upsert, profiles.PROFILE_TITLE_UPSERT_SQL),
    (profiles.full_outer_profile, profiles.FULL_OUTER_PROFILE_SQL),
    (profiles.prefix_values, profiles.PREFIXED_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_profile_jobs_match_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert rows_of(job(spark, data_dir)) == duck_rows(duck(data_dir), sql)


@pytest.mark.parametrize("job", [profiles.profile_enrichment, profiles.profile_title_upsert])
def test_earlier_results_survive_later_calls(spark, sf0001, job):
    first = job(spark, sf0001)
    second = job(spark, sf0001)
    assert rows_of(first) == rows_of(second)


def test_later_profile_tables_replace_earlier_ones(spark, sf0001, scratch):
    out = f"{scratch}/profiles"
    assert profiles.profile_table(spark, sf0001, out).count() == 0
    first = profiles.profile_enrichment(spark, sf0001, output=out, show=False)
    enriched = rows_of(first)
    updated = profiles.profile_title_upsert(spark, sf0001, output=out)
    assert rows_of(profiles.profile_table(spark, sf0001, out)) == rows_of(updated) != enriched
    assert rows_of(first) == enriched
    profiles.profile_enrichment(spark, sf0001, output=out, show=False)
    assert rows_of(profiles.profile_table(spark, sf0001, out)) == enriched


def test_broken_writes_are_not_read(spark, sf0001, scratch):
    out = f"{scratch}/profiles"
    profiles.profile_enrichment(spark, sf0001, output=out, show=False)
    whole = rows_of(profiles.profile_table(spark, sf0001, out))
    # A version whose job ended before its marker was written.
    spark.range(3).write.parquet(f"{out}/data/{versions.new_version()}")
    assert rows_of(profiles.profile_table(spark, sf0001, out)) == whole


def test_preview_rows_come_from_profiles(spark, sf0001):
    six = profiles.preview_rows(spark, sf0001).collect()
    every = rows_of(profiles.build_profiles(spark, sf0001))
    assert len(six) == 6
    assert all(every[tuple(r)] > 0 for r in six)


def test_required_nulls_fail_whatever_is_read(spark):
    table = spark.createDataFrame([(1, "a"), (None, "b")], "id long, jobTitle string")
    conformed = records.conform(table, schemas.EMPLOYMENT)
    for action in (conformed.count, conformed.select("jobTitle").collect):
        with pytest.raises(Exception, match="null in required column id"):
            action()

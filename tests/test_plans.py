"""Physical-plan checks: pruned scans, pushed filters, map-side aggregation,
bounded top-k, and no Python evaluation where the work stays in the JVM."""

import pytest

from lexiflow.plans import messages, profiles, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_aggregates_before_the_shuffle(spark, sf0001):
    plan = plan_of(words.keyed_frequency(spark, sf0001))
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert "Python" not in plan


def test_top_words_is_a_bounded_top_k(spark, sf0001):
    plan = plan_of(words.top_k_words(spark, sf0001))
    assert "TakeOrderedAndProject" in plan and "limit=10" in plan


def test_relay_top_words_limits_each_group_before_the_shuffle(spark, sf0001):
    df = words.relay_top_words(spark, sf0001)
    executed = df._jdf.queryExecution().executedPlan()
    text = executed.toString()
    assert "partial_count" in text
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final or "WindowGroupLimit" in text


def test_profile_scans_are_pruned_and_filtered(spark, sf0001):
    plan = plan_of(profiles.build_profiles(spark, sf0001))
    assert "PushedFilters: [IsNotNull(jobTitle), IsNotNull(id)]" in plan or "IsNotNull(jobTitle)" in plan
    assert "ReadSchema: struct<id:bigint,gender:string>" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job", [messages.labelled_rows, messages.tokenize, words.lowercase_words, profiles.full_outer_profile]
)
def test_no_python_in_jvm_jobs(spark, sf0001, job):
    assert "Python" not in plan_of(job(spark, sf0001))

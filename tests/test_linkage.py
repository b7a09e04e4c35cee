"""Record linkage against all pairs, and on persons that were entered twice."""

import random
from itertools import combinations
from math import exp, log

import pytest

from helpers import duck, duck_rows, rows_of
from lexiflow.operators import linkage, records
from lexiflow.plans import profiles

FIELDS = ["first", "last", "job"]
SCHEMA = "id long, first array<string>, last array<string>, job array<string>"


@pytest.fixture(scope="module")
def people():
    """Made-up persons: skewed names, missing values, and 40 persons with a second id, where one value changed."""
    pick = random.Random(5)
    value = lambda kind, n: [] if pick.random() < 0.05 else [f"{kind}{int(n * pick.random() ** 3)}"]
    rows = [(i, value("f", 150), value("l", 400) + value("l", 400)[: i % 9 == 0], value("j", 200)) for i in range(600)]
    twice = []
    for i in range(0, 600, 15):
        row = list(rows[i])
        row[0], row[1 + i % 3] = 1000 + i, value("new", 1000) if i % 2 else rows[i][1 + i % 3]
        twice.append(tuple(row))
    return rows + twice


@pytest.mark.parametrize("common", [20, 10_000])
def test_no_possible_pair_is_missed(spark, people, common, monkeypatch):
    monkeypatch.setattr(linkage, "COMMON", common)
    valued, size, _ = linkage.informed_values(spark.createDataFrame(people, SCHEMA), FIELDS)
    found = {(r.id, r.other_id): tuple(r[f] for f in FIELDS) for r in linkage.likely_pairs(valued, size, FIELDS).collect()}

    rows = [r for r in people if any(r[1:])]
    holders = lambda f, v: sum(v in r[f] for r in rows)
    information = {(f, v): log(len(rows) / holders(f, v)) for r in rows for f in (1, 2, 3) for v in r[f]}
    firsts, expected = {}, {}
    for row in sorted(rows):
        firsts.setdefault(tuple(tuple(sorted(set(v))) for v in row[1:]), []).append(row)
    pairs = [*combinations([same[0] for same in firsts.values()], 2), *((same[0], r) for same in firsts.values() for r in same[1:])]
    for a, b in pairs:
        shared = [None if not a[f] or not b[f] else max((information[f, v] for v in set(a[f]) & set(b[f])), default=-1.0) for f in (1, 2, 3)]
        if sum(max(s or 0, 0) for s in shared) >= log(len(rows)) - 1e-9:
            expected[min(a[0], b[0]), max(a[0], b[0])] = shared
    assert found.keys() == expected.keys()
    for pair, shared in expected.items():
        assert found[pair] == pytest.approx(shared)


def test_persons_entered_twice_are_linked(spark, people):
    links = linkage.record_links(spark.createDataFrame(people, SCHEMA), FIELDS, 0.5).collect()
    right = [r for r in links if r.other_id == 1000 + r.id]
    assert len(right) >= 20 and len(right) >= 0.7 * len(links)
    assert all(0.5 <= r.probability <= 1 and len(r.agreed) >= 2 for r in links)


def test_model_weighs_evidence(spark):
    import numpy as np
    model = linkage.MatchModel(["a", "b"], np.array([0.9, 0.8]), np.array([0.1, 0.2]), 0.01)
    row = spark.range(1).selectExpr("2.5D AS a", "-1D AS b", "CAST(NULL AS DOUBLE) AS c")
    got = row.select(model.log_odds([row.a, row.b]).alias("both"), model.log_odds([row.a, row.c]).alias("one")).first()
    assert exp(got.both) == pytest.approx(0.01 * 0.9 * exp(2.5) * 0.2 / 0.8)
    assert exp(got.one) == pytest.approx(0.01 * 0.9 * exp(2.5))


def test_odd_records(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert linkage.record_links(empty, FIELDS).collect() == []
    rows = [(None, ["a"], ["b"], ["c"]), (1, None, [], [None]), (1, ["a"], ["b"], None), (2, None, None, None)]
    assert linkage.record_links(spark.createDataFrame(rows, SCHEMA), FIELDS).collect() == []
    with pytest.raises(ValueError):
        linkage.record_links(empty, FIELDS, 0.4)


def test_a_value_of_a_third_of_all_rows_links_nobody(spark):
    rows = [(i, ["n"], ["n"], ["n"]) if i % 3 == 0 else (i, [f"f{i}"], [f"l{i}"], [f"j{i}"]) for i in range(900)]
    assert linkage.record_links(spark.createDataFrame(rows, SCHEMA), FIELDS, 0.5).count() == 0


def test_fields_of_persons(spark):
    names = spark.createDataFrame([(1, " Ana ", "Reyes-LIND"), (1, "ANA", None)], "id long, first string, last string")
    genders = spark.createDataFrame([(1, "F"), (2, "unknown")], "id long, gender string")
    jobs = spark.createDataFrame([(2, " Lead  Clerk")], "id long, jobTitle string")
    got = sorted(map(tuple, profiles.person_fields(names, genders, jobs).collect()))
    assert got == [(1, [], [], ["female"], []), (1, ["ana"], [], [], []), (1, ["ana"], ["reyes", "lind"], [], []),
                   (2, [], [], [], []), (2, [], [], [], ["lead clerk"])]


def test_changed_rows(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "")], "id int, v string")
    after = spark.createDataFrame([(1, "a"), (2, None), (3, None), (4, "é")], "id int, v string")
    changes = {(r.id, r.v): (r.copies_before, r.copies_after) for r in records.changed_rows(before, after).collect()}
    assert changes == {(1, "a"): (2, 1), (3, ""): (1, 0), (3, None): (0, 1), (4, "é"): (0, 1)}
    back = {(r.id, r.v): (r.copies_after, r.copies_before) for r in records.changed_rows(after, before).collect()}
    assert back == changes
    assert records.changed_rows(before, before).count() == 0


def test_profile_changes_match_the_reference_sql(spark, odd):
    assert rows_of(profiles.profile_changes(spark, odd)) == duck_rows(duck(odd), profiles.PROFILE_CHANGES_SQL)

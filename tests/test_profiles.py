"""Tests that modes computed from hash buckets match a brute-force count."""

import random
from collections import Counter

import numpy as np
import pytest

from offercast.operators import profiles
from offercast.operators.profiles import compute_column_modes, profile_columns
from tests.support import NAN, make_df


@pytest.fixture
def recounted(monkeypatch):
    """Record the number of buckets per column passed to each `_recount` call."""
    calls, original_recount = [], profiles._recount

    def recount_spy(df, buckets):
        calls.append({name: len(bucket_ids) for name, bucket_ids in buckets.items()})
        return original_recount(df, buckets)

    monkeypatch.setattr(profiles, "CANDIDATE_ROWS", 0)
    monkeypatch.setattr(profiles, "_recount", recount_spy)
    return calls


def test_modes_and_tie_breaking_match_brute_force_count(spark, recounted):
    rng, n = random.Random(5), 40_000

    def pad_with_unique(values):
        return [*values, *[rng.uniform(-1e6, 1e6) for _ in range(n - len(values))]]

    columns = {
        "spike": pad_with_unique([7.5] * 100 + [NAN, None] * 400),
        "zeros": pad_with_unique([0.0, -0.0] * 60 + [-1.0] * 100),
        "many_tied": pad_with_unique([float(value) for value in range(40, 0, -1)] * 50),
        "faint": pad_with_unique([3.0, 3.0, 2.0, 2.0]),
        "unique": pad_with_unique([]),
        "rounded": [float(round(rng.gauss(0, 3000))) for _ in range(n)],
    }
    df = make_df(
        spark, ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )
    profile = profile_columns(df.repartition(3), list(columns))
    for name, values in columns.items():
        counts = Counter(
            value for value in values if value is not None and value == value
        )
        mode = min(counts, key=lambda value: (-counts[value], value))
        assert (profile.modes[name], profile.mode_counts[name]) == (mode, counts[mode])
        assert profile.n_missing[name] == n - counts.total()
        assert profile.moments[name].variance == pytest.approx(
            np.var(list(counts.elements()))
        )

    first_pass, second_pass = recounted
    assert max(first_pass.values()) == profiles.CANDIDATE_CELLS
    assert not {"spike", "zeros"} & set(second_pass)
    assert (
        second_pass["many_tied"] <= 40
        and second_pass["unique"] > profiles.NUM_BUCKETS / 2
    )


def test_single_value_buckets_skip_recount(spark, recounted):
    columns = "id % 7 AS few", "string(id % 3) AS word", "NULL + 1D AS x"
    df = spark.range(1000).selectExpr(*columns)
    assert compute_column_modes(df, df.columns) == {"few": 0.0, "word": "0", "x": None}
    assert compute_column_modes(df.filter("few < 0"), ["few", "word"]) == {
        "few": None,
        "word": None,
    }
    assert not recounted

"""Tests for filtering persisted targets with a small denylist. All IDs are synthetic."""

import re

from offercast import schemas as s
from offercast.plans.histories import get_allowed_targets
from offercast.runtime import written
from tests.support import make_df, get_physical_plan, rows


def test_denylisted_ids_are_excluded_without_predicate_pushdown(spark, tmp_path):
    ids = [-(2**63), -1, 0, 1, 2, 2**63 - 1]
    targets_df = make_df(
        spark, f"{s.CUSTOMER} bigint, {s.OBLIGATION} bigint", [(n, 9) for n in ids]
    )
    denylist_df = make_df(
        spark, f"{s.CUSTOMER} bigint", [(-(2**63),), (0,), (2,), (2,), (None,)]
    )
    allowed_df = get_allowed_targets(
        written(targets_df, f"{tmp_path}/targets"), denylist_df
    )
    assert re.findall(r"PushedFilters: \[(.?)", get_physical_plan(allowed_df)) == ["]"]
    assert sorted(rows(allowed_df)) == [(9, -1), (9, 1), (9, 2**63 - 1)]

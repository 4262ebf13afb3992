import pytest

from offercast.operators.skew import HOT_KEY_ROWS_CONF, find_hot_keys, salted_join
from tests.support import make_df, max_partition_rows, rows, settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, how):
    fact_df = make_df(spark, "key bigint", [1] * 40 + [None] * 9 + [2, 3, *[4] * 7])
    lookup_df = make_df(
        spark, "key bigint, x string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert find_hot_keys(fact_df, ["key"])
    assert rows(salted_join(fact_df, lookup_df, ["key"], how)) == rows(
        fact_df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, at_scale):
    fact_df = spark.range(0, 30_000, 1, 32).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS x")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, {HOT_KEY_ROWS_CONF: 200, **no_aqe_conf}):
        assert max_partition_rows(fact_df.join(lookup_df, "key", "left")) > 10_000
        assert max_partition_rows(salted_join(fact_df, lookup_df, ["key"])) < 3000


def test_large_uniform_table_has_no_hot_keys(spark):
    uniform_df = spark.range(4_000_000)
    with settings(spark, {HOT_KEY_ROWS_CONF: 100}):
        assert not find_hot_keys(uniform_df, ["id"])
        hot_keys = find_hot_keys(
            uniform_df.union(spark.range(400).selectExpr("7L")), ["id"]
        )
    assert [len(slots) for slots in hot_keys.slots_by_pieces.values()] == [1]


def test_salted_join_rejects_mismatched_join_key_types(spark, at_scale):
    with pytest.raises(ValueError, match="same types"):
        salted_join(
            make_df(spark, "key int", [1] * 9),
            make_df(spark, "key bigint", [1]),
            ["key"],
        )

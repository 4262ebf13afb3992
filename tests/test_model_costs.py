"""Tests that sparse vectors are assembled without JSON serialization."""

from pyspark.sql.functions import col, lit

from offercast.ml.preprocessing import sparse_vector
from tests.support import make_df, get_physical_plan


def test_sparse_vectors_preserve_precision_without_json_serialization(spark):
    records = [
        (0, 0.1 + 0.2, 3),
        (1, 0.0, None),
        (2, 5e-324, 1),
        (3, float("inf"), None),
    ]
    entries = [(lit(0), col("x")), (col("slot"), lit(1.0))]
    df = make_df(spark, "id int, x double, slot int", records).coalesce(1)
    vectors_df = df.select("id", sparse_vector("features", 5, entries))
    actual = [
        (v.size, list(v.indices), list(v.values))
        for _, v in sorted(vectors_df.collect())
    ]
    assert actual == [
        (5, [0, index], [x, 1]) if index else (5, [0], [x]) for _, x, index in records
    ]
    assert "json" not in get_physical_plan(vectors_df).lower()

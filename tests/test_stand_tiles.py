"""Tests for partitioning large-forest inference across Spark tasks."""

from pyspark.sql.functions import spark_partition_id

from offercast.ml import stands
from tests.support import make_df, rows


def test_each_tile_gets_its_own_partition(spark):
    batches = {0: (1, 2, None), 20: (3, 2, None), 21: (1, 5, None)}
    tiles = [
        (batch_id, i, j)
        for batch_id, (m, n, _) in batches.items()
        for i in range(m)
        for j in range(n)
    ]
    partitioned_df = stands._partition_by_tile(
        make_df(spark, "lot int, part int, share int", tiles * 2), batches
    )
    actual = rows(partitioned_df.withColumn("task", spark_partition_id()))
    assert actual == sorted(
        [(*tile, partition_id) for partition_id, tile in enumerate(tiles)] * 2
    )

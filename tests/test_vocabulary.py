"""Tests that category vocabularies stay in DataFrames regardless of cardinality."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import unwrap_udt

from offercast import schemas as s
from offercast.jobs.explaining import VECTORS_FILE, publish_feature_dictionary
from offercast.ml import vocabulary
from offercast.ml.preprocessing import Preprocessor
from offercast.ml.vocabulary import OneHot
from offercast.plans.features import FeatureTables
from offercast.queries import sql
from offercast.sources.book import Book
from offercast.sources.outputs import resolve_latest_path
from tests.support import (
    assert_matches_sql,
    make_df,
    track_max_collected_rows,
    get_physical_plan,
    rows,
)


def test_categories_are_not_collected_to_driver(spark, tmp_path, monkeypatch):
    high_cardinality_df = spark.range(600_000).selectExpr(
        "id", "1D AS x", "string(id + 1000000) AS word"
    )
    max_collected_rows = track_max_collected_rows(monkeypatch)
    Preprocessor.fit(high_cardinality_df, ["x"], ["word"], ["x"]).save(
        spark, f"{tmp_path}/learned"
    )
    loaded = Preprocessor.load(spark, f"{tmp_path}/learned")
    vectors_df = loaded.vectors(high_cardinality_df, ["id"])
    indices_df = vectors_df.select(
        "id", unwrap_udt("features")["indices"].alias("slots")
    )
    assert indices_df.filter("slots = array(0, int(id + 1), 600001)").count() == 600_000
    assert loaded.width == 600_002 and max_collected_rows() <= 3
    assert loaded.encoder.n_bytes > vocabulary.MAX_BROADCAST_BYTES


def test_shuffle_and_broadcast_joins_produce_same_encoding(
    spark, tmp_path, at_scale, monkeypatch
):
    values = [("hot", "1:a")] * 30 + [
        ("", "hot"),
        ("a", None),
        (None, "😀"),
        ("é", "～"),
    ]
    df = make_df(spark, "a string, b string", values)
    OneHot.fit(df.filter("a IS DISTINCT FROM 'a'"), ["a", "b"]).save(
        spark, f"{tmp_path}/slots"
    )
    encoder = OneHot.load(spark, f"{tmp_path}/slots")
    assert [row[1:] for row in rows(encoder.table)] == [
        *[("a", "", 1), ("a", "hot", 30), ("a", "é", 1)],
        *[("b", "1:a", 30), ("b", "hot", 1), ("b", "～", 1), ("b", "😀", 1)],
    ]
    broadcast_rows = rows(encoder.transform(df))
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_BYTES", 0)
    shuffled_df = encoder.transform(df)
    assert "Broadcast" not in get_physical_plan(
        shuffled_df
    ) and "_salt" in get_physical_plan(shuffled_df)
    assert rows(shuffled_df) == broadcast_rows and broadcast_rows[0][2] == [
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]


def test_published_feature_vectors_match_sql_reference(spark, odd_book, tmp_path):
    publish_feature_dictionary(
        *FeatureTables.build(Book(spark, odd_book)).staged(), str(tmp_path)
    )
    vectors_df = spark.read.parquet(
        resolve_latest_path(spark, f"{tmp_path}/latest/{VECTORS_FILE}")
    )
    dense_df = vectors_df.select(
        *s.PAIR_COLUMNS, vector_to_array("features").alias("features")
    )
    assert_matches_sql(dense_df, odd_book, sql.build_statement("assemble_features"))

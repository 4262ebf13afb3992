import math

import pytest

from offercast.errors import DataError, InputError
from offercast.ml.preprocessing import ModeImputer, Preprocessor, Standardizer
from offercast.ml.vocabulary import OneHot
from tests.support import NAN, column, make_df


def test_imputer_fills_missing_values_with_training_modes(spark):
    schema = "x double, word string, flag bigint"
    values = [(1.0, "", 1), (1.0, "b", 1), (2.0, None, 0), (NAN, None, None)]
    train_df = make_df(spark, schema, values)
    test_df = make_df(spark, schema, [(2.0, "b", 0), (2.0, "b", 0), (NAN, None, None)])
    imputer = ModeImputer.fit(train_df, train_df.columns)
    assert imputer.transform(test_df).collect() == [
        (2, "b", 0),
        (2, "b", 0),
        (1, "", 1),
    ]


def test_imputer_rejects_all_missing_column(spark):
    with pytest.raises(DataError, match="no value of x"):
        ModeImputer.fit(make_df(spark, "x double", [None, NAN]), ["x"])


def test_standardizer_handles_varying_constant_and_all_null_columns(spark):
    schema = "x double, same double, none double"
    train_df = make_df(spark, schema, [(x, 0.1, None) for x in (1.0, 2.0, 3.0, NAN)])
    test_df = make_df(spark, schema, [(3.0, 2.1, 5.0), (NAN, 0.1, None)])
    scaled_df = Standardizer.fit(train_df, train_df.columns).transform(test_df)
    assert scaled_df.collect() == [(pytest.approx(1.224745), 2, None), (None, 0, None)]
    assert scaled_df.dtypes == test_df.dtypes


def test_standardizer_rounding_removes_floating_point_noise():
    rounded = Standardizer({"x": 0.1 + 0.2}, {"x": 0.7}).settled()
    assert rounded == Standardizer({"x": 0.3}, {"x": math.nextafter(0.7, 1)}).settled()
    assert rounded.means["x"] == pytest.approx(0.3, abs=1e-9)


def test_one_hot_sorts_categories_and_encodes_unseen_as_zeros(spark):
    schema = "a string, b string"
    train_df = make_df(spark, schema, [("b", None), ("B", None), ("", None)])
    test_df = make_df(
        spark, schema, [("B", "x"), ("", None), ("z", None), (None, None)]
    )
    encoded = column(OneHot.fit(train_df, ["a", "b"]).transform(test_df), "encoded")
    assert encoded == [[0, 1, 0], [1, 0, 0], [0, 0, 0], [0, 0, 0]]


def test_preprocessor_save_load_round_trip(spark, tmp_path):
    schema = "paid double, word string"
    values = [(0.0, 'ñ"'), (None, "a"), (4.0, None), (4.0, 'ñ"'), (0.0, None)]
    train_df = make_df(spark, schema, values)
    fitted = Preprocessor.fit(train_df, ["paid"], ["word"], ["paid"])
    fitted.save(spark, f"{tmp_path}/learned")
    loaded = Preprocessor.load(spark, f"{tmp_path}/learned")
    assert loaded == fitted and loaded.sources() == ["paid", "word", "word", "paid"]

    test_df = make_df(spark, schema, [(None, None), (-3.0, "new"), (9.0, "a")])
    stddev = math.sqrt(3.84)
    assert column(loaded.transform(test_df, []), "features") == [
        pytest.approx([-1.6 / stddev, 0, 1, 0]),
        pytest.approx([-4.6 / stddev, 0, 0, 0]),
        pytest.approx([7.4 / stddev, 1, 0, math.log(10)]),
    ]
    with pytest.raises(InputError, match="word"):
        loaded.transform(test_df.drop("word"), [])


def test_single_pass_fit_matches_fitting_stages_sequentially(spark):
    df = spark.range(500).selectExpr(
        "IF(id % 7 = 0, NULL, 1e9 + floor(sqrt(id))) AS far",
        "IF(id < 100, double('NaN'), id % 4) AS tied",
        "0.1D AS same",
        "nullif(string(id % 5), '0') AS word",
    )
    numeric_cols = ["far", "tied", "same"]
    fitted = Preprocessor.fit(df, numeric_cols, ["word"], [])
    assert fitted.imputer == ModeImputer.fit(df, df.columns)
    assert fitted.encoder == OneHot.fit(df, ["word"])
    scaler = Standardizer.fit(fitted.imputer.transform(df), numeric_cols)
    assert fitted.scaler.means == pytest.approx(scaler.means, rel=1e-14)
    assert fitted.scaler.deviations == pytest.approx(scaler.deviations, rel=1e-7)


def test_fit_reads_each_row_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(50).selectExpr("double(id) AS x", "string(id % 3) AS word")
    Preprocessor.fit(df.mapInArrow(count_rows, df.schema), ["x"], ["word"], ["x"])
    assert rows_read.value == 50


@pytest.mark.parametrize("values", [[], [(NAN, None)]], ids=["no rows", "only gaps"])
def test_fit_error_lists_columns_without_values(spark, values):
    with pytest.raises(DataError, match="no value of x, word"):
        Preprocessor.fit(
            make_df(spark, "x double, word string", values), ["x"], ["word"], []
        )


def test_high_cardinality_column_produces_sparse_vectors(spark):
    train_df = spark.range(100_001).selectExpr(
        "id", "double(id % 2) AS x", "string(id + 1000000) AS w"
    )
    fitted = Preprocessor.fit(train_df, ["x"], ["w"], ["x"])
    test_df = make_df(
        spark, "id bigint, x double, w string", [(0, 1.0, "1100000"), (1, 1.0, "new")]
    )
    known, unseen = (
        row.features for row in sorted(fitted.vectors(test_df, ["id"]).collect())
    )
    assert (list(known.indices), list(unseen.indices)) == (
        [0, 100_001, 100_002],
        [0, 100_002],
    )
    assert (
        min(fitted.transform(test_df, ["id"]).collect()).features
        == known.toArray().tolist()
    )

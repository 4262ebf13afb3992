"""Test whitening against reference results computed with exact Python integer arithmetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, transform

from offercast.errors import DataError
from offercast.llm import queries
from offercast.llm.saved_models import load_model, save_model
from offercast.llm.whitening import (
    compute_block_scatter_matrix,
    fit_whitener,
    identity_error,
    quantise_embeddings,
    compute_whitened_components,
)
from tests.support import NAN, make_df, rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def make_correlated_vectors(seed, n_rows, spread, centre=0):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n_rows, 6)) @ rng.normal(size=(6, 6)) * spread).astype(
        int
    ) + centre


@pytest.mark.parametrize(
    "n_rows, spread", [(1, 5), (63, 0), (64, 1), (65, 100), (300, 10**10)]
)
def test_popcount_scatter_matrix_matches_matrix_product(n_rows, spread):
    values = make_correlated_vectors(n_rows, n_rows, spread, -(10**9))
    augmented = np.column_stack([values, np.ones(n_rows, int)]).astype(object)
    assert (
        compute_block_scatter_matrix(values).tolist()
        == (augmented.T @ augmented).tolist()
    )


@pytest.mark.parametrize(
    "spread, centre", [(3, 10**12), (10**10, 0)], ids=["far", "wide"]
)
def test_components_match_dense_svd(spark, spread, centre):
    values = make_correlated_vectors(1, 150, spread, centre)
    values[100:] = values[0]
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(values.tolist())).repartition(
        7
    )
    actual = (
        compute_whitened_components(vectors_df, 4)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )

    scaled_centred = 150 * values.astype(object) - values.sum(axis=0)
    left_vectors, singular, _ = np.linalg.svd(
        (scaled_centred / 150).astype(float), full_matrices=False
    )
    whitened = actual.whitened.to_numpy().reshape(150, 4)
    expected = left_vectors[:, :4] * np.sqrt(150)
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-8
    )
    assert actual.deviation[::4].tolist() == (scaled_centred**2).sum(axis=1).tolist()
    assert actual.explained[:4].tolist() == pytest.approx(
        (singular**2 / (singular**2).sum())[:4]
    )
    assert set(actual.n) == {150} and actual.identity_error.max() < 1e-10


def test_fit_is_independent_of_partitioning_and_saved_model_transforms_new_vectors(
    spark, tmp_path
):
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, enumerate(make_correlated_vectors(2, 500, 40).tolist())
    )
    whitener = fit_whitener(vectors_df.coalesce(1))
    save_model(spark, fit_whitener(vectors_df.repartition(9)), f"{tmp_path}/model")
    doubled_df = vectors_df.withColumn("vector", transform("vector", lambda x: 2 * x))
    whitened_df = load_model(spark, f"{tmp_path}/model").transform(doubled_df)
    assert rows(whitened_df) == rows(whitener.transform(doubled_df))
    assert identity_error(whitened_df, 6) == pytest.approx(3)


def test_drops_invalid_embeddings_and_handles_equal_variances(spark):
    valid_rows = [
        (1, [1.0, 0, 7]),
        (1, [-1.0, 0, 7]),
        (2, [0, 1.0, 7]),
        (None, [0.001, -0.99, 7]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 1],
        [NAN, 1, 1],
        [1, float("inf"), 1],
        [-float("inf"), 1, 1],
    ]
    df = make_df(
        spark,
        "vec_id bigint, embedding array<double>",
        [*valid_rows, *enumerate(invalid_vectors, 3)],
    )
    name_collision_df = df.withColumns(
        dict.fromkeys(["vector", "x", "n", "whitened"], lit("other"))
    )
    components_df = compute_whitened_components(quantise_embeddings(name_collision_df))
    assert rows(
        components_df.select("vec_id", "component", "n", "deviation", "explained")
    ) == [
        (vec_id, component, 4, 256**2, 0.5)
        for vec_id, component in zip(
            [None, None, 1, 1, 1, 1, 2, 2], [1, 2, 1, 1, 2, 2, 1, 2]
        )
    ]
    assert components_df.first().identity_error < 1e-12


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_vectors_without_variance_have_no_components(spark, n_rows):
    assert compute_whitened_components(
        make_df(spark, VECTOR_SCHEMA, [(1, [4, 5])] * n_rows)
    ).isEmpty()


@pytest.mark.parametrize(
    "other, problem", [([1], "one length"), ([1, 2**41], "beyond")]
)
def test_rejects_mismatched_dimensions_and_out_of_range_values(spark, other, problem):
    with pytest.raises(DataError, match=problem):
        fit_whitener(make_df(spark, VECTOR_SCHEMA, [(1, [4, 5]), (2, other)]))


def test_query_whitens_every_embedding(spark, sample):
    actual = queries.embedding_whitening(spark, sample).toPandas()
    whitened = actual.pivot(index="vec_id", columns="component", values="whitened")
    assert whitened.shape == (
        queries.read_table(spark, sample, "embeddings").count(),
        32,
    )
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(32), abs=1e-10)

"""Tests for per-leaf row counts in boosted trees, using a small synthetic dataset."""

from collections import Counter

from offercast.ml import explanations
from offercast.ml.classifier import build_training_set
from offercast.ml.trees import Boosted
from tests.support import get_physical_plan, rows
from tests.test_models import ROLES, make_training_df


def test_counts_rows_per_leaf_without_explode(spark):
    training_set = build_training_set(make_training_df(spark, 1), ROLES)
    classifier = training_set.fit(Boosted(n_rounds=4, max_depth=3))
    leaf_assignments = classifier.model.transform(
        training_set.vectors, {classifier.model.leafCol: "leaves"}
    ).collect()
    expected = Counter(
        (tree, int(leaf))
        for row in leaf_assignments
        for tree, leaf in enumerate(row.leaves)
    )
    leaf_counts_df = explanations._count_rows_per_leaf(
        classifier, make_training_df(spark, 1).repartition(3)
    )
    assert "explode" not in get_physical_plan(leaf_counts_df)
    assert rows(leaf_counts_df) == sorted(
        (*leaf, count) for leaf, count in expected.items()
    )

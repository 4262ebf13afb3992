"""Tests for both models at their full default size, using a small dataset."""

from offercast.queries import models


def test_default_models_train_at_full_size(spark, sample):
    trees = sorted(models.full_size_model_trees(spark, sample).collect())
    boosted, forest = trees[:300], trees[300:]
    assert [row[:2] for row in trees] == [
        (model_type, tree_no)
        for model_type in ("boosted", "forest")
        for tree_no in range(1, 301)
    ]
    assert max(row.depth for row in boosted) == 6 < max(row.depth for row in forest)
    assert forest[0].train_f1 > forest[0].test_f1

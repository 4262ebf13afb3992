"""Test driver-side overhead per boosting pass on a small synthetic table."""

from offercast.ml import boosting
from offercast.ml.classifier import build_training_set
from offercast.ml.trees import Boosted
from tests.test_boosting import force_block_training
from tests.test_models import ROLES, make_training_df


def test_aggregation_function_is_pickled_once_per_fit(spark, monkeypatch):
    training_set = build_training_set(make_training_df(spark, 1), ROLES)
    original = boosting.summed
    pickle_calls = []

    class PickleSpy:
        __call__ = staticmethod(original)

        def __reduce__(self):
            pickle_calls.append(self)
            return staticmethod, (original,)

    force_block_training(monkeypatch)
    monkeypatch.setattr(boosting, "summed", PickleSpy())
    assert (
        training_set.fit(Boosted(n_rounds=3, max_depth=2)).tree_shapes() == [(2, 4)] * 3
    )
    assert len(pickle_calls) == 1

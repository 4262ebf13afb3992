import math

import pytest

from offercast.operators import metrics
from tests.support import NAN, assert_same_rows, make_df, rows


def outcomes(spark, tn=0, fp=0, fn=0, tp=0):
    pairs = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return make_df(spark, "label int, guess int", pairs)


def test_classification_report_matches_worked_example(spark):
    df = outcomes(spark, tn=5, fp=2, fn=1, tp=2)
    assert_same_rows(
        metrics.classification_report(df, "label", "guess"),
        [
            ("0", 5 / 6, 5 / 7, 10 / 13, 7),
            ("1", 1 / 2, 2 / 3, 4 / 7, 3),
            ("accuracy", 0.7, 0.7, 0.7, 10),
            ("macro avg", 2 / 3, 29 / 42, 61 / 91, 10),
            ("weighted avg", 11 / 15, 0.7, 323 / 455, 10),
        ],
    )
    assert metrics.macro_f1(df, "label", "guess") == pytest.approx(0.670330)


@pytest.mark.parametrize(
    "counts, both, classes, macro",
    [
        ({"tp": 3}, False, "1", 1),
        ({"tp": 3}, True, "01", 0.5),
        ({"fp": 3}, False, "01", 0),
    ],
)
def test_absent_classes_and_zero_denominators(spark, counts, both, classes, macro):
    report_df = metrics.classification_report(
        outcomes(spark, **counts), "label", "guess", (), both
    )
    f1 = {row.row_name: row.f1 for row in report_df.collect()}
    assert list(f1) == [*classes, "accuracy", "macro avg", "weighted avg"]
    assert f1["macro avg"] == macro


def test_metrics_handle_empty_input(spark):
    assert metrics.classification_report(outcomes(spark), "label", "guess").isEmpty()
    assert metrics.macro_f1(outcomes(spark), "label", "guess") is None
    confusion_df = metrics.confusion_by_threshold(outcomes(spark), "label", "guess")
    assert rows(confusion_df) == [(n, 0, 0, 0, 0, None) for n in range(1, 100)]


def test_confusion_counts_at_threshold_boundaries(spark):
    scores = [
        math.nextafter(n / 100, toward)
        for n in range(101)
        for toward in (-1, n / 100, 2)
    ]
    scores += [-1e300, 1e300]
    df = make_df(spark, "label int, p double", [(1, p) for p in [*scores, None, NAN]])
    actual = rows(metrics.confusion_by_threshold(df, "label", "p"))
    assert [(row[1], row[3]) for row in actual] == [
        (sum(p >= n / 100 for p in scores), sum(p < n / 100 for p in scores))
        for n in range(1, 100)
    ]


def test_log_loss_is_finite_and_skips_invalid_probabilities(spark):
    records = [
        ("a", 1, 0.0),
        ("a", 0, 0.75),
        ("a", 1, 1.5),
        ("a", 1, NAN),
        ("b", 1, 1.0),
    ]
    df = make_df(spark, "month string, label int, p double", records)
    losses_df = metrics.log_loss(df, "label", "p", ["month"])
    assert_same_rows(
        losses_df,
        [("a", 2, (math.log(1e15) + math.log(4)) / 2, math.log(2)), ("b", 1, 0.0, 0.0)],
    )

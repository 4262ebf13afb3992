"""Tests that the model queries are consistent with each other on the edge-case dataset."""

import math
from statistics import fmean

import pytest

from offercast import schemas as s
from offercast import short_runs
from offercast.queries import features, preparation
from tests.support import macro_f1, rows


@pytest.fixture(scope="module")
def predicted(spark, odd_book):
    return {
        "forest": rows(short_runs.forest_fit_predict(spark, odd_book)),
        "boosted": rows(short_runs.boosted_fit_predict(spark, odd_book)),
    }


def test_every_split_row_gets_a_prediction(spark, odd_book, predicted):
    split_rows = rows(
        preparation.train_val_test_split(spark, odd_book).select(
            s.LINE_NO, "split", s.LABEL
        )
    )
    for prediction_rows in predicted.values():
        assert [row[:3] for row in prediction_rows] == split_rows
        assert all(
            0 <= p <= 1 and prediction == (p > 0.5)
            for *_, p, prediction in prediction_rows
        )


def test_holdout_reports_match_predictions(spark, odd_book, predicted):
    reports_df = short_runs.model_holdout_reports(spark, odd_book).filter(
        "row_name = 'macro avg'"
    )
    assert reports_df.count() == 4
    for report in reports_df.collect():
        eval_pairs = [
            (row[2], row[4])
            for row in predicted[report.model]
            if row[1] == report.split
        ]
        assert (report.f1, report.support) == (
            pytest.approx(macro_f1(eval_pairs)),
            len(eval_pairs),
        )


def test_final_round_loss_matches_fitted_model(spark, odd_book, predicted):
    final_round = max(short_runs.boosting_loss_curve(spark, odd_book).collect())
    for split in ("train", "validation"):
        true_class_probs = [
            p if y else 1 - p
            for _, name, y, p, _ in predicted["boosted"]
            if name == split
        ]
        assert final_round[f"n_{split}"] == len(true_class_probs)
        assert final_round[f"{split}_loss"] == pytest.approx(
            -fmean(map(math.log, true_class_probs))
        )


def test_lift_deciles_cover_all_test_rows(spark, odd_book, predicted):
    deciles = short_runs.model_lift_by_decile(spark, odd_book).collect()
    total_probability = sum(
        p for _, split, _, p, _ in predicted["boosted"] if split == "test"
    )
    assert sum(row.n_rows * row.mean_probability for row in deciles) == pytest.approx(
        total_probability
    )


def test_feature_importances_sum_to_one_per_model(spark, odd_book):
    totals_df = (
        short_runs.predictor_importances(spark, odd_book)
        .groupBy("model")
        .sum("importance")
    )
    assert rows(totals_df) == [
        ("boosted", pytest.approx(1)),
        ("forest", pytest.approx(1)),
    ]


def test_backtest_covers_all_but_first_window(spark, odd_book):
    later_windows_df = preparation.train_val_test_split(spark, odd_book).filter(
        f"{s.WINDOW} > 0"
    )
    actual = rows(short_runs.out_of_time_backtest(spark, odd_book))
    assert [row[:3] for row in actual] == [row[:3] for row in rows(later_windows_df)]


@pytest.mark.parametrize(
    "query", [short_runs.forest_grid_search, short_runs.boosted_grid_search]
)
def test_grid_search_selects_one_best_candidate(spark, odd_book, query):
    candidates = query(spark, odd_book).collect()
    [best] = [row for row in candidates if row.is_best]
    assert len(candidates) >= 2 and all(len(row.fold_f1) == 3 for row in candidates)
    assert best.mean_f1 == max(fmean(row.fold_f1) for row in candidates)


def test_saved_model_scores_every_pair(spark, odd_book):
    predictions_df = short_runs.saved_model_scoring(spark, odd_book).filter(
        "probability BETWEEN 0 AND 1"
    )
    pairs_df = features.scoring_table(spark, odd_book).select(*s.PAIR_COLUMNS)
    assert rows(predictions_df.select(*s.PAIR_COLUMNS)) == rows(pairs_df)

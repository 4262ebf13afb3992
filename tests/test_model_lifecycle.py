"""Tests for threshold selection, monthly backtesting, model promotion and tree reports."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from offercast import schemas as s
from offercast import short_runs
from offercast.errors import DataError
from offercast.jobs import rehearsal, thresholds
from offercast.ml.trees import Boosted, Forest
from offercast.plans.features import FeatureTables
from offercast.plans.modelling import part
from offercast.sources import files
from offercast.sources.book import Book
from offercast.sources.outputs import resolve_latest_path
from tests.support import column, make_df, macro_f1, rows

SMALL_BOOSTED = Boosted(n_rounds=2, max_depth=2)


@pytest.fixture(scope="module")
def book(spark, sample):
    return Book(spark, sample)


@pytest.fixture(scope="module")
def tables(book):
    return FeatureTables.build(book).staged()


def test_threshold_selection_tie_breaking():
    assert thresholds.select_best_threshold({10: 0.7, 48: 0.7, 50: 0.6, 52: 0.7}) == 48
    assert thresholds.select_best_threshold({10: 0.7, 53: 0.7, 50: 0.6}) == 53


def test_backtest_does_not_leak_target_month_data(book, tmp_path):
    results = sorted(
        rehearsal.run_backtest(book, str(tmp_path), 202312, SMALL_BOOSTED).collect()
    )
    assert (
        len(results) == book[s.LABELLED].filter(f"{s.RESPONSE_MONTH} = 202312").count()
    )
    f1 = macro_f1((row[s.LABEL], row.prediction) for row in results)
    assert results[0].answer_f1 == pytest.approx(f1)
    assert {(row.scored, row.prediction) for row in results} == {(0, 0), (1, 0), (1, 1)}

    def perturb_column(table_name, column_name, condition):
        return book[table_name].withColumn(
            column_name, expr(f"IF({condition}, 1 - {column_name}, {column_name})")
        )

    perturbed_tables = {
        s.LABELLED: perturb_column(
            s.LABELLED, s.LABEL, f"{s.RESPONSE_MONTH} >= 202312"
        ),
        s.SCORES: perturb_column(s.SCORES, s.PROPENSITY, f"{s.CUT_OFF} >= 202312"),
        s.SNAPSHOTS: perturb_column(s.SNAPSHOTS, s.INCOME, "month = 12"),
    }
    rerun_df = rehearsal.run_backtest(
        book.replacing(perturbed_tables), str(tmp_path), 202312, SMALL_BOOSTED
    )
    assert rows(rerun_df.select(s.LINE_NO, s.PREDICTION)) == [
        (row.line_no, row.prediction) for row in results
    ]


@pytest.mark.parametrize(
    "lines", ["9#9#9,1", "1#3#2,1\n1#3#2,0", "1#3#2,2", "1#3#2,1\n1#3#2,"]
)
def test_evaluation_requires_one_valid_class_per_outcome(spark, tmp_path, lines):
    # Synthetic predictions file, intentionally invalid.
    (tmp_path / "answer.csv").write_text(f"ID,{s.LABEL}\n{lines}")
    schema = ", ".join(
        f"{name} bigint" for name in (*s.PAIR_COLUMNS, s.ORIGINAL_OBLIGATION, s.LABEL)
    )
    outcomes_df = make_df(spark, schema, [(1, 2, 3, 1)])
    with pytest.raises(DataError, match="1#3#2"):
        rehearsal.evaluate_predictions(
            f"{tmp_path}/answer.csv", outcomes_df, f"{tmp_path}/report"
        )


def test_min_gain_of_one_prunes_trees(spark, sample):
    trees_df = short_runs.split_gain_pruning(spark, sample)
    (_, n_leaves_unpruned), (_, n_leaves_pruned) = rows(
        trees_df.groupBy("min_gain").sum("n_leaves")
    )
    assert trees_df.count() == 20 and n_leaves_pruned < 0.98 * n_leaves_unpruned

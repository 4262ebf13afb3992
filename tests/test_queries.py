"""Test each query against its reference SQL, or its invariants where SQL cannot express it."""

import math
from collections import Counter, defaultdict

import pytest

from offercast import schemas as s
from offercast.operators.sampling import apportion
from offercast.plans import audits
from offercast.queries import catalog, sql
from offercast.sources.book import Book
from tests.support import assert_matches_sql, data_folder, rows, run_sql

QUERIES = catalog()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(sql.names()))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd_book, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_book), odd_book, sql.build_statement(name)
    )


@pytest.mark.parametrize(
    "name", ["payment_windows", "obligation_families", "predictor_summary"]
)
def test_result_survives_executor_loss(spark, odd_book, at_scale, name):
    result = QUERIES[name](spark, odd_book)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_matches_sql(result, odd_book, sql.build_statement(name))


def get_expected_rows(folder, name):
    columns, records = run_sql(folder, sql.build_statement(name))
    return [dict(zip(columns, row)) for row in records]


@pytest.fixture(scope="module")
def large():
    """Return the path to a dataset too large for the sketches to be exact."""
    return data_folder("sf0.1")


@pytest.fixture(scope="module")
def amounts(large):
    by_column = defaultdict(list)
    for name, amount in sorted(run_sql(large, sql.build_statement("money_amounts"))[1]):
        by_column[name].append(amount)
    return by_column


def test_approx_quantiles_are_within_rank_error_bound(spark, large, amounts):
    actual = rows(QUERIES["approx_money_quantiles"](spark, large))
    assert len(actual) == 32
    for name, percentile, n, value in actual:
        rank = (n - 1) * percentile / 100
        error = 0.001 * n + 1
        allowed = amounts[name][
            max(math.floor(rank - error), 0) : math.ceil(rank + error) + 1
        ]
        assert n == len(amounts[name]) and allowed[0] <= value <= allowed[-1]


def test_approx_frequent_amounts_are_within_error_bound(spark, large, amounts):
    actual = {
        row[:2]: row[2:]
        for row in rows(QUERIES["approx_frequent_amounts"](spark, large))
    }
    for name, values in amounts.items():
        for amount, count in Counter(values).items():
            n, estimate = actual.pop((name, amount), (len(values), None))
            assert n == len(values)
            if estimate is None:
                assert count < 0.01 * n
            else:
                assert count >= 0.005 * n and abs(estimate - count) <= 0.005 * n
    assert not actual


def test_approx_coverage_is_within_tolerance_and_ignores_duplicates(spark, large):
    actual = rows(QUERIES["approx_monthly_coverage"](spark, large))
    exact = sorted(run_sql(large, sql.build_statement("monthly_coverage"))[1])
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=0.05) for row in exact
    ]

    book = Book(spark, large)
    duplicated = {
        name: book[name].union(book[name]).repartition(5)
        for name in (s.SCORES, s.PAYMENTS)
    }
    with_duplicates = rows(audits.approx_monthly_coverage(book.replacing(duplicated)))
    assert [row[3:] for row in with_duplicates] == [row[3:] for row in actual]


def test_approx_profile_differs_only_near_cutoffs(spark, large):
    actual = [
        row.asDict()
        for row in QUERIES["approx_customer_profile"](spark, large).collect()
    ]
    repaired = {
        row[s.CUSTOMER]: row for row in get_expected_rows(large, "repaired_customers")
    }
    expense_map = {}
    for row in actual:
        original = repaired[row[s.CUSTOMER]]
        assert {**row, s.EXPENSES: 0} == pytest.approx({**original, s.EXPENSES: 0})
        assert (
            expense_map.setdefault(original[s.EXPENSES], row[s.EXPENSES])
            == row[s.EXPENSES]
        )
    assert expense_map.pop(None) is None
    assert [expense_map[amount] for amount in sorted(expense_map)] == sorted(
        expense_map.values()
    )

    exact = {
        row[s.CUSTOMER]: row[s.EXPENSES]
        for row in get_expected_rows(large, "customer_profile")
    }
    mismatches = {(row[s.CUSTOMER], row[s.EXPENSES]) for row in actual} ^ exact.items()
    assert len(dict(mismatches)) <= 8 * (0.001 * len(repaired) + 2)


def assert_quotas(assignments, split_fractions):
    """Assert that the (stratum, split) pairs in `assignments` meet the per-stratum quotas."""
    remaining = Counter(
        tuple(map(int, stratum.split("_"))) for stratum, _ in assignments
    )
    for name, fraction in split_fractions.items():
        sampled = Counter(
            tuple(map(int, key.split("_")))
            for key, split in assignments
            if split == name
        )
        assert sampled == Counter(apportion(remaining, fraction))
        remaining -= sampled
    assert remaining.total() == sum(split == "train" for _, split in assignments)


def test_holdout_and_folds_cover_all_labelled_rows(spark, odd_book):
    labelled = [
        row
        for row in get_expected_rows(odd_book, "label_windows")
        if row[s.LABEL] in (0, 1)
    ]
    holdout = rows(QUERIES["stratified_holdout"](spark, odd_book))
    assert [row[:2] for row in holdout] == sorted(
        (row[s.LINE_NO], f"{row[s.RESPONSE_MONTH]}_{row[s.LABEL]}") for row in labelled
    )
    assert_quotas([row[1:] for row in holdout], {"test": 0.2})

    folds = rows(QUERIES["stratified_folds"](spark, odd_book))
    assert [row[:2] for row in folds] == sorted(
        (row[s.LINE_NO], row[s.LABEL]) for row in labelled
    )
    for label in (0, 1):
        fold_sizes = [
            sum(row[1:] == (label, fold) for row in folds) for fold in range(3)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1

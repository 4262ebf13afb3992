"""Tests that each streaming job matches its batch equivalent, even after a mid-batch failure."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from offercast import schemas as s
from offercast.jobs.training import fit_and_save
from offercast.ml.trees import Boosted
from offercast.operators.metrics import confusion_counts
from offercast.plans.customers import get_latest_snapshots
from offercast.plans.features import FeatureTables, filter_known_labels
from offercast.plans.responses import join_responses_to_scores
from offercast.queries import sql
from offercast.runtime import stage
from offercast.sources.book import Book
from offercast.streaming import aggregates, windows
from offercast.streaming.feeds import read_feed
from tests.support import assert_matches_sql, rows


@pytest.fixture
def book(spark, odd_book):
    return Book(spark, odd_book)


@pytest.fixture
def run_with_restart(spark, book, tmp_path):
    """Run a job on half of each table, simulate a crash before commit, and restart on the rest."""

    def prepare_feeds(table_names, half):
        for name in table_names:
            half_df = book[name].filter(
                pmod(F.hash(*book[name].columns), lit(2)) == half
            )
            half_df.write.parquet(f"{tmp_path}/landing/{name}/{half}")
        return [
            read_feed(spark, f"{tmp_path}/landing/{name}", name) for name in table_names
        ]

    def run(start_job, *table_names):
        start_job(*prepare_feeds(table_names, 0), f"{tmp_path}/out").wait()
        # Deleting the commit log makes Spark replay the batch, as it would after a crash.
        commit_files = list(Path(tmp_path, "out", "checkpoint").rglob("commits/*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        return start_job(*prepare_feeds(table_names, 1), f"{tmp_path}/out").wait()

    return run


def test_latest_customers(book, run_with_restart):
    actual_df = run_with_restart(aggregates.latest_customers, s.SNAPSHOTS)
    counts_df = (
        book[s.SNAPSHOTS].groupBy(s.CUSTOMER).agg(count("*").alias("n_snapshots"))
    )
    assert rows(actual_df) == rows(
        get_latest_snapshots(book[s.SNAPSHOTS]).join(counts_df, s.CUSTOMER)
    )


def test_response_monitor(book, run_with_restart):
    actual_df = run_with_restart(
        lambda labelled, out: aggregates.start_response_monitor(
            labelled, book[s.SCORES], out
        ),
        s.LABELLED,
    )
    scored_by_month = join_responses_to_scores(
        book[s.LABELLED], book[s.SCORES]
    ).groupBy(s.RESPONSE_MONTH)
    counts_df = scored_by_month.agg(*confusion_counts(s.LABEL, s.PREDICTION))
    assert rows(
        actual_df.filter("macro_f1 IS NOT NULL").select(*counts_df.columns)
    ) == rows(counts_df)
    totals_df = actual_df.selectExpr(s.RESPONSE_MONTH, "n_unscored + tp + fp + fn + tn")
    responses_df = filter_known_labels(book[s.LABELLED])
    assert rows(totals_df) == rows(responses_df.groupBy(s.RESPONSE_MONTH).count())


def test_payment_windows(book, odd_book, run_with_restart, either_path):
    actual_df = run_with_restart(
        lambda feed, out: windows.payment_windows(feed, book, out), s.PAYMENTS
    )
    assert_matches_sql(actual_df, odd_book, sql.build_statement("payment_windows"))


def test_scoring_table(book, odd_book, run_with_restart, either_path):
    actual_df = run_with_restart(
        lambda scores, payments, out: windows.scoring_table(
            scores, payments, book, out
        ),
        s.SCORES,
        s.PAYMENTS,
    )
    assert_matches_sql(actual_df, odd_book, sql.build_statement("scoring_table"))


def test_pair_is_emitted_only_after_arriving_on_both_streams(
    spark, book, odd_book, tmp_path
):
    (tmp_path / s.PAYMENTS).mkdir()
    results = []
    for name in (s.SCORES, s.PAYMENTS):
        book[name].write.parquet(f"{tmp_path}/{name}/all")
        feeds = [
            read_feed(spark, f"{tmp_path}/{feed}", feed)
            for feed in (s.SCORES, s.PAYMENTS)
        ]
        results.append(windows.scoring_table(*feeds, book, f"{tmp_path}/out").wait())
    assert results[0].isEmpty()
    assert_matches_sql(results[1], odd_book, sql.build_statement("scoring_table"))

"""Tests that the cost of an update or micro-batch scales with its size, not the table size."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from offercast import runtime
from offercast import schemas as s
from offercast.operators import panel
from offercast.sources import files
from offercast.sources.book import Book
from offercast.sources.clustering import BUCKET_ROWS_KEY, TouchedPairs, hash_bucket
from offercast.sources.outputs import StoredTable
from offercast.streaming import windows
from offercast.streaming.feeds import read_feed
from tests.support import (
    InjectedFailure,
    make_df,
    track_max_collected_rows,
    rows,
    count_scanned_rows,
    settings,
    inject_failure,
    table,
)


def test_small_appends_do_not_rewrite_base_files(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))
    stored.append(spark.range(100, 5000))
    base_files = set(stored.read().inputFiles())
    for n in range(100):
        stored.append(spark.range(n, n + 1, numPartitions=1))
    active_files = set(stored.read().inputFiles())
    assert base_files <= active_files and len(active_files - base_files) < 16
    assert rows(stored.read()) == [(n,) for n in range(5000)]
    assert spark.read.parquet(*stored.unused_folders()).count() < 200


def test_ledger_and_rows_commit_atomically(spark, tmp_path, monkeypatch):
    stored = StoredTable(spark, str(tmp_path), ledger="file")
    stored.append(make_df(spark, "file int", [1, 1, 2]))
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure(patch, files, "write_json")
        stored.append(make_df(spark, "file int", [3]))
    stored.append(make_df(spark, "file int", [4]))
    assert rows(stored.read_ledger()) == [(1,), (2,), (4,)]
    assert not set(stored.read_ledger().inputFiles()) & set(stored.read().inputFiles())


def test_read_does_not_trigger_spark_job(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path), ["key"])
    for _ in range(2):
        stored.upsert(make_df(spark, "key int", [1]))
    scheduler = spark._jsc.sc().dagScheduler()
    n_jobs_before = scheduler.numTotalJobs()
    stored.read()
    assert scheduler.numTotalJobs() == n_jobs_before


def test_single_key_lookup_scans_small_fraction_of_table(spark, tmp_path):
    df = spark.range(400_000).select(
        *[(col("id") % 50_000).alias(name) for name in s.PAIR_COLUMNS]
    )
    stored = StoredTable(spark, str(tmp_path), bucketed_by=s.OBLIGATION)
    stored.append(df)
    affected_pairs = TouchedPairs.of(df.filter(f"{s.CUSTOMER} = 31000"))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        matched_df = affected_pairs.rows_in(stored)
        assert len(matched_df.collect()) == 8
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 8 <= scan.metrics().apply("numOutputRows").value() <= 40_000


def test_large_batch_scans_only_affected_buckets(spark, tmp_path, monkeypatch):
    df = spark.range(800_000).select(
        *[(col("id") % 400_000).alias(name) for name in s.PAIR_COLUMNS]
    )
    batch_df = df.filter(hash_bucket(s.OBLIGATION, 128).isin(5, 70, 71, 99)).distinct()
    with settings(spark, {BUCKET_ROWS_KEY: 10_000}):
        stored = StoredTable(spark, str(tmp_path), bucketed_by=s.OBLIGATION)
        stored.append(df)
        stored.append(df.filter(f"{s.CUSTOMER} < 15000"))
        stored.append(df.filter("false"))
    n_pairs = batch_df.count()
    n_repeated_pairs = batch_df.filter(f"{s.CUSTOMER} < 15000").count()
    max_collected_rows = track_max_collected_rows(monkeypatch)
    matched_df = TouchedPairs.of(batch_df).rows_in(StoredTable(spark, str(tmp_path)))
    assert n_pairs > 10_000 and max_collected_rows() <= 513
    assert matched_df.count() == 2 * (n_pairs + n_repeated_pairs)
    # Scans 4 of the 128 base buckets, 3 of the second layer's 4 buckets, and the batch's own keys.
    assert count_scanned_rows(matched_df) == pytest.approx(
        2 * n_pairs + 22_500 + n_pairs, rel=0.01
    )


def test_compaction_preserves_bucketing(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path), s.PAIR_COLUMNS, bucketed_by=s.OBLIGATION)
    with settings(spark, {BUCKET_ROWS_KEY: 10}):
        for n in range(10):
            pairs_df = spark.range(5 * n, 5 * n + 8).selectExpr(
                *[f"id AS {name}" for name in s.PAIR_COLUMNS]
            )
            stored.upsert(pairs_df.withColumn("layer", lit(n)))
    assert rows(stored.read()) == [(n, n, min(n // 5, 9)) for n in range(53)]
    affected_pairs = TouchedPairs.of(pairs_df.filter(f"{s.CUSTOMER} = 46"))
    assert rows(affected_pairs.rows_in(stored)) == [(46, 46, 9)]
    assert stored.read(near=affected_pairs).count() < 30


def test_batch_skips_sorting_unaffected_hot_keys_and_removes_temp_files(
    spark, tmp_path, at_scale, monkeypatch
):
    def make_record(key):
        return {s.CUSTOMER: key, s.OBLIGATION: key, s.CUT_OFF: 20230501, s.PAID: 1.0}

    def run_batch(name, records):
        table(spark, s.PAYMENTS, records).write.parquet(f"{tmp_path}/landing/{name}")
        feed = read_feed(spark, f"{tmp_path}/landing", s.PAYMENTS)
        return windows.payment_windows(feed, book, f"{tmp_path}/out").wait()

    targets_df = table(spark, s.TARGETS, [make_record(1), make_record(2)])
    book = Book(spark, tables={s.TARGETS: targets_df}, empty=[s.DENYLIST])
    run_batch("hot", [make_record(1)] * 50)
    shared_dir = Path(runtime.shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.iterdir())
    inject_failure(monkeypatch, panel, "number_rows")
    assert rows(run_batch("small", [make_record(2)]).groupBy(s.CUSTOMER).count()) == [
        (1, 55),
        (2, 6),
    ]
    # Only the staged targets remain, since they are needed for the lifetime of the job.
    assert [
        path.name.split("-")[1] for path in set(shared_dir.iterdir()) - paths_before
    ] == ["targets"]


def test_batch_avoids_redundant_history_copies_and_joins(
    spark, sample, tmp_path, monkeypatch
):
    book, feeds = Book(spark, sample), []
    for name in (s.SCORES, s.PAYMENTS):
        book[name].write.parquet(f"{tmp_path}/{name}")
        feeds.append(read_feed(spark, f"{tmp_path}/{name}", name))
    inject_failure(
        monkeypatch, runtime, "written", lambda df, *_: s.CUT_OFF in df.columns
    )
    inject_failure(
        monkeypatch,
        TouchedPairs,
        "rows_in",
        lambda _, source: isinstance(source, StoredTable),
    )
    assert not windows.scoring_table(*feeds, book, f"{tmp_path}/out").wait().isEmpty()

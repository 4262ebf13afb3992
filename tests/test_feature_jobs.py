from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from offercast import schemas as s
from offercast.config import Calendar, FeatureConfig, ProfileConfig
from offercast.errors import DataError, InputError
from offercast.jobs import end_to_end, features, training
from offercast.ml.trees import Boosted
from offercast.plans.customers import customer_profile
from offercast.plans.features import INPUT_TABLES, labelled_windows
from offercast.plans.histories import MAX_LISTED_CUSTOMERS, get_allowed_targets
from offercast.queries import sql
from offercast.sources.book import Book, read_table
from offercast.sources.outputs import Output, resolve_latest_path
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    rows,
    settings,
    inject_failure,
    table,
)

TINY_GRID = [Boosted(n_rounds=1, max_depth=2), Boosted(n_rounds=2, max_depth=2)]


@pytest.fixture
def extracts(sample, tmp_path):
    """Export the sample dataset as one CSV file per table, with the column order reversed."""
    (extracts_dir := tmp_path / "extracts").mkdir()
    for name in INPUT_TABLES:
        arrow_table = pq.read_table(f"{sample}/{name}.parquet")
        pyarrow.csv.write_csv(
            arrow_table.select(arrow_table.column_names[::-1]),
            extracts_dir / f"{name}.csv",
        )
    return extracts_dir


def test_rerun_after_failure_publishes_all_four_tables(
    spark, sample, tmp_path, monkeypatch
):
    book = Book(spark, sample)
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure(
            patch, features, "write_table", lambda df, path: "scoring_table" in path
        )
        features.build_feature_tables(book, output_dir)
    assert Output(spark, output_dir).current() is None
    for name, path in features.build_feature_tables(book, output_dir)._asdict().items():
        assert_matches_sql(spark.read.parquet(path), sample, sql.build_statement(name))


def test_missing_column_fails_before_any_write(spark, extracts, tmp_path):
    path = extracts / f"{s.SCORES}.csv"
    path.write_text(path.read_text().replace(s.SELF_CURE, "other"))
    with pytest.raises(InputError, match=s.SELF_CURE):
        end_to_end.run_end_to_end(spark, str(extracts), f"{tmp_path}/out", TINY_GRID)
    assert not (tmp_path / "out").exists()


def test_restart_reuses_only_completed_stages(spark, extracts, tmp_path, monkeypatch):
    def run_pipeline(output_name, **options):
        directories = str(extracts), f"{tmp_path}/{output_name}"
        return end_to_end.run_end_to_end(spark, *directories, TINY_GRID, **options)

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure(
            patch, training, "write_table", lambda df, path: "reports" in path
        )
        run_pipeline("stopped")
    with monkeypatch.context() as patch:
        inject_failure(patch, end_to_end, "build_feature_tables")
        resumed_rows = rows(run_pipeline("stopped"))
        inject_failure(patch, end_to_end, "train_and_score")
        assert rows(run_pipeline("stopped")) == resumed_rows
    assert resumed_rows == rows(run_pipeline("straight"))

    with (extracts / f"{s.DENYLIST}.csv").open("a") as denylist_file:
        denylist_file.write("12345\n")
    run_pipeline("stopped", features_only=True)
    assert Output(spark, f"{tmp_path}/stopped/features").current().number == 2


def test_supports_custom_calendar_and_window_size(spark, sample, tmp_path):
    config = FeatureConfig(Calendar(202304, 202312, window_size=4))
    paths = features.build_feature_tables(
        Book(spark, sample), str(tmp_path), config, checks=False
    )
    scoring_df = read_table(spark, paths.scoring_table, s.scoring_schema(4))
    assert rows(scoring_df.select(s.WINDOW).distinct()) == [(5,)]
    assert not scoring_df.filter("pago_total_3 > 0").isEmpty()


@pytest.mark.parametrize("n_denied", [0, 3, MAX_LISTED_CUSTOMERS + 1])
def test_applies_denylist_of_any_size(spark, either_path, n_denied):
    customer_ids = [2, 1000] * 9
    targets_df = table(
        spark, s.TARGETS, [{s.CUSTOMER: n, s.OBLIGATION: 7} for n in customer_ids]
    )
    denylist_df = table(spark, s.DENYLIST, [{s.CUSTOMER: n} for n in range(n_denied)])
    assert rows(get_allowed_targets(targets_df, denylist_df)) == [
        (7, n) for n in (2, 1000) if n >= n_denied
    ]


def make_single_loan_dataset(spark, label_months, n_lines):
    """Build a single-loan Book with `n_lines` rows per history table, all in the first month."""
    loan_key = {s.CUSTOMER: 1, s.OBLIGATION: 2, s.ORIGINAL_OBLIGATION: 2}
    records_by_table = {
        s.TARGETS: [loan_key],
        s.DENYLIST: [],
        s.SCORES: [
            {**loan_key, s.CUT_OFF: 202305, s.PROPENSITY: n} for n in range(n_lines)
        ],
        s.PAYMENTS: [
            {**loan_key, s.CUT_OFF: 20230501, s.PAID: n} for n in range(n_lines)
        ],
        s.LABELLED: [{**loan_key, s.RESPONSE_MONTH: month} for month in label_months],
    }
    return Book(
        spark,
        tables={
            name: table(spark, name, records)
            for name, records in records_by_table.items()
        },
    )


@pytest.mark.parametrize("n_months", [30, 1100])
def test_labels_join_to_windows_for_any_month_count(spark, either_path, n_months):
    windows_df = labelled_windows(
        make_single_loan_dataset(spark, range(n_months), n_months)
    )
    lags_df = windows_df.select(
        s.RESPONSE_MONTH, s.WINDOW, "prob_propension_2", "pago_total_2"
    )
    assert rows(lags_df) == [(n,) * 4 for n in range(n_months)]


def test_config_can_pin_label_months_and_reject_duplicate_months(spark):
    book = make_single_loan_dataset(spark, [202308, 202310], n_lines=2)
    pinned_df = labelled_windows(
        book, FeatureConfig(label_months=(202308, 202309, 202310))
    )
    assert rows(pinned_df.select(s.WINDOW)) == [(0,), (2,)]
    with pytest.raises(DataError, match="more than once"):
        labelled_windows(book, FeatureConfig(forbid_repeated_months=True))


def test_duplicate_expense_bin_edges_fail_only_with_exact_quantiles(spark, sample):
    snapshots_df, rules_df = Book(spark, sample).open(s.SNAPSHOTS, s.RECODE_RULES)
    constant_expenses_df = snapshots_df.withColumn(s.EXPENSES, lit(5.0))
    with pytest.raises(DataError, match=s.EXPENSES):
        customer_profile(constant_expenses_df, rules_df)
    approx_profile_df = customer_profile(
        constant_expenses_df, rules_df, ProfileConfig(exact_quantiles=False)
    )
    assert rows(approx_profile_df.select(s.EXPENSES).distinct()) == [("Q1",)]
    assert customer_profile(snapshots_df.limit(0), rules_df).isEmpty()


def test_sorted_export_preserves_order_across_part_files(spark, sample, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        row_count = features.export_sorted_payments(
            Book(spark, sample), str(tmp_path)
        ).count()
    part_files = sorted(
        Path(resolve_latest_path(spark, f"{tmp_path}/latest")).glob("*.parquet")
    )
    assert len(part_files) > 1
    sort_numbers = [
        n
        for part_file in part_files
        for n in pq.read_table(part_file)["sort_no"].to_pylist()
    ]
    assert sort_numbers == list(range(1, row_count + 1))

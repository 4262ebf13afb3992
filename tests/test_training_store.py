"""Tests for incremental loads, failure recovery and idempotency of the stored training table."""

import pytest

from offercast import schemas as s
from offercast.errors import InputError
from offercast.jobs import training_store
from offercast.jobs.training_store import TrainingStore
from offercast.operators.changes import change_log
from offercast.queries import sql
from offercast.sources import files
from offercast.sources.book import Book
from offercast.sources.outputs import StoredTable
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    make_df,
    rows,
    inject_failure,
)


def test_change_log_detects_inserts_updates_and_deletes(spark):
    schema = "a bigint, b bigint, x double, Z string"
    old = [
        (1, None, 1.0, "a"),
        (None, 1, None, "a"),
        (2, 2, 0.0, None),
        (3, 3, 1.0, ""),
    ]
    new = [
        (1, None, 1 + 1e-13, "a"),
        (None, 1, 0.0, "A"),
        (2, 2, 1e-300, None),
        (4, 4, None, None),
    ]
    versions = make_df(spark, schema, old), make_df(spark, schema, new)
    assert rows(change_log(*versions, ["a", "b"], ["x", "Z"])) == [
        (None, 1, "updated", ["Z", "x"]),
        (2, 2, "updated", ["x"]),
        (3, 3, "deleted", []),
        (4, 4, "inserted", []),
    ]


def test_incremental_loads_match_full_rebuild_after_failure(
    spark, sample, tmp_path, monkeypatch
):
    book = Book(spark, sample)
    TrainingStore(spark, str(tmp_path)).start(book)
    store = TrainingStore(spark, str(tmp_path))
    delivered_df = book[s.DELIVERED_FILES]
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure(
            patch,
            files,
            "write_json",
            lambda _, path, content: "/training/_versions" in path,
        )
        store.apply(delivered_df.filter(f"{s.FILE} % 2 = 1"))
    initial_df = store.table().drop(s.FILE, s.FILE_LINE)
    assert_matches_sql(initial_df, sample, sql.build_statement("training_table"))
    assert store.log().isEmpty()

    change_log_df = store.apply(delivered_df.filter(f"{s.FILE} % 2 = 0"))
    assert_matches_sql(
        change_log_df, sample, sql.build_statement("training_table_change_log")
    )
    expected_sql = f"SELECT * EXCLUDE (line_no) FROM ({sql.build_statement('enlarged_training_table')})"
    assert_matches_sql(
        store.table().drop(s.LINE_NO, s.FILE, s.FILE_LINE), sample, expected_sql
    )
    assert (
        not StoredTable(spark, f"{tmp_path}/inputs/{s.PAYMENTS}_quarantine")
        .read()
        .isEmpty()
    )

    assert store.apply(delivered_df).inputFiles() == change_log_df.inputFiles()
    with pytest.raises(InputError, match="already"):
        store.start(book)

    customer, obligation = (
        store.table().filter(f"{s.WINDOW} = 0").select(*s.PAIR_COLUMNS).first()
    )
    # Simulate a late-arriving payment.
    late_csv = f"{','.join(s.content_schema(s.PAYMENTS))}\n{customer},{obligation},20230501,12345.5"
    rebuilt_pairs = []
    lag_panel = training_store.lag_panel

    def spy_lag_panel(history_df, *args):
        rebuilt_pairs.extend(rows(history_df.select(*s.PAIR_COLUMNS).distinct()))
        return lag_panel(history_df, *args)

    monkeypatch.setattr(training_store, "lag_panel", spy_lag_panel)
    late_file_df = make_df(
        spark,
        "file_id bigint, feed string, content string",
        [(-1, s.PAYMENTS, late_csv)],
    )
    changes = store.apply(late_file_df).collect()
    assert rebuilt_pairs == [(customer, obligation)]
    assert {(row[s.OBLIGATION], row.change_kind) for row in changes} == {
        (obligation, "updated")
    }
    assert all(
        name.startswith(s.PAID) for row in changes for name in row.changed_columns
    )

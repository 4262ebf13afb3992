import pytest

from offercast import schemas as s
from offercast.cli import main
from offercast.jobs.training import fit_and_save
from offercast.ml.trees import Boosted
from offercast.plans.features import stage_training_table
from offercast.queries import sql
from offercast.sources.book import Book, read_table
from offercast.sources.outputs import StoredTable
from tests.support import assert_matches_sql, rows


@pytest.fixture
def offercast(spark, capsys):
    def run(command):
        main(command.split())
        return capsys.readouterr().out.strip()

    return run


def test_ingestion_commands_share_a_store(spark, offercast, sample, tmp_path):
    options = f"--input {sample} --store {tmp_path}"
    for command in (
        f"load-feed --feed {s.PAYMENTS}",
        "upsert-customers",
        "merge-payments",
    ):
        offercast(f"{command} {options}")
    results = {
        "roll_forward_scoring_table": spark.read.parquet(
            offercast(f"roll-forward {options} --to-month 202401")
        ),
        "upsert_latest_customers": StoredTable(
            spark, f"{tmp_path}/latest_customers"
        ).read(),
        "merge_late_payments": StoredTable(spark, f"{tmp_path}/payment_windows").read(),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, sample, sql.build_statement(name))


def test_bucketing_encoding_and_training_update_outputs_match_sql(
    spark, offercast, sample, tmp_path
):
    offercast(f"store-by-pair --input {sample} --output {tmp_path}/book --buckets 2")
    features_dir = offercast(
        f"build-from-buckets --input {tmp_path}/book --output {tmp_path}/features"
    )
    options = f"--training {features_dir}/training_table.parquet --scoring {features_dir}/scoring_table.parquet"
    encoded_dir = offercast(f"encode {options} --output {tmp_path}/encoded")
    updated_dir = offercast(
        f"update-training --input {sample} --store {tmp_path}/store"
    )
    result_paths = {
        "feature_dictionary": f"{encoded_dir}/dictionary.parquet",
        "training_table_change_log": f"{updated_dir}/change_log.parquet",
    }
    for name, path in result_paths.items():
        assert_matches_sql(spark.read.parquet(path), sample, sql.build_statement(name))


def test_non_utf8_extract_requires_charset_option(spark, offercast, tmp_path, capsys):
    # Synthetic extract with an accented character in an unused column.
    content = f"{','.join(s.TABLE_SCHEMAS[s.TARGETS])},oficina\n1,2,3,202401,BOGOTÁ\n"
    (tmp_path / "a.csv").write_bytes(content.encode("latin-1"))
    command = f"load-extracts --feed {s.TARGETS} --extract a={tmp_path}/a.csv --store {tmp_path}/s"
    with pytest.raises(SystemExit):
        offercast(command)
    assert "a.csv is not valid utf-8" in capsys.readouterr().err
    loaded_df = read_table(
        spark, offercast(f"{command} --charset a=latin1"), s.TABLE_SCHEMAS[s.TARGETS]
    )
    assert rows(loaded_df) == [(1, 2, 3, 202401)]


def test_streams_process_backlog_and_feed_downstream_streams(
    spark, offercast, sample, tmp_path
):
    book = Book(spark, sample)
    for name in (*s.EXTRACT_TABLES, s.DELIVERED_FILES):
        book[name].write.parquet(f"{tmp_path}/{name}")
    model_path = fit_and_save(
        stage_training_table(book), f"{tmp_path}/model", Boosted(n_rounds=1)
    )
    stream_options = {
        "payment-files": "",
        "customers": "",
        **dict.fromkeys(
            ("responses", "payment-windows", "scoring-table"), f"--input {sample}"
        ),
        "answers": f"--saved-model {model_path} --scoring {tmp_path}/scoring-table/table",
    }
    for name, options in stream_options.items():
        offercast(
            f"stream-{name} --landing {tmp_path} --output {tmp_path}/{name} {options}"
        )
        assert not read_table(spark, f"{tmp_path}/{name}/table", {}).isEmpty()
    predictions_df = StoredTable(spark, f"{tmp_path}/answers/table").read()
    assert (
        predictions_df.count()
        == book[s.TARGETS].count()
        > predictions_df.filter("NOT scored").count()
    )


def test_query_command_lists_queries_and_shows_results(offercast, sample):
    assert "recode_audit: Every raw category" in offercast("query")
    assert "PAREJA" in offercast(f"query recode_audit --input {sample}")


def test_missing_input_exits_with_error_message(offercast, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        offercast(f"baseline --input {tmp_path} --output {tmp_path}/out")
    assert exc_info.value.code == 1 and s.TARGETS in capsys.readouterr().err

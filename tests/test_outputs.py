from types import SimpleNamespace

import pytest

from offercast import runtime
from offercast.errors import DataError, InputError
from offercast.sources import files, outputs
from offercast.sources.outputs import Output, StoredTable, resolve_latest_path
from tests.support import InjectedFailure, make_df, rows, inject_failure


def pairs(spark, *values):
    return make_df(spark, "key int, x string", values)


def test_only_committed_version_becomes_current(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with output.publish(run="first") as first:
        pairs(spark, (1, "a")).write.parquet(first.path)
    with pytest.raises(InjectedFailure), output.publish(run="second") as second:
        pairs(spark, (1, "b")).write.parquet(second.path)
        raise InjectedFailure
    assert output.current() == first
    assert (
        resolve_latest_path(spark, f"{tmp_path}/latest/table") == f"{first.path}/table"
    )
    assert (
        resolve_latest_path(spark, f"{tmp_path}/other/latest")
        == f"{tmp_path}/other/latest"
    )


def test_concurrent_commit_of_same_version_fails(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(FileExistsError), output.publish(run="slow"), output.publish(
        run="fast"
    ):
        pass
    assert output.current().notes == {"run": "fast"}


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table = StoredTable(spark, str(tmp_path))
    table.replace(pairs(spark, (1, "a")))
    table.replace(pairs(spark, (2, "b")))
    assert rows(table.read()) == [(2, "b")]
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("layers", [2, 8])
def test_upsert_replaces_all_rows_for_matching_keys(
    spark, tmp_path, monkeypatch, either_path, layers
):
    monkeypatch.setattr(outputs, "LAYERS_PER_MERGE", layers)
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs(spark, *[(1, "a")] * 9, (2, "a"), (3, "a")), mark=0)
    table.upsert(pairs(spark, (1, "b"), (2, "b"), (2, "b")), mark=1)
    table.upsert(pairs(spark, (2, "c"), (4, "c")), mark=2)
    table.upsert(pairs(spark, (3, "seen before")), mark=2)
    table.upsert(pairs(spark))
    assert rows(table.read()) == [(1, "b"), (2, "c"), (3, "a"), (4, "c")]


def test_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path))
    table.append(pairs(spark, (1, "a")), mark=0)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure(patch, files, "write_json")
        table.append(pairs(spark, (1, "b")), mark=1)
    assert rows(table.read()) == [(1, "a")]
    for _ in range(2):
        table.append(pairs(spark, (1, "b")), mark=1)
    assert rows(table.read()) == [(1, "a"), (1, "b")]
    with pytest.raises(InputError, match="columns"):
        table.append(make_df(spark, "key int", [1]))


def test_staging_tables_use_configured_shared_folder(spark, tmp_path):
    session = SimpleNamespace(
        conf={runtime.SHARED_FOLDER_CONF: str(tmp_path)},
        sparkContext=spark.sparkContext,
    )
    assert runtime.shared_folder(session) == str(tmp_path)
    [staged_file] = runtime.stage(pairs(spark, (1, "a")), "test").inputFiles()
    assert runtime.shared_folder(spark).removeprefix("file:") in staged_file


def test_cluster_requires_shared_folder_config():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_CONF):
        runtime.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "ids")) == 5
    with pytest.raises(DataError, match="more than 5 ids"):
        runtime.collect_bounded(spark.range(6), 5, "ids")

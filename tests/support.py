"""Shared test helpers: Spark session setup, DataFrame builders and assertions."""

import io
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from offercast import schemas as s
from offercast.runtime import create_small_dataframe
from offercast.session import build_session

NAN = float("nan")


def start_session() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(f"local[{os.environ.get('TEST_CORES', '*')}]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_df(spark: SparkSession, schema_ddl: str, values: Iterable) -> DataFrame:
    """Create a DataFrame with a 'name type, ...' schema. Single-column rows may be bare values."""
    schema = dict(field.split() for field in schema_ddl.split(", "))
    return create_small_dataframe(
        spark, [v if isinstance(v, tuple) else (v,) for v in values], schema
    )


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Create an input table. Missing line numbers are sequential; other missing fields are null."""
    schema = s.TABLE_SCHEMAS[name]
    numbered_rows = [
        {s.LINE_NO: n, **record} for n, record in enumerate(records, start=1)
    ]
    return create_small_dataframe(
        spark, [[row.get(column) for column in schema] for row in numbered_rows], schema
    )


def _nulls_first_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return (1, [_nulls_first_key(item) for item in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_nulls_first_key)


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values, preserving row order."""
    return [row[name] for row in df.collect()]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual_rows = rows(actual_df)
    expected_rows = sorted(map(tuple, expected), key=_nulls_first_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right), f"{left} instead of {right}"


def run_sql(
    data_dir: str, statement: str, tables: Iterable[str] = s.TABLE_SCHEMAS
) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics omit NaN, so predicate pushdown through a view could skip rows.
            conn.execute(f"CREATE TABLE {name} AS FROM read_parquet('{files}')")
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(
    actual_df: DataFrame,
    data_dir: str,
    statement: str,
    tables: Iterable[str] = s.TABLE_SCHEMAS,
) -> None:
    expected_columns, expected_rows = run_sql(data_dir, statement, tables)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan before adaptive query execution (AQE) modifies it."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the total number of rows output by scan nodes when `df` is evaluated."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        count_df = df.groupBy().count()
        count_df.collect()
    scans = count_df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [
        scans.apply(n).metrics().get("numOutputRows") for n in range(scans.size())
    ]
    # A leaf node without this metric is a reused exchange and scans no rows.
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


def track_max_collected_rows(monkeypatch) -> Callable[[], int]:
    """Track results collected to the driver. Return a getter for the largest row count so far."""
    row_counts = [0]

    def instrument_method(name: str) -> None:
        original = getattr(ClassicDataFrame, name)

        def wrapper(df: DataFrame):
            row_counts.append(len(result := original(df)))
            return result

        monkeypatch.setattr(ClassicDataFrame, name, wrapper)

    for name in ("collect", "toArrow", "toPandas"):
        instrument_method(name)
    return lambda: max(row_counts)


def max_partition_rows(df: DataFrame) -> int:
    return max(
        Counter(column(df.withColumn("_task", spark_partition_id()), "_task")).values()
    )


def macro_f1(pairs: Iterable[tuple[int, int]]) -> float:
    """Compute a reference macro-F1 score from binary (label, prediction) pairs."""
    confusion = Counter(pairs)
    n_errors = confusion[0, 1] + confusion[1, 0]
    return (
        sum(2 * confusion[c, c] / (2 * confusion[c, c] + n_errors) for c in (0, 1)) / 2
    )


class InjectedFailure(Exception):
    """Raised to simulate a killed job."""


def inject_failure(
    monkeypatch, target: object, name: str, should_fail=lambda *args, **kwargs: True
) -> None:
    """Patch `target.name` so calls matching `should_fail` raise `InjectedFailure` without running."""
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        if should_fail(*args, **kwargs):
            raise InjectedFailure
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)

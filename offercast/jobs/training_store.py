"""A stored training table, updated incrementally from deliveries with a change log per update.

The store holds the four inputs, both lag panels and the training table. A delivery recomputes
windows only for the pairs in its history records. The joins are fully recomputed, because a single
snapshot can shift a quintile boundary, and a new label month can renumber every label.

After an interrupted run, inputs and panels may be ahead of the table; their updates are idempotent.
The table, its change log and the list of applied files are committed atomically.
"""

from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from offercast import schemas as s
from offercast.config import FeatureConfig
from offercast.errors import InputError
from offercast.jobs.deliveries import (
    add_to_stored_input,
    in_arrival_order,
    lines_of_files,
    store_input,
    stored_input,
)
from offercast.operators.changes import change_log
from offercast.plans.features import INPUT_TABLES, FeatureTables, lag_panel
from offercast.plans.histories import (
    HISTORY_TABLES,
    get_allowed_targets,
    filter_to_calendar,
)
from offercast.runtime import run_in_parallel, scratch_scope, stage, written
from offercast.sources.book import Book
from offercast.sources.clustering import TouchedPairs
from offercast.sources.outputs import Output, StoredTable, Version

TRAINING_TABLE, CHANGE_LOG, APPLIED_FILES = (
    f"{name}.parquet" for name in ("training_table", "change_log", "applied_files")
)
# A labelled record is keyed by its line number or, if it came from a delivery, by file and line.
_ROW_KEY_COLS = (s.LINE_NO, s.FILE, s.FILE_LINE, *s.PAIR_COLUMNS, s.RESPONSE_MONTH)


class TrainingStore:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._output = Output(spark, f"{self._folder}/training")
        self._rules = StoredTable(spark, f"{self._folder}/{s.RECODE_RULES}")
        self._pairs = StoredTable(
            spark, f"{self._folder}/target_pairs", bucketed_by=s.OBLIGATION
        )
        self._inputs = {
            feed: stored_input(spark, self._folder, feed) for feed in s.FEED_TABLES
        }
        self._panels = {
            table: StoredTable(spark, f"{self._folder}/panels/{table}", s.PAIR_COLUMNS)
            for table in HISTORY_TABLES
        }

    def exists(self) -> bool:
        return self._output.current() is not None

    def table(self) -> DataFrame:
        """Read the training table. Delivered rows have `file_id`, `file_line` and a null `line_no`."""
        return self._spark.read.parquet(f"{self._current().path}/{TRAINING_TABLE}")

    def log(self) -> DataFrame:
        """Read the `change_log` of the last update with new files. Older versions retain their logs."""
        return self._spark.read.parquet(f"{self._current().path}/{CHANGE_LOG}")

    @scratch_scope()
    def start(self, book: Book, config: FeatureConfig = FeatureConfig()) -> None:
        """Initialize a new store from `book`. Its targets, rules and `config` cannot change later."""
        if self.exists():
            raise InputError(f"there is a training store at {self._folder} already")
        book.open(*INPUT_TABLES)
        pairs = get_allowed_targets(book[s.TARGETS], book[s.DENYLIST])

        def store_panel(table: str) -> None:
            self._panels[table].replace(lag_panel(book[table], table, pairs, config))

        run_in_parallel(
            self._spark,
            *[partial(store_panel, table) for table in HISTORY_TABLES],
            *[partial(store_input, book, self._folder, feed) for feed in s.FEED_TABLES],
            partial(self._pairs.replace, pairs),
            partial(self._rules.replace, book[s.RECODE_RULES]),
        )
        self._publish(config, None)

    @scratch_scope()
    def apply(self, delivery_df: DataFrame) -> DataFrame:
        """Ingest the new files in `delivery_df` and return the change log.

        Invalid records go to `inputs/<feed>_quarantine`. If there are no new valid records, no new
        version is published.
        """
        current_version = self._current()
        config = FeatureConfig.from_dict(current_version.notes["config"])
        ingest_feed = partial(add_to_stored_input, delivery_df, self._folder)
        run_in_parallel(
            self._spark, *[partial(ingest_feed, feed) for feed in s.FEED_TABLES]
        )
        applied_files = self._spark.read.parquet(
            f"{current_version.path}/{APPLIED_FILES}"
        )
        pending = stage(
            self._stored_files().join(applied_files, s.FILE, "left_anti"), "pending"
        )
        if not pending.isEmpty():
            refresh = partial(self._refresh_panel, pending, config)
            run_in_parallel(
                self._spark, *[partial(refresh, table) for table in HISTORY_TABLES]
            )
            self._publish(config, self.table())
        return self.log()

    def _refresh_panel(
        self, pending: DataFrame, config: FeatureConfig, table: str
    ) -> None:
        new_records = lines_of_files(self._inputs[table], pending)
        affected = TouchedPairs.of(
            filter_to_calendar(new_records, table, config.calendar)
        )
        affected = affected.among(self._pairs)
        history = stage(
            in_arrival_order(affected.rows_in(self._inputs[table])), "lines"
        )
        self._panels[table].upsert(lag_panel(history, table, affected.pairs, config))

    def _publish(self, config: FeatureConfig, before: DataFrame | None) -> None:
        tables = {
            feed: in_arrival_order(table.read()) for feed, table in self._inputs.items()
        }
        book = Book(self._spark, tables={**tables, s.RECODE_RULES: self._rules.read()})
        panels = [panel.read() for panel in self._panels.values()]
        training = FeatureTables.from_panels(book, config, *panels).training()
        file_col = col(s.LINE_NO)[s.FILE]
        line_col = col(s.LINE_NO)["line"]
        keyed_df = training.select(
            when(file_col.isNull(), line_col).alias(s.LINE_NO),
            file_col.alias(s.FILE),
            when(file_col.isNotNull(), line_col).alias(s.FILE_LINE),
            *[name for name in training.columns if name != s.LINE_NO],
        )
        compare_cols = [
            s.WINDOW,
            *[name for name in training.columns if name not in s.NON_FEATURE_COLUMNS],
        ]
        with self._output.publish(config=asdict(config)) as version:
            after = written(keyed_df, f"{version.path}/{TRAINING_TABLE}")
            versions = (
                (after.limit(0), after.limit(0)) if before is None else (before, after)
            )
            changes = change_log(*versions, _ROW_KEY_COLS, compare_cols)
            applied_files = (
                self._stored_files().limit(0)
                if before is None
                else self._stored_files()
            )
            run_in_parallel(
                self._spark,
                partial(changes.write.parquet, f"{version.path}/{CHANGE_LOG}"),
                partial(applied_files.write.parquet, f"{version.path}/{APPLIED_FILES}"),
            )

    def _stored_files(self) -> DataFrame:
        ledgers = [table.read_ledger() for table in self._inputs.values()]
        return reduce(DataFrame.union, ledgers).dropna()

    def _current(self) -> Version:
        if not (version := self._output.current()):
            raise InputError(f"there is no training store at {self._folder}")
        return version

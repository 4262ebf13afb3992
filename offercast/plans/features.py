"""Build the training and scoring tables from both lag panels, products, customers and labels.

Each input is shuffled by pair once. Windowing and the joins with targets, labels and products
all reuse that partitioning, and only the customer join needs another shuffle.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from offercast import schemas as s
from offercast.config import Calendar, FeatureConfig
from offercast.functions.scalars import null_safe_not_in
from offercast.operators.cleaning import recode_values
from offercast.operators.ordering import first_per_key, add_period_index
from offercast.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from offercast.plans.customers import customer_profile
from offercast.plans.histories import (
    get_allowed_targets,
    build_history_windows,
    require_no_duplicate_months,
)
from offercast.runtime import run_in_parallel, stage
from offercast.sources.book import Book

INPUT_TABLES = (*s.EXTRACT_TABLES, s.RECODE_RULES, s.DENYLIST)

# Up to this many windows per pair, filtering the joined rows is cheaper than another shuffle.
_SMALL_WINDOW_COUNT = 24


def filter_known_labels(df: DataFrame) -> DataFrame:
    """Return the rows labelled as accepted or refused."""
    return df.filter(f"{s.LABEL} IN (0, 1)")


def build_product_dimension(
    labelled: DataFrame, rules: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return each pair's first product and booking system, recoded, dropping excluded products."""
    first_products = first_per_key(labelled, s.PAIR_KEY, [s.LINE_NO]).select(
        *s.PAIR_COLUMNS, *s.PRODUCT_SCHEMA
    )
    recoded_df = recode_values(first_products, rules, s.PRODUCT_SCHEMA)
    return recoded_df.filter(null_safe_not_in(s.PRODUCT, config.excluded_products))


def label_windows(
    labelled: DataFrame, config: FeatureConfig = FeatureConfig()
) -> tuple[DataFrame, int]:
    """Return the labelled rows with their month index in `window_idx`, and the number of months."""
    labels_df = labelled.select(
        s.LINE_NO, *s.PAIR_COLUMNS, s.ORIGINAL_OBLIGATION, s.RESPONSE_MONTH, s.LABEL
    )
    return add_period_index(labels_df, s.RESPONSE_MONTH, s.WINDOW, config.label_months)


def _join_on_window(
    df: DataFrame, windows: DataFrame, last_window: int, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Inner-join `df` on pair and window index to a table of windows up to `last_window`."""
    if last_window >= _SMALL_WINDOW_COUNT:
        return salted_join(df, windows, [*s.PAIR_KEY, s.WINDOW], "inner", hot_keys)
    # Compare by subtraction so Spark does not add the window index to the join key and repartition.
    joined_df = salted_join(
        df, windows.withColumnRenamed(s.WINDOW, "_at"), s.PAIR_KEY, "inner", hot_keys
    )
    return joined_df.filter(f"{s.WINDOW} - _at = 0").drop("_at")


@dataclass(frozen=True)
class Labels:
    """Labelled rows, with the i-th response month mapped to window i."""

    lines: DataFrame
    last_window: int
    hot_pairs: HotKeys

    @classmethod
    def build(cls, book: Book, config: FeatureConfig) -> "Labels":
        labelled = book[s.LABELLED]
        (labels_df, n_months), hot_pairs = run_in_parallel(
            book.spark,
            partial(label_windows, labelled, config),
            partial(find_hot_keys, labelled, s.PAIR_COLUMNS),
        )
        return cls(labels_df, n_months - 1, hot_pairs)

    def attach(self, windows: DataFrame) -> DataFrame:
        """Inner-join the labelled rows to `windows` on pair and window index."""
        windows_in_range = windows.filter(f"{s.WINDOW} <= {self.last_window}")
        return _join_on_window(
            self.lines, windows_in_range, self.last_window, self.hot_pairs
        )


@dataclass(frozen=True)
class Customers:
    """The customer profile and the hot customer keys of the tables it will be joined to."""

    profile: DataFrame
    hot: HotKeys

    @classmethod
    def build(cls, book: Book, config: FeatureConfig, *skew_tables: str) -> "Customers":
        """Build the profile. `skew_tables` names inputs with the same customer skew as the rows to join."""
        customer_ids = reduce(
            DataFrame.union, [book[table].select(s.CUSTOMER) for table in skew_tables]
        )
        profile, hot_keys = run_in_parallel(
            book.spark,
            partial(
                customer_profile,
                book[s.SNAPSHOTS],
                book[s.RECODE_RULES],
                config.profile,
            ),
            partial(find_hot_keys, customer_ids, [s.CUSTOMER]),
        )
        return cls(profile, hot_keys)

    def add_to(self, df: DataFrame) -> DataFrame:
        return salted_join(df, self.profile, [s.CUSTOMER], "left", self.hot)


def add_products(windows: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join each pair's product to its windows, assuming few windows per pair."""
    return windows.join(products, [*s.PAIR_KEY], "left")


def _load_products(book: Book, config: FeatureConfig) -> DataFrame:
    return build_product_dimension(book[s.LABELLED], book[s.RECODE_RULES], config)


def _load_panel_inputs(book: Book) -> tuple[DataFrame, DataFrame, DataFrame]:
    scores, payments, targets, denylist = book.open(
        s.SCORES, s.PAYMENTS, s.TARGETS, s.DENYLIST
    )
    return scores, payments, get_allowed_targets(targets, denylist)


def lag_panel(
    history: DataFrame,
    table: str,
    pairs: DataFrame,
    config: FeatureConfig,
    last_window: int | None = None,
) -> DataFrame:
    """Run `build_history_windows` for `pairs`, first checking for duplicate months if configured."""
    if config.forbid_repeated_months:
        require_no_duplicate_months(history, table, pairs, config.calendar)
    return build_history_windows(history, table, pairs, config.calendar, last_window)


def _build_lag_panels(
    scores: DataFrame,
    payments: DataFrame,
    pairs: DataFrame,
    config: FeatureConfig,
    last_window: int,
) -> list[DataFrame]:
    def build_panel(history: DataFrame, table: str) -> DataFrame:
        # Hint a sort-merge join to prevent a broadcast: Spark's size estimate omits gap-filled rows.
        return lag_panel(history, table, pairs, config, last_window).hint("merge")

    return run_in_parallel(
        scores.sparkSession,
        partial(build_panel, scores, s.SCORES),
        partial(build_panel, payments, s.PAYMENTS),
    )


def build_matched_panels(
    book: Book, config: FeatureConfig, last_window: int
) -> DataFrame:
    """Return each allowed target's windows up to `last_window` that exist in both histories."""
    return _join_on_window(
        *_build_lag_panels(*_load_panel_inputs(book), config, last_window), last_window
    )


def scoring_windows(
    scores: DataFrame, payments: DataFrame, pairs: DataFrame, config: FeatureConfig
) -> DataFrame:
    """Return the calendar's last window for the `pairs` present in both histories."""
    window_idx = config.calendar.scoring_window
    panels = _build_lag_panels(scores, payments, pairs, config, window_idx)
    return _join_on_window(
        *[panel.filter(f"{s.WINDOW} = {window_idx}") for panel in panels], window_idx
    )


def labelled_windows(book: Book, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Return the training rows without customer and product features."""
    book.open(s.LABELLED, s.SCORES, s.PAYMENTS, s.TARGETS, s.DENYLIST)
    labels = Labels.build(book, config)
    return labels.attach(build_matched_panels(book, config, labels.last_window))


def scoring_table(book: Book, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Return one row per target pair with both histories, using the calendar's last window."""
    book.open(*INPUT_TABLES)
    customers, products, windows = run_in_parallel(
        book.spark,
        partial(Customers.build, book, config, s.TARGETS),
        partial(_load_products, book, config),
        partial(scoring_windows, *_load_panel_inputs(book), config),
    )
    features_df = customers.add_to(add_products(windows, products))
    return features_df.select(*s.scoring_schema(config.calendar.window_size))


def training_table(book: Book, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Return one row per labelled record of a target pair with both histories, without imputation."""
    return FeatureTables.build(book, config, reused=False).training()


def stage_training_table(
    book: Book, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Materialize the training table as a scratch table, for jobs that read it repeatedly."""
    return stage(FeatureTables.build(book, config).training(), "training")


@dataclass(frozen=True)
class FeatureTables:
    """Shared components for building the training and scoring tables and their checks."""

    calendar: Calendar
    labels: Labels
    panels: DataFrame
    products: DataFrame
    customers: Customers

    @classmethod
    def build(
        cls,
        book: Book,
        config: FeatureConfig = FeatureConfig(),
        reused: bool = True,
        customers: Customers | None = None,
    ) -> "FeatureTables":
        """Build the components. If `reused` is true, eagerly materialize the panels and products."""
        book.open(*INPUT_TABLES)

        def stage_if_reused(df: DataFrame, name: str) -> DataFrame:
            return stage(df, name) if reused else df

        def build_labels_and_panels() -> tuple[Labels, DataFrame]:
            labels = Labels.build(book, config)
            last_window = max(labels.last_window, config.calendar.scoring_window)
            return labels, stage_if_reused(
                build_matched_panels(book, config, last_window), "panels"
            )

        resolved_customers, (labels, panels), products = run_in_parallel(
            book.spark,
            lambda: customers or Customers.build(book, config, s.LABELLED, s.TARGETS),
            build_labels_and_panels,
            lambda: stage_if_reused(_load_products(book, config), "products"),
        )
        return cls(config.calendar, labels, panels, products, resolved_customers)

    @classmethod
    def from_panels(
        cls, book: Book, config: FeatureConfig, scores: DataFrame, payments: DataFrame
    ) -> "FeatureTables":
        """Build from two precomputed lag panels. `book` does not need the history tables."""
        customers, labels, products = run_in_parallel(
            book.spark,
            partial(Customers.build, book, config, s.LABELLED),
            partial(Labels.build, book, config),
            partial(_load_products, book, config),
        )
        last_window = max(labels.last_window, config.calendar.scoring_window)
        panels = [
            panel.filter(f"{s.WINDOW} <= {last_window}") for panel in (scores, payments)
        ]
        return cls(
            config.calendar,
            labels,
            _join_on_window(*panels, last_window),
            products,
            customers,
        )

    def labelled_windows(self) -> DataFrame:
        return self.labels.attach(self.panels)

    def training(self) -> DataFrame:
        features_df = self.customers.add_to(
            self.labels.attach(add_products(self.panels, self.products))
        )
        return features_df.select(*s.training_schema(self.calendar.window_size))

    def scoring(self) -> DataFrame:
        windows = self.panels.filter(f"{s.WINDOW} = {self.calendar.scoring_window}")
        features_df = self.customers.add_to(add_products(windows, self.products))
        return features_df.select(*s.scoring_schema(self.calendar.window_size))

    def staged(self) -> list[DataFrame]:
        """Materialize the training and scoring tables as scratch tables."""
        return run_in_parallel(
            self.panels.sparkSession,
            lambda: stage(self.training(), "training"),
            lambda: stage(self.scoring(), "scoring"),
        )

    def stage_counts(self) -> DataFrame:
        """Count first-window rows after each join. A mismatch in the first three indicates fan-out."""
        stages = {
            "panels": self.panels.filter(f"{s.WINDOW} = 0").select(
                *s.PAIR_COLUMNS, s.WINDOW
            )
        }
        stages["customers"] = self.customers.add_to(stages["panels"])
        stages["products"] = add_products(stages["customers"], self.products)
        stages["labels"] = self.labels.attach(stages["products"])
        counts = [
            df.selectExpr(
                f"{stage_no}L AS stage_no", f"'{name}' AS stage", "count(*) AS n_rows"
            )
            for stage_no, (name, df) in enumerate(stages.items(), start=1)
        ]
        return reduce(DataFrame.unionByName, counts)

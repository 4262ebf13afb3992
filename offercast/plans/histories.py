"""Build lag features from the score and payment histories."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bitwise_not, col, explode, expr, max_by, when

from offercast import schemas as s
from offercast.config import Calendar
from offercast.functions.dates import subtract_months, year_month
from offercast.operators.cleaning import drop_nulls, nan_to_null
from offercast.operators.ordering import number_rows
from offercast.operators.panel import (
    build_calendar_windows,
    require_one_row_per_period,
    filter_to_periods,
)
from offercast.operators.skew import find_hot_keys, restrict_to_keys, salted_join
from offercast.plans.customers import get_latest_snapshots
from offercast.runtime import run_in_parallel

MEASURES = {s.SCORES: s.PROBABILITY_COLUMNS, s.PAYMENTS: (s.PAID,)}
HISTORY_TABLES = tuple(MEASURES)
PAIR_MONTH_KEY = (*s.PAIR_KEY, s.MONTH)
MAX_LISTED_CUSTOMERS = 256

_LAST_DAILY_MONTH = 2**63 // 100 - 1


def with_month(history: DataFrame, table_name: str) -> DataFrame:
    """Add `year_month` from the cut-off, which is monthly for scores and daily for payments."""
    cut_off = col(s.CUT_OFF)
    month = year_month(cut_off) if table_name == s.PAYMENTS else cut_off
    return nan_to_null(history).withColumn(s.MONTH, month)


def filter_month_range(
    history: DataFrame, table_name: str, start: int, end: int
) -> DataFrame:
    """Filter to an inclusive month range, using the raw cut-off to allow predicate pushdown."""
    if table_name == s.PAYMENTS:
        start = min(start, _LAST_DAILY_MONTH) * 100
        end = min(end, _LAST_DAILY_MONTH) * 100 + 99
    return with_month(history.filter(col(s.CUT_OFF).between(start, end)), table_name)


def filter_to_calendar(
    history: DataFrame,
    table_name: str,
    calendar: Calendar,
    keys: tuple[str, ...] = s.PAIR_COLUMNS,
) -> DataFrame:
    """Keep rows that have non-null keys and fall within the calendar's months."""
    in_range_df = filter_month_range(history, table_name, calendar.first, calendar.last)
    return filter_to_periods(in_range_df, keys, s.MONTH, calendar.months)


def get_allowed_targets(targets: DataFrame, denylist: DataFrame) -> DataFrame:
    """Return distinct target pairs, excluding customers on the payment denylist.

    A small denylist is applied as a filter instead of an anti join.
    """
    denied_rows = (
        drop_nulls(denylist, [s.CUSTOMER]).limit(MAX_LISTED_CUSTOMERS + 1).collect()
    )
    if len(denied_rows) <= MAX_LISTED_CUSTOMERS:
        # Bitwise NOT prevents Parquet filter pushdown, which would decode a dictionary per ID.
        inverted_ids = [~row[s.CUSTOMER] for row in denied_rows]
        allowed_df = targets.filter(~bitwise_not(s.CUSTOMER).isin(inverted_ids))
    else:
        allowed_df = salted_join(targets, denylist, [s.CUSTOMER], "left_anti")
    return allowed_df.select(*s.PAIR_KEY).distinct()


def build_history_windows(
    history: DataFrame,
    table_name: str,
    pairs: DataFrame | None,
    calendar: Calendar = Calendar(),
    last_window: int | None = None,
) -> DataFrame:
    """Build lag windows for `pairs` (all pairs if None), with nulls for missing months."""
    windows = build_calendar_windows(
        filter_month_range(history, table_name, calendar.first, calendar.last),
        s.PAIR_KEY,
        s.MONTH,
        calendar.months,
        tiebreak=s.LINE_NO,
        measures=MEASURES[table_name],
        size=calendar.window_size,
        entities=pairs,
        last_window=last_window,
    )
    return windows.select(
        *s.PAIR_COLUMNS,
        s.WINDOW,
        *s.lag_column_names(MEASURES[table_name], calendar.window_size),
    )


def require_no_duplicate_months(
    history: DataFrame, table_name: str, pairs: DataFrame, calendar: Calendar
) -> None:
    """Raise if any of `pairs` has multiple rows for one of the calendar's months."""
    pair_history = restrict_to_keys(
        filter_to_calendar(history, table_name, calendar), pairs, s.PAIR_KEY
    )
    require_one_row_per_period(pair_history, s.PAIR_KEY, s.MONTH)


def sort_payments(
    payments: DataFrame, pairs: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Filter payments to `pairs` and the calendar, then sort and number by pair, month and line."""
    columns = [s.LINE_NO, *s.PAIR_COLUMNS, s.MONTH, s.PAID]
    in_range_df = filter_to_calendar(payments, s.PAYMENTS, calendar).select(*columns)
    pair_payments = restrict_to_keys(in_range_df, pairs, s.PAIR_KEY)
    return number_rows(
        pair_payments, [*s.PAIR_COLUMNS, s.MONTH, s.LINE_NO], "sort_no", 1
    ).select("sort_no", *columns)


def build_customer_payment_windows(
    payments: DataFrame, snapshots: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Build lag windows of each customer's monthly payment totals and join the customer segment.

    A single aggregation sums across obligations and pivots the months into an array, so even a
    high-volume customer shuffles only one row per task and the windows need no sort.
    """
    size = calendar.window_size
    monthly_sums = [
        F.sum(when(col(s.MONTH) == month, col(s.PAID))) for month in calendar.months
    ]
    customer_totals = (
        filter_to_calendar(payments, s.PAYMENTS, calendar, (s.CUSTOMER,))
        .groupBy(s.CUSTOMER)
        .agg(array(*monthly_sums).alias("totals"))
    )
    segments = get_latest_snapshots(
        snapshots.select(s.CUSTOMER, s.LINE_NO, *s.SNAPSHOT_DATE_COLUMNS, s.SEGMENT)
    )
    lags = [
        col("totals")[col(s.WINDOW) + offset].alias(name)
        for offset, name in enumerate(s.lag_column_names(["paid"], size))
    ]
    return (
        customer_totals.join(segments, s.CUSTOMER, "left")
        .withColumn(
            s.WINDOW, explode(expr(f"sequence(0L, {calendar.scoring_window}L)"))
        )
        .select(s.CUSTOMER, s.WINDOW, *lags, s.SEGMENT)
    )


def with_monthly_lags(
    labelled: DataFrame, histories: dict[str, DataFrame], size: int
) -> DataFrame:
    """Add lagged history measures for the `size` calendar months before each response month.

    Suffix 0 is the previous month. Unlike the row-based lag windows, these lags are joined by
    calendar month, so duplicate or missing months do not shift them. Only the month range
    required by the labels is read.
    """
    lag_months = [
        subtract_months(col(s.RESPONSE_MONTH), lag + 1) for lag in range(size)
    ]
    (start, end), hot_keys = run_in_parallel(
        labelled.sparkSession,
        labelled.agg(F.min(lag_months[-1]), F.max(lag_months[0])).first,
        partial(find_hot_keys, labelled, s.PAIR_COLUMNS),
    )
    filtered_histories = {
        table_name: filter_month_range(history, table_name, start or 0, end or 0)
        for table_name, history in histories.items()
    }
    monthly_df = get_monthly_values(filtered_histories)
    measures = [name for name in monthly_df.columns if name not in PAIR_MONTH_KEY]
    joined_df = labelled
    for lag, month in enumerate(lag_months):
        lagged_df = monthly_df.withColumnsRenamed(
            {name: f"{name}_{lag}" for name in measures}
        )
        joined_df = salted_join(
            joined_df.withColumn(s.MONTH, month),
            lagged_df,
            PAIR_MONTH_KEY,
            hot=hot_keys,
        )
    return joined_df.select(*labelled.columns, *s.lag_column_names(measures, size))


def get_monthly_values(histories: dict[str, DataFrame]) -> DataFrame:
    """Return one row per pair and `year_month`, with the measures from each history's last row."""
    history_dfs, aggregates = [], []
    for table_name, history in histories.items():
        measures = [name for name in MEASURES[table_name] if name in history.columns]
        history_dfs.append(
            history.select(
                *s.PAIR_COLUMNS, s.MONTH, col(s.LINE_NO).alias(table_name), *measures
            )
        )
        aggregates += [max_by(name, table_name).alias(name) for name in measures]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), history_dfs
    )
    return (
        drop_nulls(union_df, PAIR_MONTH_KEY).groupBy(*PAIR_MONTH_KEY).agg(*aggregates)
    )

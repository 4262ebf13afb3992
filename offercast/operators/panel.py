"""Build dense panels and sliding lag windows from long-format monthly histories.

A window covers `size` consecutive rows of one entity. Windows are numbered from 0 in
`window_idx`, and each measure produces one column per lag: suffix 0 is the most recent row.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from offercast.errors import DataError
from offercast.functions.scalars import collection_literal
from offercast.operators.cleaning import drop_nulls
from offercast.operators.ordering import (
    MAX_PARTIAL_RANK,
    first_per_key,
    number_rows,
    index_in,
)
from offercast.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    restrict_to_keys,
    salted_join,
)
from offercast.runtime import stage
from offercast.schemas import WINDOW, lag_column_names


def filter_to_periods(
    df: DataFrame, keys: Sequence[str], period: str, periods: Sequence
) -> DataFrame:
    """Keep rows with no null key columns and a period in `periods`."""
    return drop_nulls(df, keys).filter(col(period).isin(list(periods)))


def require_one_row_per_period(df: DataFrame, keys: Sequence[str], period: str) -> None:
    """Raise `DataError` if an entity has duplicate periods, which would shift its later windows."""
    duplicate = df.groupBy(*keys, period).count().filter(col("count") > 1).first()
    if duplicate:
        raise DataError(
            f"a period occurs more than once for one entity: {duplicate.asDict()}"
        )


def densify_periods(
    df: DataFrame, keys: Sequence[str], period: str, periods: Sequence
) -> DataFrame:
    """Filter to `periods` and fill each entity's missing periods with null rows.

    Only a bitmask with one bit per entity and period is shuffled, not the rows themselves.
    """
    periods = sorted(set(periods))
    filtered = filter_to_periods(df, keys, period, periods)
    bitmasks = map(expr, _build_period_bitmasks("_place", len(periods)))
    calendar = collection_literal(periods, f"array<{dict(df.dtypes)[period]}>")
    gaps = (
        filtered.withColumn("_place", index_in(periods, filtered, period))
        .groupBy(*keys)
        .agg(array(*bitmasks).alias("_seen"))
        .select(*keys, "_seen", posexplode(calendar).alias("_place", period))
        .filter("bit_get(_seen[int(_place div 64)], _place % 64) = 0")
        .select(*keys, period)
    )
    return filtered.unionByName(gaps, allowMissingColumns=True)


def _build_period_bitmasks(period_idx: str, n_periods: int) -> list[str]:
    """Build SQL aggregates that set one bit per observed period index, in 64-bit words."""
    return [
        f"bit_or(IF({period_idx} div 64 = {word_idx}, shiftleft(1L, int({period_idx} % 64)), 0))"
        for word_idx in range(math.ceil(n_periods / 64))
    ]


def build_lag_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Sequence[str],
    size: int = 3,
) -> DataFrame:
    """Return one row per sliding window of `size` rows of an entity, sorted by `order`."""
    filtered = drop_nulls(df, keys)
    hot = find_hot_keys(filtered, keys)
    if not hot:
        return _build_sorted_windows(filtered, keys, order, measures, size)
    regular_df, hot_df = hot.split(filtered)
    return _build_sorted_windows(regular_df, keys, order, measures, size).unionByName(
        _build_hot_key_windows(hot_df, hot, order, measures, size)
    )


def build_calendar_windows(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    periods: Sequence,
    *,
    tiebreak: str,
    measures: Sequence[str],
    size: int = 3,
    entities: DataFrame | None = None,
    last_window: int | None = None,
) -> DataFrame:
    """Combine `densify_periods` and `build_lag_windows` in one shuffle and one sort.

    Rows are ordered by period, then `tiebreak`. Rows in the same period are not deduplicated, so
    they add windows and shift the later ones. `entities` restricts the result to its keys, and
    `last_window` is the highest window index to return.
    """
    periods = sorted(set(periods))
    order = [period, tiebreak]
    filtered = filter_to_periods(df, keys, period, periods).select(
        *keys, *order, *measures
    )
    hot = find_hot_keys(filtered, keys)

    def build_regular_windows(subset: DataFrame) -> DataFrame:
        indexed = _filter_entities(entities, subset, keys).withColumn(
            period, index_in(periods, subset, period)
        )
        return _build_gap_filled_windows(
            indexed, keys, order, len(periods), measures, size
        )

    if not hot:
        windows = build_regular_windows(filtered)
    elif last_window is not None and last_window + size <= MAX_PARTIAL_RANK:
        # Only the first `last_window + size` rows per key can appear in the requested windows.
        regular_df, hot_df = hot.split(filtered)
        truncated_df = first_per_key(hot_df, keys, order, last_window + size)
        windows = build_regular_windows(regular_df.unionByName(truncated_df))
    else:
        regular_df, hot_df = hot.split(filtered)
        dense_df = densify_periods(hot_df, keys, period, periods)
        windows = build_regular_windows(regular_df).unionByName(
            _build_hot_key_windows(dense_df, hot, order, measures, size, entities)
        )
    return (
        windows if last_window is None else windows.filter(col(WINDOW) <= last_window)
    )


def _filter_entities(
    entities: DataFrame | None, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to the keys in `entities`, if given. Assumes `df` has no hot keys."""
    return df if entities is None else restrict_to_keys(df, entities, keys, NO_HOT_KEYS)


def _over_clause(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    order_by = ", ".join(f"`{name}` NULLS LAST" for name in order)
    partition_by = ", ".join(f"`{name}`" for name in keys)
    return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"


def _lag_expressions(
    measures: Sequence[str], size: int, build_expr: Callable[[str, int], str]
) -> list[str]:
    exprs = [
        build_expr(name, lag) for name in measures for lag in reversed(range(size))
    ]
    return [
        f"{sql} AS `{name}`"
        for sql, name in zip(exprs, lag_column_names(measures, size))
    ]


def _build_sorted_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Sequence[str],
    size: int,
) -> DataFrame:
    """Build lag windows for entities that each fit in a single task."""
    over = _over_clause(keys, order)
    lags = _lag_expressions(
        measures, size, lambda name, lag: f"lag(`{name}`, {lag}) {over}"
    )
    window_idx = f"row_number() {over} - {size}L AS {WINDOW}"
    return df.selectExpr(*keys, window_idx, *lags).filter(f"{WINDOW} >= 0")


def _build_hot_key_windows(
    df: DataFrame,
    hot: HotKeys,
    order: Sequence[str],
    measures: Sequence[str],
    size: int,
    entities: DataFrame | None = None,
) -> DataFrame:
    """Build lag windows for hot keys of any size, grouping at most `size` rows at a time.

    Rows are numbered with a range sort, then exploded into the `size` windows that contain them.
    """
    keys = hot.keys
    numbered = number_rows(df, [*keys, *order], "_row").select(*keys, "_row", *measures)
    row_bounds = numbered.groupBy(*keys).agg(
        F.min("_row").alias("_from"), F.max("_row").alias("_to")
    )
    # Staging gives Spark an accurate size estimate, so it broadcasts the bounds to avoid a shuffle.
    row_bounds = stage(_filter_entities(entities, row_bounds, keys), "spans")
    window_rows = (
        salted_join(numbered, row_bounds, keys, "inner", hot)
        .selectExpr("*", f"explode(sequence(0, {size - 1})) AS _lag")
        .selectExpr("*", f"_row + _lag - _from - {size - 1} AS {WINDOW}")
        .filter(f"{WINDOW} >= 0 AND _row + _lag <= _to")
    )
    lags = _lag_expressions(
        measures, size, lambda name, lag: f"max(IF(_lag = {lag}, `{name}`, NULL))"
    )
    return window_rows.groupBy(*keys, WINDOW).agg(*map(expr, lags))


def _build_gap_filled_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_periods: int,
    measures: Sequence[str],
    size: int,
) -> DataFrame:
    """Build lag windows over the dense panel without materialising its null rows.

    `order` must start with the zero-based period index. A row's position in the dense panel is
    that index plus the running count of duplicates. Each row emits the windows that end on it or
    in the gap after it. An entity's first row also emits the windows that end before it.
    """
    over = _over_clause(keys, order)
    period_idx = f"`{order[0]}`"
    offsets = range(1, size)
    # dense_rank needs a different ordering from the lags, so Spark would buffer all rows twice.
    running_over = _over_clause(keys, order, "ROWS UNBOUNDED PRECEDING")
    period_counts = [
        f"bit_count({mask} {running_over})"
        for mask in _build_period_bitmasks(period_idx, n_periods)
    ]
    lagged = df.selectExpr(
        *keys,
        f"row_number() {over} AS _row",
        f"{' + '.join(['0', *period_counts])} AS _periods",
        f"lead({period_idx}, 1, {n_periods}) {over} - {period_idx} - 1 AS _gap",
        f"{period_idx} AS _place_0",
        *[
            f"lag({period_idx}, {offset}) {over} AS _place_{offset}"
            for offset in offsets
        ],
        *[f"`{name}` AS `_0_{name}`" for name in measures],
        *[
            f"lag(`{name}`, {i}) {over} AS `_{i}_{name}`"
            for name in measures
            for i in offsets
        ],
    )
    steps = [
        f" - greatest(1, _place_{offset - 1} - _place_{offset})" for offset in offsets
    ]
    positioned = lagged.selectExpr(
        "*",
        *[
            f"_place_0 + _row - _periods{''.join(steps[:i])} AS _at_{i}"
            for i in range(size)
        ],
    )
    window_ends = positioned.selectExpr(
        "*",
        "explode(sequence(IF(_row = 1, 0, _at_0), _at_0 + greatest(0, _gap))) AS _end",
    )

    def build_lag_expr(name: str, lag: int) -> str:
        when_clauses = " ".join(
            f"WHEN _at_{offset} THEN `_{offset}_{name}`" for offset in range(lag + 1)
        )
        return f"CASE _end - {lag} {when_clauses} END"

    window_idx = f"_end - {size - 1} AS {WINDOW}"
    return window_ends.selectExpr(
        *keys, window_idx, *_lag_expressions(measures, size, build_lag_expr)
    ).filter(f"{WINDOW} >= 0")

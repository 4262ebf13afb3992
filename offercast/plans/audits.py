"""Audits of the raw inputs: data quality, coverage and amount distributions."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import zip_longest
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnull,
    lit,
    when,
    xxhash64,
)

from offercast import schemas as s
from offercast.config import Calendar, ProfileConfig
from offercast.functions.dates import (
    is_valid_date,
    is_valid_day,
    is_valid_month,
    year_month,
)
from offercast.functions.scalars import null_safe_not_in
from offercast.operators.cleaning import drop_nulls, nan_to_null
from offercast.operators.profiles import profile_columns
from offercast.operators.quantiles import approx_quantiles_by, exact_quantiles_by
from offercast.operators.skew import find_hot_keys, salted_join
from offercast.plans.customers import RECODED_COLUMNS
from offercast.plans.histories import HISTORY_TABLES, MEASURES, filter_to_calendar
from offercast.runtime import (
    SKETCH_GROUP,
    run_in_parallel,
    create_small_dataframe,
    with_sketch_group,
)
from offercast.sources.book import Book

CUT_PERCENTILES = (1, 2, 20, 40, 60, 80, 98, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILE_SCHEMA = {
    "column_name": "string",
    "pct": "bigint",
    "n_values": "bigint",
    "quantile_value": "double",
}

_union_all = partial(reduce, DataFrame.unionByName)


def validate_inputs(book: Book, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Count null IDs, duplicates, invalid dates and out-of-range values per input table."""
    book.open(*s.EXTRACT_TABLES)
    cut_off = col(s.CUT_OFF)
    offer_key = [*s.PAIR_COLUMNS, s.ORIGINAL_OBLIGATION, s.RESPONSE_MONTH]
    has_valid_response_month = is_valid_month(col(s.RESPONSE_MONTH))
    checks = {
        s.TARGETS: (offer_key, has_valid_response_month, lit(False)),
        s.SNAPSHOTS: (
            [s.CUSTOMER, *s.SNAPSHOT_DATE_COLUMNS],
            is_valid_date(*map(col, s.SNAPSHOT_DATE_COLUMNS)),
            ~col(s.AGE).between(config.min_age, config.max_age),
        ),
        s.SCORES: (
            [*s.PAIR_COLUMNS, s.CUT_OFF],
            is_valid_month(cut_off),
            reduce(or_, [~col(name).between(0, 1) for name in s.PROBABILITY_COLUMNS]),
        ),
        s.PAYMENTS: (
            [*s.PAIR_COLUMNS, year_month(cut_off)],
            is_valid_day(cut_off),
            col(s.PAID) < 0,
        ),
        s.LABELLED: (
            offer_key,
            has_valid_response_month,
            null_safe_not_in(s.LABEL, [0, 1]),
        ),
    }
    return _union_all(
        [
            _count_quality_issues(book[table], table, *check)
            for table, check in checks.items()
        ]
    )


def _count_quality_issues(
    df: DataFrame,
    table: str,
    keys: Sequence[str | Column],
    has_valid_date: Column,
    has_invalid_value: Column,
) -> DataFrame:
    """Count data quality issues by aggregating per distinct row, then per key, then overall."""
    id_columns = [
        name for name in (*s.PAIR_COLUMNS, s.ORIGINAL_OBLIGATION) if name in df.columns
    ]
    flags = {
        "n_rows": lit(True),
        "null_ids": reduce(or_, map(isnull, id_columns)),
        "bad_dates": ~has_valid_date,
        "bad_values": has_invalid_value,
    }
    row_counts = nan_to_null(df).groupBy(*s.content_schema(table)).count()
    key_counts = row_counts.groupBy(*keys).agg(
        count("*").alias("versions"),
        *[F.sum(when(flag, col("count"))).alias(name) for name, flag in flags.items()],
    )
    totals = key_counts.agg(
        count("*").alias("n_keys"),
        *[F.sum(name).alias(name) for name in ("versions", *flags)],
    )
    return totals.fillna(0).select(
        lit(table).alias("table_name"),
        "n_rows",
        "null_ids",
        F.expr("n_rows - versions").alias("repeated_rows"),
        F.expr("n_rows - n_keys").alias("repeated_keys"),
        "bad_dates",
        "bad_values",
    )


def recode_audit(book: Book) -> DataFrame:
    """List each raw value of the recoded columns with its frequency and recoded value."""
    snapshots, labelled, rules = book.open(s.SNAPSHOTS, s.LABELLED, s.RECODE_RULES)
    join_keys = ["column_name", "raw_value"]
    raw_values = snapshots.unpivot([], list(RECODED_COLUMNS), *join_keys).unionByName(
        labelled.unpivot([], list(s.PRODUCT_SCHEMA), *join_keys)
    )
    counts = (
        drop_nulls(raw_values, join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("n_lines"))
    )
    return counts.join(rules, join_keys, "left").select(
        *join_keys,
        coalesce("clean_value", "raw_value").alias("clean_value"),
        rules["clean_value"].isNotNull().alias("has_rule"),
        "n_lines",
    )


def _load_history_rows(book: Book, calendar: Calendar) -> list[DataFrame]:
    return [
        filter_to_calendar(history, table, calendar).withColumn(
            "table_name", lit(table)
        )
        for table, history in zip(HISTORY_TABLES, book.open(*HISTORY_TABLES))
    ]


def find_duplicate_months(book: Book, calendar: Calendar = Calendar()) -> DataFrame:
    """Find pairs with multiple rows in one month of a history table, and count the distinct versions."""
    group_keys = ["table_name", *s.PAIR_COLUMNS, s.MONTH]

    def find_duplicates(history: DataFrame) -> DataFrame:
        versions = history.groupBy(*history.drop(s.LINE_NO).columns).agg(
            count("*").alias("n"),
            F.min(s.LINE_NO).alias("first"),
            F.max(s.LINE_NO).alias("last"),
        )
        monthly_counts = versions.groupBy(*group_keys).agg(
            F.sum("n").alias("n_lines"),
            count("*").alias("n_versions"),
            F.min("first").alias("first_line_no"),
            F.max("last").alias("last_line_no"),
        )
        return monthly_counts.filter("n_lines > 1")

    return _union_all(map(find_duplicates, _load_history_rows(book, calendar)))


def target_coverage(book: Book, calendar: Calendar = Calendar()) -> DataFrame:
    """Report which inputs cover each target pair and any reason it would not be scored."""
    targets, snapshots, labelled, denylist = book.open(
        s.TARGETS, s.SNAPSHOTS, s.LABELLED, s.DENYLIST
    )
    pairs = targets.groupBy(*s.PAIR_COLUMNS).agg(count("*").alias("n_targets"))
    month_flags = [
        F.max(col(s.MONTH) == month).cast("bigint") for month in calendar.months
    ]
    for name, history in zip(
        ("score_months", "payment_months"), _load_history_rows(book, calendar)
    ):
        pairs = pairs.join(
            history.groupBy(*s.PAIR_COLUMNS).agg(sum(month_flags).alias(name)),
            [*s.PAIR_COLUMNS],
            "left",
        )
    offers = (
        labelled.select(*s.PAIR_COLUMNS).distinct().withColumn("has_offer", lit(True))
    )
    pairs = pairs.join(offers, [*s.PAIR_COLUMNS], "left")

    customer_records = snapshots.select(
        s.CUSTOMER, lit(False).alias("denied")
    ).unionByName(denylist.withColumn("denied", lit(True)))
    customer_flags = customer_records.groupBy(s.CUSTOMER).agg(
        bool_or(~col("denied")).alias("has_snapshot"), bool_or("denied").alias("denied")
    )
    coverage_df = salted_join(
        pairs, customer_flags, [s.CUSTOMER], hot=find_hot_keys(targets, [s.CUSTOMER])
    )
    status = (
        when(col("denied"), "denied")
        .when(col("score_months") == 0, "no_scores")
        .when(col("payment_months") == 0, "no_payments")
        .otherwise("scored")
    )
    columns = [
        "n_targets",
        "score_months",
        "payment_months",
        "has_snapshot",
        "has_offer",
    ]
    return (
        coverage_df.fillna(0)
        .fillna(False)
        .select(*s.PAIR_COLUMNS, *columns, status.alias("status"))
    )


def approx_monthly_coverage(book: Book, calendar: Calendar = Calendar()) -> DataFrame:
    """Estimate distinct customers and pairs per history table and month.

    Rows are sketched once, per month. Month 0 merges those sketches to cover the whole calendar.
    """
    id_exprs = {"n_customers": col(s.CUSTOMER), "n_pairs": xxhash64(*s.PAIR_COLUMNS)}
    sketch_exprs = [
        hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
        for name, expr in id_exprs.items()
    ]
    row_count = count("*").alias("n_lines")
    monthly_sketches = _union_all(
        history.groupBy("table_name", s.MONTH, SKETCH_GROUP).agg(
            row_count, *sketch_exprs
        )
        for history in map(with_sketch_group, _load_history_rows(book, calendar))
    )
    merged_sketches = (
        monthly_sketches.withColumn(s.MONTH, explode(array(s.MONTH, lit(0))))
        .groupBy("table_name", s.MONTH)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *[hll_union_agg(c).alias(c) for c in id_exprs],
        )
    )
    # The estimate of an unmerged sketch depends on update order. Union each sketch with itself
    # so that the estimate depends only on the set of IDs.
    return merged_sketches.withColumns(
        {c: hll_sketch_estimate(hll_union(c, c)) for c in id_exprs}
    )


def unpivot_amounts(book: Book, attributes: Sequence[str]) -> DataFrame:
    """Unpivot payment amounts and snapshot `attributes` into `column_name` and `amount`."""
    payments, snapshots = book.open(s.PAYMENTS, s.SNAPSHOTS)
    return payments.unpivot([], s.PAID, "column_name", "amount").unionByName(
        snapshots.unpivot([], list(attributes), "column_name", "amount")
    )


def compute_amount_quantiles(
    book: Book,
    exact: bool = True,
    attributes: Sequence[str] = (s.INCOME, s.ASSETS, s.EXPENSES),
    percentiles: Sequence[int] = CUT_PERCENTILES,
) -> DataFrame:
    """Compute quantiles of payments and `attributes`, sharing the same passes across all columns."""
    quantile_fn = exact_quantiles_by if exact else approx_quantiles_by
    probabilities = [Fraction(pct, 100) for pct in percentiles]
    quantiles_by_column = quantile_fn(
        unpivot_amounts(book, attributes), "amount", probabilities, ["column_name"]
    )
    rows = []
    for name in (s.PAID, *attributes):
        n_values, quantiles = quantiles_by_column.get((name,), (0, []))
        values = [quantile.value for quantile in quantiles]
        rows += [
            (name, pct, n_values, value)
            for pct, value in zip_longest(percentiles, values)
        ]
    return create_small_dataframe(book.spark, rows, _QUANTILE_SCHEMA)


def compute_modes_and_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its exact mode and mean, even if `df` is empty."""
    profile, rows = profile_columns(df, columns), []
    for name, mode in profile.modes.items():
        counts = (profile.n_filled[name], profile.n_missing[name])
        mean = profile.moments[name].mean
        mode_values = (mode, None) if isinstance(mode, str) else (None, mode)
        rows.append((name, *counts, *mode_values, profile.mode_counts[name], mean))
    schema = {
        "column_name": "string",
        **s.uniform_schema("bigint", ("n_filled", "n_null")),
    }
    schema |= {"mode_text": "string", "mode_number": "double", "mode_count": "bigint"}
    return create_small_dataframe(
        df.sparkSession, rows, schema | {"mean_value": "double"}
    )


def compute_history_modes(book: Book) -> DataFrame:
    """Compute null counts and modes for both histories' measures, whose values are mostly unique."""
    tables = zip(HISTORY_TABLES, book.open(*HISTORY_TABLES))
    jobs = [
        partial(profile_columns, history, MEASURES[table]) for table, history in tables
    ]
    rows = [
        (table, name, *profile.moments[name][:2], mode, profile.mode_counts[name])
        for table, profile in zip(HISTORY_TABLES, run_in_parallel(book.spark, *jobs))
        for name, mode in profile.modes.items()
    ]
    key_schema = s.uniform_schema("string", ("table_name", "column_name"))
    mode_schema = {"mode_value": "double", "mode_count": "bigint"}
    return create_small_dataframe(
        book.spark,
        rows,
        key_schema | s.uniform_schema("bigint", ("n_filled", "n_null")) | mode_schema,
    )

"""Deduplicate and clean dated customer snapshots into one row per customer."""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, inline, lit, struct

from offercast import schemas as s
from offercast.config import ProfileConfig
from offercast.functions.dates import make_year_month
from offercast.functions.scalars import is_positive, positive_flag
from offercast.operators.as_of import join_as_of
from offercast.operators.cleaning import (
    LogTrim,
    QuantileBins,
    drop_nulls,
    filled_with_mode,
    nan_to_null,
    recode_values,
    repaired_range,
)
from offercast.operators.ordering import latest_per_key, newest_first
from offercast.runtime import run_in_parallel, stage

RECODED_COLUMNS = ("estado_civil", s.HOUSING, "region_of")


def get_latest_snapshots(
    snapshots: DataFrame, tiebreakers: Sequence[str] = (s.LINE_NO,)
) -> DataFrame:
    """Return each customer's latest snapshot row. By default, ties go to the first row received."""
    valid_df = drop_nulls(snapshots, [s.CUSTOMER, *s.SNAPSHOT_DATE_COLUMNS])
    return nan_to_null(
        latest_per_key(valid_df, [s.CUSTOMER], s.SNAPSHOT_DATE_COLUMNS, tiebreakers)
    )


def stage_latest_snapshots(
    snapshots: DataFrame, attributes: Sequence[str] = (*s.ATTRIBUTE_SCHEMA,)
) -> DataFrame:
    """Materialize each customer's latest `attributes`, since every statistic rescans them."""
    projected_df = snapshots.select(
        s.CUSTOMER, s.LINE_NO, *s.SNAPSHOT_DATE_COLUMNS, *attributes
    )
    return stage(
        get_latest_snapshots(projected_df).select(s.CUSTOMER, *attributes), "customers"
    )


def repair(latest: DataFrame, rules: DataFrame, config: ProfileConfig) -> DataFrame:
    """Impute gender and housing, fix invalid ages, recode categories and derive flags. Keeps all rows."""
    gender, age = run_in_parallel(
        latest.sparkSession,
        partial(filled_with_mode, latest, s.GENDER),
        partial(repaired_range, latest, s.AGE, config.min_age, config.max_age),
    )
    repaired_df = latest.withColumns(
        {
            s.GENDER: gender,
            s.AGE: age,
            s.HOUSING: coalesce(s.HOUSING, lit(config.unknown_housing)),
            **{
                flag: positive_flag(source)
                for flag, source in s.FLAG_SOURCE_COLUMNS.items()
            },
        }
    )
    return recode_values(
        repaired_df.select(s.CUSTOMER, *s.PROFILE_SCHEMA), rules, RECODED_COLUMNS
    )


class ProfileFilter(NamedTuple):
    name: str
    keeps: Column
    trim: LogTrim | None = None


def build_profile_filters(
    latest: DataFrame, config: ProfileConfig
) -> list[ProfileFilter]:
    """Build the ordered profile filters, fitting each outlier trim on rows that pass earlier filters."""
    filters = []
    filtered_df = latest
    trim_specs = [
        ("income", s.INCOME, config.income_trim),
        ("assets", s.ASSETS, config.asset_trim),
    ]
    for name, column, alpha in trim_specs:
        filtered_df = filtered_df.filter(is_positive(column))
        trim = LogTrim.fit(filtered_df, column, alpha, config.exact_quantiles)
        filtered_df = filtered_df.filter(trim.keeps())
        filters.append(ProfileFilter(f"{name}_positive", is_positive(column)))
        filters.append(ProfileFilter(f"{name}_trim", trim.keeps(), trim))
    return [*filters, ProfileFilter("net_worth_positive", is_positive(s.NET_WORTH))]


def _cumulative_filter_conditions(filters: Sequence[ProfileFilter]) -> list[Column]:
    return list(accumulate([step.keeps for step in filters], and_))


def customer_profile(
    snapshots: DataFrame, rules: DataFrame, config: ProfileConfig = ProfileConfig()
) -> DataFrame:
    """Return the cleaned customers that pass the filters, with expenses binned by quantile.

    Order matters: repairs use statistics from all customers, and expense bins are fitted after
    both outlier trims but before the net worth filter.
    """
    latest = stage_latest_snapshots(snapshots)

    def fit_filters_and_bins() -> tuple[Column, QuantileBins]:
        *_, passes_trims, passes_filters = _cumulative_filter_conditions(
            build_profile_filters(latest, config)
        )
        bins = QuantileBins.fit(
            latest.filter(passes_trims),
            s.EXPENSES,
            config.expense_bins,
            config.exact_quantiles,
        )
        return passes_filters, (
            bins.require_distinct_edges() if config.exact_quantiles else bins
        )

    (passes_filters, bins), repaired_df = run_in_parallel(
        latest.sparkSession,
        fit_filters_and_bins,
        partial(repair, latest, rules, config),
    )
    return repaired_df.filter(passes_filters).withColumn(s.EXPENSES, bins.label())


def compute_filter_funnel(
    snapshots: DataFrame, config: ProfileConfig = ProfileConfig()
) -> DataFrame:
    """Count the customers kept and removed by each profile filter in a single aggregation."""
    latest = stage_latest_snapshots(snapshots, [s.INCOME, s.ASSETS, s.NET_WORTH])
    steps = [ProfileFilter("latest", lit(True)), *build_profile_filters(latest, config)]
    counts = latest.agg(
        array(*map(count_if, _cumulative_filter_conditions(steps))).alias("kept")
    )
    kept_counts = col("kept")
    step_structs = [
        struct(
            lit(i).cast("bigint").alias("step_no"),
            lit(name).alias("step_name"),
            kept_counts[i].alias("n_kept"),
            (kept_counts[max(i - 1, 0)] - kept_counts[i]).alias("n_removed"),
            lit(trim.log_low if trim else None).cast("double").alias("log_low"),
            lit(trim.log_high if trim else None).cast("double").alias("log_high"),
        )
        for i, (name, _, trim) in enumerate(steps)
    ]
    return counts.select(inline(array(*step_structs)))


def compute_expense_quintiles(snapshots: DataFrame, n_bins: int = 5) -> DataFrame:
    """Return the quantile bin and bin edges for each customer's latest monthly expenses."""
    latest = stage_latest_snapshots(snapshots, [s.EXPENSES])
    bins = QuantileBins.fit(latest, s.EXPENSES, n_bins).require_distinct_edges()
    return latest.withColumns(
        {
            "quintile": bins.label(),
            "low_edge": bins.low_edge(),
            "high_edge": bins.high_edge(),
        }
    )


def join_snapshots_as_of(labelled: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each labelled row to its customer's latest snapshot before the response month."""
    joined_df = join_as_of(
        labelled.select(s.LINE_NO, s.CUSTOMER, s.RESPONSE_MONTH),
        snapshots.withColumnRenamed(s.LINE_NO, "snapshot_line_no"),
        s.CUSTOMER,
        s.RESPONSE_MONTH,
        record_period=make_year_month(col("year"), col("month")),
        preference=newest_first(s.SNAPSHOT_DATE_COLUMNS, ["snapshot_line_no"]),
        columns=["snapshot_line_no", *s.ATTRIBUTE_SCHEMA],
    )
    return nan_to_null(joined_df)

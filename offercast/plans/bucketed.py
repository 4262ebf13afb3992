"""Feature tables for a bucketed book. Only the customer join shuffles their rows."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from offercast import schemas as s
from offercast.config import FeatureConfig
from offercast.plans.features import Customers, FeatureTables
from offercast.runtime import collect_bounded, run_in_parallel
from offercast.sources.pair_buckets import BucketedBook

# The number of months in the years 1 to 9999.
MAX_LABEL_MONTHS = 12 * 9999


def feature_tables(
    bucketed_book: BucketedBook, config: FeatureConfig = FeatureConfig()
) -> tuple[DataFrame, DataFrame]:
    """Build the training and scoring tables, with the same rows as for the unbucketed book.

    Per-pair steps run independently on each part of the book. Only the customer profile and
    the label month indices are computed from the full book.
    """
    full_book = bucketed_book.whole()
    if len(bucketed_book.parts) > 1 and config.label_months is None:
        months_df = full_book[s.LABELLED].select(s.RESPONSE_MONTH).dropna().distinct()
        months = collect_bounded(months_df, MAX_LABEL_MONTHS, "label months")
        config = replace(
            config, label_months=tuple(sorted(month for (month,) in months))
        )
    customers = Customers.build(full_book, config, s.LABELLED, s.TARGETS)
    build_part = partial(
        FeatureTables.build, config=config, reused=False, customers=customers
    )
    parts = run_in_parallel(
        full_book.spark, *[partial(build_part, book) for book in bucketed_book.parts]
    )

    def union_parts(get_table: Callable[[FeatureTables], DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, map(get_table, parts))

    return union_parts(FeatureTables.training), union_parts(FeatureTables.scoring)

"""Streaming jobs that incrementally update lag windows.

A late record can shift all later windows of its pair, so the pair's history must be retained. That
history is unbounded, which rules out per-key state, so it goes to a stored table bucketed by
obligation. Each micro-batch reads the buckets of the affected pairs, shuffles their records once,
and recomputes those pairs with the batch operators. Every write uses the batch id as its mark, so
replaying a batch after a restart is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from offercast import schemas as s
from offercast.config import Calendar, FeatureConfig
from offercast.operators.skew import NO_HOT_KEYS, restrict_to_keys
from offercast.plans.features import (
    Customers,
    add_products,
    build_product_dimension,
    scoring_windows,
)
from offercast.plans.histories import (
    HISTORY_TABLES,
    get_allowed_targets,
    filter_to_calendar,
    build_history_windows,
)
from offercast.runtime import run_in_parallel, scratch_scope
from offercast.sources.book import Book
from offercast.sources.clustering import BucketFolders, TouchedPairs
from offercast.sources.outputs import StoredTable, pin_settings
from offercast.streaming.feeds import StreamJob, start


def _bucket_static_pairs(book: Book) -> BucketFolders:
    return BucketFolders.scratch(
        get_allowed_targets(*book.open(s.TARGETS, s.DENYLIST)), "targets"
    )


def _append_batch_lines(
    history_table: StoredTable,
    batch_df: DataFrame,
    table: str,
    touched: TouchedPairs,
    batch_id: int,
) -> None:
    """Append the batch's rows for the `touched` pairs.

    The unfiltered row count serves as an upper bound because computing it needs no join.
    """
    history_table.append(
        touched.rows_in(batch_df).select(*s.TABLE_SCHEMAS[table]),
        batch_id,
        batch_df.count(),
    )


def payment_windows(
    payments: DataFrame,
    book: Book,
    output: str,
    calendar: Calendar = Calendar(),
    every: str | None = None,
) -> StreamJob:
    """Maintain the payment windows of the book's allowed targets as `payments` arrive."""
    pin_settings(book.spark, output, calendar)
    target_buckets = _bucket_static_pairs(book)
    history_table = StoredTable(
        book.spark, f"{output}/{s.PAYMENTS}", bucketed_by=s.OBLIGATION
    )
    output_table = StoredTable(book.spark, f"{output}/table", s.PAIR_COLUMNS)

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        touched = TouchedPairs.of(batch_df).among(target_buckets)
        _append_batch_lines(history_table, batch_df, s.PAYMENTS, touched, batch_id)
        history_df = touched.rows_in(history_table)
        output_table.upsert(
            build_history_windows(history_df, s.PAYMENTS, None, calendar), batch_id
        )

    writer = filter_to_calendar(
        payments, s.PAYMENTS, calendar
    ).writeStream.foreachBatch(process_batch)
    return StreamJob([start(writer, f"{output}/checkpoint", every)], output_table.read)


def scoring_table(
    scores: DataFrame,
    payments: DataFrame,
    book: Book,
    output: str,
    config: FeatureConfig = FeatureConfig(),
    every: str | None = None,
) -> StreamJob:
    """Maintain the scoring table as `scores` and `payments` arrive independently.

    One query reads both streams, so the table has a single writer. A pair appears once both streams
    have delivered a record for it. Customers and products are read from the book at startup.
    """
    spark = book.spark
    pin_settings(spark, output, config)
    labelled_df, rules_df, *_ = book.open(
        s.LABELLED, s.RECODE_RULES, s.SNAPSHOTS, s.TARGETS, s.DENYLIST
    )
    target_buckets, customers, product_buckets = run_in_parallel(
        spark,
        partial(_bucket_static_pairs, book),
        partial(Customers.build, book, config, s.TARGETS),
        lambda: BucketFolders.scratch(
            build_product_dimension(labelled_df, rules_df, config), "products"
        ),
    )
    profile_buckets = BucketFolders.scratch(customers.profile, "profiles", s.CUSTOMER)
    history_tables = {
        table: StoredTable(spark, f"{output}/{table}", bucketed_by=s.OBLIGATION)
        for table in HISTORY_TABLES
    }
    output_table = StoredTable(spark, f"{output}/table", s.PAIR_COLUMNS)
    schema = s.scoring_schema(config.calendar.window_size)

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        touched = TouchedPairs.of(batch_df).among(target_buckets)

        def append_and_read_history(table: str) -> DataFrame:
            feed_df = batch_df.filter(col("feed") == table)
            _append_batch_lines(
                history_tables[table], feed_df, table, touched, batch_id
            )
            # The join in `scoring_windows` filters out the unaffected pairs.
            return touched.rows_near(history_tables[table])

        history_dfs = run_in_parallel(
            spark,
            *[partial(append_and_read_history, table) for table in HISTORY_TABLES],
        )
        windows_df = scoring_windows(*history_dfs, touched.pairs, config)
        # Filter the static tables first so that a small batch avoids shuffling them.
        products_df = touched.rows_in(product_buckets)
        pruned_profiles_df = profile_buckets.read(near=touched)
        profiles_df = restrict_to_keys(
            pruned_profiles_df, touched.pairs, [s.CUSTOMER], NO_HOT_KEYS
        )
        updates_df = Customers(profiles_df, customers.hot).add_to(
            add_products(windows_df, products_df)
        )
        output_table.upsert(updates_df.select(*schema), batch_id)

    score_stream, payment_stream = (
        filter_to_calendar(stream, table, config.calendar).withColumn(
            "feed", lit(table)
        )
        for stream, table in ((scores, s.SCORES), (payments, s.PAYMENTS))
    )
    combined_stream = score_stream.unionByName(payment_stream, allowMissingColumns=True)
    writer = combined_stream.writeStream.foreachBatch(process_batch)
    return StreamJob([start(writer, f"{output}/checkpoint", every)], output_table.read)

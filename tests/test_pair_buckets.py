"""Tests that a bucketed book produces the same features without shuffling on the pair key."""

import re

from offercast import schemas as s
from offercast.config import Calendar, FeatureConfig
from offercast.operators.skew import HOT_KEY_ROWS_CONF
from offercast.plans import features
from offercast.plans.bucketed import feature_tables
from offercast.queries import sql
from offercast.sources.book import Book
from offercast.sources.pair_buckets import BucketedBook
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
)


def shuffle_keys(df):
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df))
    return {re.sub(r"#\d+L?", "", key) for key in keys}


def test_bucketed_features_shuffle_only_on_customer_key(spark, odd_book, tmp_path):
    BucketedBook.store(
        Book(spark, odd_book), f"{tmp_path}/the lender's book", n_buckets=3
    )
    assert not spark.catalog.listTables(pattern="offercast_*")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        tables = feature_tables(
            BucketedBook.open(spark, f"{tmp_path}/the lender's book")
        )
        for table, name in zip(tables, ("training_table", "scoring_table")):
            assert shuffle_keys(table) == {
                s.CUSTOMER
            } and "Broadcast" not in get_physical_plan(table)
            assert_matches_sql(table, odd_book, sql.build_statement(name))


def test_hot_key_is_stored_outside_buckets(spark, sample, tmp_path):
    book = Book(spark, sample)
    config = FeatureConfig(Calendar(202304, 202311, 2))
    obligation = features.labelled_windows(book, config).first()[s.OBLIGATION]
    duplicates_df = (
        book[s.PAYMENTS]
        .filter(f"{s.OBLIGATION} = {obligation}")
        .selectExpr(
            f"explode(sequence(-1000 * {s.LINE_NO} - 1000, -1000 * {s.LINE_NO} - 1)) AS {s.LINE_NO}",
            *s.content_schema(s.PAYMENTS),
        )
    )
    skewed_book = book.replacing({s.PAYMENTS: book[s.PAYMENTS].union(duplicates_df)})
    with settings(spark, {HOT_KEY_ROWS_CONF: 900}):
        stored_book = BucketedBook.store(skewed_book, str(tmp_path), n_buckets=2)
        training_df, _ = feature_tables(stored_book, config)
    bucketed_df, hot_df = (
        part[s.PAYMENTS].select(s.OBLIGATION) for part in stored_book.parts
    )
    assert hot_df.distinct().collect() == [(obligation,)]
    assert bucketed_df.filter(f"{s.OBLIGATION} = {obligation}").isEmpty()
    assert_same_rows(
        training_df, features.training_table(skewed_book, config).collect()
    )

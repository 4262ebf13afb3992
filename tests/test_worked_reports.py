"""Test reports against small synthetic datasets with manually computed results."""

import math

from pyspark.sql.functions import lit

from offercast import schemas as s
from offercast.config import Calendar
from offercast.functions.dates import year_month
from offercast.operators.metrics import compute_ranking_metrics
from offercast.plans import audits, customers, histories, responses
from offercast.sources.book import Book
from tests.support import NAN, assert_same_rows, make_df, rows, table


def make_dataset(spark, **tables):
    return Book(
        spark,
        tables={
            name: table(spark, name, tables.get(name, [])) for name in s.TABLE_SCHEMAS
        },
    )


def make_pair(customer_id, obligation_id=None):
    return {
        s.CUSTOMER: customer_id,
        s.OBLIGATION: obligation_id or customer_id,
        s.ORIGINAL_OBLIGATION: 1,
    }


def score(customer_id, month, propensity=0.5):
    return {**make_pair(customer_id), s.CUT_OFF: month, s.PROPENSITY: propensity}


def make_payment(customer_id, cutoff_date, amount=1.0, obligation_id=None):
    return {
        **make_pair(customer_id, obligation_id),
        s.CUT_OFF: cutoff_date,
        s.PAID: amount,
    }


def make_offer(customer_id, month=202308, label=1, **attributes):
    return {
        **make_pair(customer_id),
        s.RESPONSE_MONTH: month,
        s.LABEL: label,
        **attributes,
    }


def make_snapshot(customer_id, ingestion_day=1, **attributes):
    return {
        s.CUSTOMER: customer_id,
        "year": 2023,
        "month": 2,
        "ingestion_day": ingestion_day,
        **attributes,
    }


def test_validate_inputs(spark):
    dataset = make_dataset(
        spark,
        customer_snapshots=[
            make_snapshot(1, 28, edad_cli=18),
            make_snapshot(1, 29, edad_cli=91),
        ],
        score_history=[
            score(1, 202305, NAN),
            score(1, 202305, None),
            score(None, 202313, 1.0),
        ],
        payment_history=[
            make_payment(1, 20230901, 0),
            make_payment(1, 20230931, -1),
            make_payment(1, None),
        ],
        labelled_obligations=[make_offer(1, label=None), make_offer(1, label=0)],
    )
    assert rows(audits.validate_inputs(dataset)) == [
        (s.SNAPSHOTS, 2, 0, 0, 0, 1, 1),
        (s.LABELLED, 2, 0, 0, 1, 0, 1),
        (s.PAYMENTS, 3, 0, 0, 1, 2, 1),
        (s.SCORES, 3, 1, 1, 1, 1, 0),
        (s.TARGETS, 0, 0, 0, 0, 0, 0),
    ]


def test_recode_audit(spark):
    rules = [(s.PRODUCT, "a", "b"), (s.PRODUCT, "b", "c"), (s.BOOKING_SYSTEM, "A", "A")]
    dataset = make_dataset(
        spark,
        labelled_obligations=[
            make_offer(1, producto=product, aplicativo="A")
            for product in ("a", "A", "", None)
        ],
        recode_rules=[
            dict(zip(s.TABLE_SCHEMAS[s.RECODE_RULES], rule)) for rule in rules
        ],
    )
    assert rows(audits.recode_audit(dataset)) == [
        (s.BOOKING_SYSTEM, "A", "A", True, 4),
        (s.PRODUCT, "", "", False, 1),
        (s.PRODUCT, "A", "A", False, 1),
        (s.PRODUCT, "a", "b", True, 1),
    ]


def test_find_duplicate_months(spark):
    excluded_scores = [score(1, 202304), score(None, 202306)] * 2
    dataset = make_dataset(
        spark,
        score_history=[
            score(1, 202305, NAN),
            score(1, 202306),
            score(1, 202305, None),
            *excluded_scores,
        ],
        payment_history=[
            make_payment(1, 20231201),
            make_payment(1, 20231231),
            make_payment(1, 20240101),
        ],
    )
    assert rows(audits.find_duplicate_months(dataset)) == [
        (s.PAYMENTS, 1, 1, 202312, 2, 2, 1, 2),
        (s.SCORES, 1, 1, 202305, 2, 1, 1, 3),
    ]


def test_target_coverage(spark):
    dataset = make_dataset(
        spark,
        target_obligations=[make_offer(customer_id) for customer_id in (1, 1, 2, 3, 4)],
        score_history=[
            score(1, 202305),
            score(1, 202305),
            score(2, 202312),
            score(3, 202304),
        ],
        payment_history=[
            make_payment(1, 20230501, None),
            make_payment(2, 20240101),
            make_payment(4, 20230601),
        ],
        customer_snapshots=[make_snapshot(1), make_snapshot(None)],
        labelled_obligations=[make_offer(2)],
        denied_customers=[make_pair(4)],
    )
    assert rows(audits.target_coverage(dataset)) == [
        (1, 1, 2, 1, 1, True, False, "scored"),
        (2, 2, 1, 1, 0, False, True, "no_payments"),
        (3, 3, 1, 0, 0, False, False, "no_scores"),
        (4, 4, 1, 0, 1, False, False, "denied"),
    ]


def test_compute_filter_funnel(spark):
    financials = [(0, 1, 1), (NAN, 1, 1), (3, 7, 1), (3, 7, 0), (3, None, 1), (9, 7, 1)]
    records = [
        make_snapshot(
            customer_id, total_ing=income, tot_activos=assets, tot_patrimonio=net_worth
        )
        for customer_id, (income, assets, net_worth) in enumerate(financials)
    ]
    snapshots_df = table(
        spark,
        s.SNAPSHOTS,
        [*records, make_snapshot(0, total_ing=3), make_snapshot(None)],
    )
    expected = [
        (0, "latest", 6, 0, None, None),
        (1, "income_positive", 4, 2, None, None),
        (2, "income_trim", 3, 1, math.log(4), 0.06 * math.log(4) + 0.94 * math.log(10)),
        (3, "assets_positive", 2, 1, None, None),
        (4, "assets_trim", 2, 0, math.log(8), math.log(8)),
        (5, "net_worth_positive", 1, 1, None, None),
    ]
    assert_same_rows(customers.compute_filter_funnel(snapshots_df), expected)


def test_build_customer_payment_windows(spark):
    records = [
        make_payment(1, 20230501, 2),
        make_payment(1, 20230531, 3, 7),
        make_payment(1, 20230701, NAN),
    ]
    records += [
        make_payment(1, 20230801, -1),
        make_payment(2, 20230601, 0),
        make_payment(3, 20230430),
    ]
    snapshots_df = table(
        spark,
        s.SNAPSHOTS,
        [make_snapshot(1, 2, segm="new"), make_snapshot(1, 1, segm="old")],
    )
    payments_df = table(spark, s.PAYMENTS, records)
    calendar = Calendar(202305, 202308)
    assert rows(
        histories.build_customer_payment_windows(payments_df, snapshots_df, calendar)
    ) == [
        (1, 0, 5, None, None, "new"),
        (1, 1, None, None, -1, "new"),
        (2, 0, None, 0, None, None),
        (2, 1, 0, None, None, None),
    ]


def test_lags_by_calendar_month(spark):
    monthly_scores = [
        (202311, 0.1),
        (202312, 0.2),
        (202312, None),
        (202401, 0.3),
        (202402, 0.9),
    ]
    scores_df = table(spark, s.SCORES, [score(1, *row) for row in monthly_scores])
    labelled_df = table(
        spark, s.LABELLED, [make_offer(1, 202402), make_offer(1, 202313)]
    )
    lagged_df = histories.with_monthly_lags(labelled_df, {s.SCORES: scores_df}, 3)
    actual = rows(lagged_df.select(s.LINE_NO, *s.lag_column_names([s.PROPENSITY], 3)))
    assert actual == [(1, 0.1, None, 0.3), (2, None, None, None)]


def test_response_by_score_quintile(spark):
    propensities = [0.1, 0.2, 0.2, 0.4, 0.5, 0.6, NAN]
    scores_df = table(
        spark,
        s.SCORES,
        [score(i, 202307, value) for i, value in enumerate(propensities, start=1)],
    )
    labelled_df = table(
        spark, s.LABELLED, [make_offer(i, label=i % 2) for i in range(1, 9)]
    )
    expected = [
        (202308, "Q1", 3, 2, 2 / 3, 0.5 / 3),
        (202308, "Q3", 1, 0, 0.0, 0.4),
        (202308, "Q4", 1, 1, 1.0, 0.5),
        (202308, "Q5", 1, 0, 0.0, 0.6),
    ]
    scored_df = responses.join_responses_to_scores(labelled_df, scores_df)
    assert_same_rows(responses.response_by_score_quintile(scored_df), expected)


def test_response_rate_by_category(spark):
    records = [(1, "a"), (0, "a"), (None, "a"), (1, None), (0, ""), (2, "b")]
    training_df = make_df(spark, f"{s.LABEL} bigint, segm string", records)
    assert rows(responses.response_rate_by_category(training_df)) == [
        ("segm", None, 1, 1, 1),
        ("segm", "", 1, 0, 0),
        ("segm", "a", 2, 1, 0.5),
    ]


def test_compute_ranking_metrics(spark):
    labelled_scores = [
        (1, 2.0),
        (1, 0.5),
        (1, 0.0),
        (0, 0.5),
        (0, -0.0),
        (0, NAN),
        (1, None),
        (None, 0.1),
    ]
    records = [("mixed", *row) for row in labelled_scores] + [("one class", 1, 0.3)]
    scored_df = make_df(spark, "kind string, label bigint, score double", records)
    expected = [("mixed", 5, 3, 4 / 6, 1 / 3), ("one class", 1, 1, None, None)]
    assert_same_rows(
        compute_ranking_metrics(scored_df, "label", "score", ["kind"]), expected
    )


def test_year_month_from_date(spark):
    date_col = lit("2024-02-29").cast("date")
    assert rows(spark.range(1).select(year_month(date_col, is_date=True))) == [
        (202402,)
    ]

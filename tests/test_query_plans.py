"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from offercast import schemas as s
from offercast.queries import catalog
from tests.support import get_physical_plan, settings

QUERIES = catalog()


@pytest.fixture
def plan_of(spark, sample):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""

    def explain(name):
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
        with settings(spark, conf):
            return get_physical_plan(QUERIES[name](spark, sample))

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "training_table",
        "customer_as_of_label",
        "month_aligned_label_lags",
        "label_windows",
        "target_coverage",
        "infer_file_schemas",
        "one_hot_encode",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plan_of, name):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    ["trim_payment_outliers", "stratified_holdout", "class_weights", "standard_scale"],
)
def test_fitted_transforms_do_not_shuffle(plan_of, name):
    assert "partitioning" not in plan_of(name)


def test_training_table_shuffles_each_input_once(plan_of):
    keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", plan_of("training_table")
    )
    keys = [re.sub(r"#\d+L?", "", key) for key in keys]
    # Shuffled on the pair key: scores, payments, labels, products and each history's targets.
    assert sorted(keys) == [s.CUSTOMER] * 2 + [", ".join(s.PAIR_KEY)] * 6


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "GreaterThanOrEqual(fecha_corte,20230500)" in plan_of("payment_windows")
    assert "LessThanOrEqual(pago_total" in plan_of("trim_payment_outliers")
    report_plan = plan_of("propensity_class_report")
    assert (
        "LessThanOrEqual(fecha_corte,202311)" in report_plan
        and s.SELF_CURE not in report_plan
    )

"""Binary classification metrics, computed from counts or sums without rounding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnan,
    least,
    lit,
    log,
    rint,
    struct,
    try_divide,
    when,
)

from offercast.functions.scalars import safe_divide
from offercast.operators.ordering import add_running_sums

CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
MIN_PROBABILITY = 1e-15

_METRIC_NAMES = ("precision", "recall", "f1")


def confusion_counts(label: str, prediction: str) -> list[Column]:
    """Build the `tp`, `fp`, `fn` and `tn` aggregates, ignoring null labels and predictions."""
    return [
        count_if((col(label) == actual) & (col(prediction) == predicted)).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def macro_f1_from_counts() -> Column:
    """Compute the unweighted mean of both classes' F1 from the `confusion_counts` columns.

    A class absent from both labels and predictions is excluded. Returns null if both are absent.
    """
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    positive_f1, negative_f1 = (
        try_divide(2 * correct, 2 * correct + fp + fn) for correct in (tp, tn)
    )
    return coalesce((positive_f1 + negative_f1) / 2, positive_f1, negative_f1)


def macro_f1(df: DataFrame, label: str, prediction: str) -> float | None:
    return (
        df.agg(*confusion_counts(label, prediction))
        .select(macro_f1_from_counts())
        .first()[0]
    )


def classification_report(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    both_classes: bool = False,
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus three summary rows, per group.

    A ratio with a zero denominator is 0. A class absent from both labels and predictions is
    excluded unless `both_classes` is set.
    """
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    total = tp + fp + fn + tn

    def build_row(name: str, metrics: Sequence[Column], support: Column) -> Column:
        metric_cols = [
            value.alias(metric) for metric, value in zip(_METRIC_NAMES, metrics)
        ]
        return struct(
            lit(name).alias("row_name"), *metric_cols, support.alias("support")
        )

    def build_class_row(
        name: str, true_pos: Column, false_pos: Column, false_neg: Column
    ) -> Column:
        precision = safe_divide(true_pos, true_pos + false_pos)
        recall = safe_divide(true_pos, true_pos + false_neg)
        f1 = safe_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg)
        is_included = lit(both_classes) | (true_pos + false_pos + false_neg > 0)
        return when(
            is_included, build_row(name, [precision, recall, f1], true_pos + false_neg)
        )

    def build_average_row(name: str, weight: str) -> Column:
        def weighted_sum(value: str) -> Column:
            return expr(
                f"aggregate(classes, 0D, (sum, class) -> sum + {weight} * {value})"
            )

        means = [
            weighted_sum(f"class.{metric}") / weighted_sum("1")
            for metric in _METRIC_NAMES
        ]
        return build_row(name, means, total)

    classes = array_compact(
        array(build_class_row("0", tn, fn, fp), build_class_row("1", tp, fp, fn))
    )
    summary = array(
        build_row("accuracy", [(tp + tn) / total] * len(_METRIC_NAMES), total),
        build_average_row("macro avg", "1"),
        build_average_row("weighted avg", "class.support"),
    )
    counts = df.groupBy(*by).agg(*confusion_counts(label, prediction)).filter(total > 0)
    return counts.withColumn("classes", classes).select(
        *by, inline(concat("classes", summary))
    )


def confusion_by_threshold(
    df: DataFrame, label: str, score: str, exceeding: bool = False
) -> DataFrame:
    """Compute confusion counts and macro-F1 for `score >= threshold_pct / 100`, from 1 to 99.

    With `exceeding`, the comparison is strict (`>`).
    Rows are aggregated once, by the number of thresholds they meet, instead of once per threshold.
    """
    value = col(score)
    nearest_pct = rint(greatest(lit(0.0), least(value, lit(1.0))) * 100)
    meets_nearest = (
        value > nearest_pct / 100 if exceeding else value >= nearest_pct / 100
    )
    score_bucket = when(meets_nearest, nearest_pct).otherwise(nearest_pct - 1)
    histogram = (
        df.filter(col(label).isin(0, 1) & value.isNotNull() & ~isnan(value))
        .groupBy(col(label).alias("actual"), score_bucket.alias("reached"))
        .count()
        .agg(collect_list(struct("actual", "reached", "count")).alias("levels"))
    )
    thresholds = histogram.withColumn(
        "threshold_pct", explode(expr("sequence(1L, 99L)"))
    )

    def count_outcome(actual: int, predicted: int) -> Column:
        def add_bucket(acc: Column, bucket: Column) -> Column:
            prediction = (bucket["reached"] >= col("threshold_pct")).cast("int")
            matches = (bucket["actual"] == actual) & (prediction == predicted)
            return acc + when(matches, bucket["count"]).otherwise(0)

        return aggregate("levels", lit(0).cast("bigint"), add_bucket)

    counts = [
        count_outcome(*cell).alias(name) for name, cell in CONFUSION_CELLS.items()
    ]
    return thresholds.select("threshold_pct", *counts).withColumn(
        "macro_f1", macro_f1_from_counts()
    )


def compute_ranking_metrics(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Compute the exact `roc_auc` and Kolmogorov-Smirnov statistic `ks` of a score per group.

    Ties get half credit. Missing scores are excluded. Both metrics are null if a class is absent.
    """
    scored = df.filter(col(label).isin(0, 1) & col(score).isNotNull() & ~isnan(score))
    counts_by_score = scored.groupBy(*by, score).agg(
        F.sum(label).alias("ones"), F.sum(1 - col(label)).alias("zeros")
    )
    negative_fraction = "try_divide(zeros_so_far - zeros / 2, zeros_total)"
    cdf_diff = (
        "try_divide(ones_so_far, ones_total) - try_divide(zeros_so_far, zeros_total)"
    )
    return (
        add_running_sums(counts_by_score, by, [score], ["ones", "zeros"])
        .groupBy(*by)
        .agg(
            expr("sum(ones + zeros) AS n_lines"),
            expr("sum(ones) AS n_accepted"),
            expr(f"try_divide(sum(ones * {negative_fraction}), sum(ones)) AS roc_auc"),
            expr(f"max(abs({cdf_diff})) AS ks"),
        )
    )


def negative_log_likelihood(probability: Column) -> Column:
    """Return the negative log of the true-class `probability`, clipped to stay finite at 0."""
    return 0.0 - log(greatest(probability, lit(MIN_PROBABILITY)))


def log_loss(
    df: DataFrame, label: str, probability: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's mean log loss and the baseline loss of predicting its positive rate.

    Rows whose probability is missing or outside [0, 1] are excluded.
    """
    p, base_rate = col(probability), avg(label)
    baseline_loss = base_rate * negative_log_likelihood(base_rate) + (
        1 - base_rate
    ) * negative_log_likelihood(1 - base_rate)
    return (
        df.filter(p.between(0, 1))
        .groupBy(*by)
        .agg(
            count("*").alias("n_lines"),
            avg(
                negative_log_likelihood(when(col(label) == 1, p).otherwise(1 - p))
            ).alias("mean_loss"),
            baseline_loss.alias("constant_loss"),
        )
    )

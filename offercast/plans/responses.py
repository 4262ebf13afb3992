"""Analyse offer responses against the lender's existing propensity score and the predictors."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    log1p,
    when,
)

from offercast import schemas as s
from offercast.operators.cleaning import QuantileBins, drop_nulls
from offercast.operators.metrics import compute_ranking_metrics
from offercast.operators.statistics import (
    class_histogram,
    compute_column_statistics,
    get_columns_by_kind,
)
from offercast.plans.features import filter_known_labels
from offercast.plans.histories import with_monthly_lags
from offercast.runtime import stage

SCORE_THRESHOLD = 0.5
ALL_MONTHS = 0


def binarize_score(score: Column) -> Column:
    """Return 1 if the score is at least `SCORE_THRESHOLD`, else 0. Null scores stay null."""
    return (score >= SCORE_THRESHOLD).cast("bigint")


def join_responses_to_scores(labelled: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the previous month's propensity and predicted class, dropping unscored responses."""
    responses = filter_known_labels(labelled).select(
        *s.PAIR_COLUMNS, s.RESPONSE_MONTH, s.LABEL
    )
    propensities = scores.select(s.LINE_NO, *s.PAIR_COLUMNS, s.CUT_OFF, s.PROPENSITY)
    score = col(f"{s.PROPENSITY}_0")
    joined_df = with_monthly_lags(responses, {s.SCORES: propensities}, size=1).select(
        s.RESPONSE_MONTH,
        s.LABEL,
        score.alias(s.PROPENSITY),
        binarize_score(score).alias(s.PREDICTION),
    )
    return drop_nulls(joined_df, [s.PROPENSITY])


def compute_score_ranking_metrics(labelled: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute ranking metrics for each previous-month score, per response month and overall."""
    responses = filter_known_labels(labelled).select(
        *s.PAIR_COLUMNS, s.RESPONSE_MONTH, s.LABEL
    )
    joined_df = with_monthly_lags(responses, {s.SCORES: scores}, size=1)
    score_columns = [col(f"{name}_0").alias(name) for name in s.PROBABILITY_COLUMNS]
    long_df = joined_df.unpivot(
        [s.RESPONSE_MONTH, s.LABEL], score_columns, "score_name", "score"
    )
    months = explode(array(s.RESPONSE_MONTH, lit(ALL_MONTHS)))
    group_keys = ["score_name", s.RESPONSE_MONTH]
    return compute_ranking_metrics(
        long_df.withColumn(s.RESPONSE_MONTH, months), s.LABEL, "score", group_keys
    )


def _acceptance_aggregates(count_alias: str) -> list[Column]:
    return [
        count("*").alias(count_alias),
        F.sum(s.LABEL).alias("n_accepted"),
        avg(s.LABEL).alias("accept_rate"),
    ]


def response_by_score_quintile(scored_df: DataFrame) -> DataFrame:
    """Compute acceptance rates by month and score quintile from `join_responses_to_scores` output.

    All months use the same bin edges.
    """
    scored_df = stage(scored_df.drop(s.PREDICTION), "responses")
    quintile = QuantileBins.fit(scored_df, s.PROPENSITY).label().alias("quintile")
    return scored_df.groupBy(s.RESPONSE_MONTH, quintile).agg(
        *_acceptance_aggregates("n_lines"), avg(s.PROPENSITY).alias("mean_score")
    )


def response_rate_by_category(training_df: DataFrame) -> DataFrame:
    """Compute the acceptance rate per categorical predictor value, treating null as a category."""
    predictors = get_columns_by_kind(training_df, "text", s.NON_FEATURE_COLUMNS)
    long_df = filter_known_labels(training_df).unpivot(
        s.LABEL, predictors, "predictor", "category"
    )
    return long_df.groupBy("predictor", "category").agg(
        *_acceptance_aggregates("n_rows")
    )


def log_histogram(
    training_df: DataFrame, column: str = f"{s.EARLY_WARNING}_0", bins: int = 30
) -> DataFrame:
    """Compute separate histograms of ln(1 + `column`) for accepted and declined offers."""
    log_values = filter_known_labels(training_df).select(
        s.LABEL, log1p(column).alias(column)
    )
    return class_histogram(stage(log_values, "histogram"), column, s.LABEL, bins)


def predictor_summary(datasets: dict[str, DataFrame]) -> DataFrame:
    """Summarise each predictor's type, null count, distinct count and range per dataset."""

    def summarise_dataset(name: str, df: DataFrame) -> DataFrame:
        predictors = [
            column for column in df.columns if column not in s.NON_FEATURE_COLUMNS
        ]
        is_categorical = col("column_name").isin(get_columns_by_kind(df, "text"))
        return compute_column_statistics(df, predictors).select(
            lit(name).alias("dataset"),
            col("column_name").alias("predictor"),
            when(is_categorical, "categorical").otherwise("numeric").alias("kind"),
            expr("n_filled + n_null").alias("n_rows"),
            *["n_null", "n_distinct", "min_value", "mean_value", "max_value"],
        )

    return reduce(
        DataFrame.unionByName,
        [summarise_dataset(*dataset) for dataset in datasets.items()],
    )

"""Evaluate predicted spans against labelled spans for each entity type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, explode, lit

from offercast.errors import require_columns

_SPAN_KEY = ["doc_id", "kind", "start", "end"]


def evaluate_spans(predicted: DataFrame, labelled: DataFrame) -> DataFrame:
    """Compute `n_found`, `n_labelled`, `n_right`, `precision`, `recall` and `f1` for each `kind`.

    Both inputs must cover the same documents and have `doc_id` and `spans` (`kind`, `start`,
    `end`). A prediction is correct if it matches a labelled span on document, kind, start and end.
    Spans are deduplicated, and those containing a null are dropped. Ratios with a zero denominator
    are null, and the result is empty if there are no spans.
    Only individual spans are shuffled, so neither long texts nor frequent kinds cause skew.
    """
    combined = _explode_spans(predicted, True).union(_explode_spans(labelled, False))
    spans = combined.groupBy(_SPAN_KEY).agg(
        bool_or("was_found").alias("found"),
        bool_or(~col("was_found")).alias("labelled"),
    )
    counts = spans.groupBy("kind").agg(
        count_if("found").alias("n_found"),
        count_if("labelled").alias("n_labelled"),
        count_if(col("found") & col("labelled")).alias("n_right"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_right, n_found) AS precision",
        "try_divide(n_right, n_labelled) AS recall",
        "2 * n_right / (n_found + n_labelled) AS f1",
    )


def _explode_spans(df: DataFrame, is_predicted: bool) -> DataFrame:
    require_columns(df.columns, ["doc_id", "spans"], "a table of spans")
    spans = df.select("doc_id", explode("spans").alias("span"))
    valid_spans = spans.select("doc_id", "span.kind", "span.start", "span.end").dropna()
    return valid_spans.withColumn("was_found", lit(is_predicted))

"""Column roles, dataset splits and holdout evaluation for the training table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offercast import schemas as s
from offercast.ml.classifier import Classifier, ColumnRoles
from offercast.operators.metrics import classification_report
from offercast.operators.sampling import SPLIT, TRAIN, train_val_test_split
from offercast.operators.statistics import get_columns_by_kind
from offercast.plans.features import filter_known_labels

STRATA = (s.WINDOW, s.LABEL)

_MONETARY_COLUMNS = (s.INCOME, s.ASSETS, s.NET_WORTH)


def infer_column_roles(df: DataFrame) -> ColumnRoles:
    """Group predictors by type. Monetary columns yield both a scaled and a log feature."""
    numeric_columns = sorted(get_columns_by_kind(df, "numeric", s.NON_FEATURE_COLUMNS))
    return ColumnRoles(
        key=s.LINE_NO,
        label=s.LABEL,
        numeric=numeric_columns,
        categorical=get_columns_by_kind(df, "text", [*s.NON_FEATURE_COLUMNS, SPLIT]),
        logged=[
            name
            for name in numeric_columns
            if name in _MONETARY_COLUMNS or name.startswith(s.PAID)
        ],
    )


def split_training(training_df: DataFrame) -> DataFrame:
    """Split the rows with a known label 60/20/20, stratified by window and label.

    The split scans its input several times, so `training_df` should be materialised.
    """
    return train_val_test_split(filter_known_labels(training_df), STRATA, s.LINE_NO)


def part(split_df: DataFrame, split_name: str) -> DataFrame:
    return split_df.filter(col(SPLIT) == split_name)


def build_holdout_reports(classifier: Classifier, split_df: DataFrame) -> DataFrame:
    """Build classification reports for the validation and test splits."""
    predictions = classifier.predict(
        split_df.filter(col(SPLIT) != TRAIN), [SPLIT, s.LABEL]
    )
    return classification_report(
        predictions, s.LABEL, s.PREDICTION, [SPLIT], both_classes=True
    )

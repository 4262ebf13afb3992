"""Jobs that publish the feature dictionary and per-prediction model explanations."""

from pyspark.sql import DataFrame

from offercast import schemas as s
from offercast.jobs.training import MODEL_DIR, fit_on_train_split
from offercast.ml.classifier import DICTIONARY
from offercast.ml.explanations import Explainer, save_explainable_model
from offercast.ml.preprocessing import Preprocessor
from offercast.ml.trees import Boosted
from offercast.operators.sampling import TRAIN
from offercast.plans.features import filter_known_labels
from offercast.plans.modelling import infer_column_roles, part, split_training
from offercast.runtime import written
from offercast.sources.outputs import Output, resolve_latest_path

EXPLANATIONS_FILE = "explanations.parquet"
VECTORS_FILE = "vectors.parquet"


def publish_feature_dictionary(
    training: DataFrame, scoring: DataFrame, output: str
) -> DataFrame:
    """Fit the preprocessor on the labelled rows, then publish and return its feature dictionary.

    Also writes sparse vectors for the scoring rows, built using only the stored dictionary.
    """
    labelled_df = filter_known_labels(training)
    preprocessor = infer_column_roles(labelled_df).fit_preprocessor(labelled_df)
    with Output(labelled_df.sparkSession, output).publish() as version:
        dictionary = written(preprocessor.dictionary(), f"{version.path}/{DICTIONARY}")
        vectors = Preprocessor.from_dictionary(dictionary).vectors(
            scoring, s.PAIR_COLUMNS
        )
        vectors.write.parquet(f"{version.path}/{VECTORS_FILE}")
    return dictionary


def fit_explainable(
    training: DataFrame, output: str, settings: Boosted = Boosted()
) -> str:
    """Fit and publish boosted trees with the artifacts `explain` needs; return the model path."""
    split_rows = split_training(training)
    [classifier] = fit_on_train_split(split_rows, settings)
    with Output(training.sparkSession, output).publish() as version:
        save_explainable_model(
            classifier, part(split_rows, TRAIN), f"{version.path}/{MODEL_DIR}"
        )
    return f"{version.path}/{MODEL_DIR}"


def explain(scoring: DataFrame, model_path: str, output: str) -> DataFrame:
    """Publish the predicted probability and per-feature contributions for each scoring row."""
    spark = scoring.sparkSession
    explainer = Explainer.load(spark, model_path)
    metadata = {
        "model": resolve_latest_path(spark, model_path),
        "order": explainer.classifier.preprocessor.predictors,
    }
    with Output(spark, output).publish(**metadata) as version:
        return written(
            explainer.explain(scoring, s.PAIR_COLUMNS),
            f"{version.path}/{EXPLANATIONS_FILE}",
        )

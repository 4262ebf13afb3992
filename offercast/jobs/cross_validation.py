"""Cross-validate the preprocessing and classifier as a single pipeline.

The grid search fits its preprocessing once, before splitting into folds. This job refits it per
fold, so nothing leaks from the held-out rows, not even means or category levels.
"""

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from offercast import schemas as s
from offercast.jobs.scoring import PREDICTIONS
from offercast.ml.classifier import max_concurrent_models
from offercast.ml.stages import MacroF1Evaluator, build_pipeline
from offercast.ml.trees import Boosted, ModelSettings
from offercast.operators.sampling import FOLD, class_counts, stratified_folds
from offercast.plans.features import filter_known_labels
from offercast.plans.modelling import infer_column_roles
from offercast.runtime import run_in_parallel, scratch_scope, stage, written
from offercast.sources.outputs import Output


@scratch_scope()
def cross_validate(
    training: DataFrame,
    output: str,
    settings: ModelSettings = Boosted(),
    n_folds: int = 3,
) -> DataFrame:
    """Return out-of-fold predictions for every labelled row of a stored training table.

    Publishes the predictions and each fold's `PipelineModel` (`fold_<n>`) as one version of `output`.
    Each row includes its model's `n_fit` (training rows), `n_features`, `income_mean` and `fold_f1`.
    """
    spark = training.sparkSession
    pipeline = build_pipeline(infer_column_roles(training), settings)
    folds_df = stratified_folds(
        filter_known_labels(training), s.LABEL, s.LINE_NO, n_folds
    )
    fold_sizes = class_counts(folds_df, FOLD)

    def fit_and_predict_fold(fold: int, output_dir: str) -> DataFrame:
        pipeline.fit(folds_df.filter(col(FOLD) != fold)).save(
            f"{output_dir}/fold_{fold}"
        )
        model = PipelineModel.load(f"{output_dir}/fold_{fold}")
        preprocessor = model.stages[0].learned
        fold_predictions = model.transform(folds_df.filter(col(FOLD) == fold)).select(
            s.LINE_NO,
            s.LABEL,
            FOLD,
            lit(sum(fold_sizes.values()) - fold_sizes.get(fold, 0))
            .cast("bigint")
            .alias("n_fit"),
            lit(preprocessor.width).cast("bigint").alias("n_features"),
            lit(preprocessor.scaler.means[s.INCOME]).alias("income_mean"),
            vector_to_array(s.PROBABILITY)[1].alias(s.PROBABILITY),
            col(s.PREDICTION).cast("bigint"),
        )
        fold_predictions = stage(fold_predictions, "fold")
        fold_f1 = MacroF1Evaluator(labelCol=s.LABEL).evaluate(fold_predictions)
        return fold_predictions.withColumn("fold_f1", lit(fold_f1))

    with Output(spark, output).publish() as version:
        fold_tasks = [
            partial(fit_and_predict_fold, fold, version.path) for fold in range(n_folds)
        ]
        workers = max_concurrent_models(
            spark, [settings], max(1, sum(fold_sizes.values()))
        )
        predictions = reduce(
            DataFrame.union, run_in_parallel(spark, *fold_tasks, workers=workers)
        )
        return written(predictions, f"{version.path}/{PREDICTIONS}")

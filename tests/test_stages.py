"""Tests for using the custom stages in MLlib pipelines and model selection."""

from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit

from offercast import schemas as s
from offercast import short_runs
from offercast.errors import DataError, InputError
from offercast.ml import stages
from offercast.ml.classifier import build_training_set
from offercast.ml.trees import QUICK_SETTINGS
from offercast.plans.features import FeatureTables
from offercast.plans.modelling import infer_column_roles, part, split_training
from offercast.sources.book import Book
from tests.support import make_df, macro_f1, rows
from tests.test_models import FOREST, ROLES, make_training_df


def test_custom_stages_compose_with_mllib_stages(spark, tmp_path):
    pipeline_stages = [
        stages.MostFrequentImputer(inputCols=["x", "word"]),
        stages.PopulationScaler(inputCols=["noise", "x"]),
        stages.CategoryEncoder(inputCols=["word"], outputCol="slots"),
        VectorAssembler(inputCols=["noise", "x", "slots"], outputCol="features"),
        LogisticRegression(labelCol="outcome", maxIter=5),
    ]
    Pipeline(stages=pipeline_stages).save(f"{tmp_path}/unfitted")
    Pipeline.load(f"{tmp_path}/unfitted").fit(make_training_df(spark, 1)).save(
        f"{tmp_path}/fitted"
    )
    loaded = PipelineModel.load(f"{tmp_path}/fitted")
    test_df = make_training_df(spark, 2)
    actual = sorted(
        loaded.transform(test_df).select("key", "features", "outcome").collect()
    )
    assert (
        stages.MacroF1Evaluator(labelCol="outcome").evaluate(loaded.transform(test_df))
        > 0.85
    )

    preprocessor = replace(ROLES, logged=[]).fit_preprocessor(
        make_training_df(spark, 1)
    )
    for row, (_, expected) in zip(
        actual, rows(preprocessor.transform(test_df, ["key"])), strict=True
    ):
        assert list(row.features.toArray()) == pytest.approx(expected)
    with pytest.raises(InputError, match="word"):
        loaded.transform(test_df.drop("word"))


def test_reloaded_pipeline_matches_saved_model_scores(spark, sample, tmp_path):
    training_df, scoring_df = FeatureTables.build(Book(spark, sample)).staged()
    pipeline = stages.build_pipeline(
        infer_column_roles(training_df), QUICK_SETTINGS["boosted"]
    )
    pipeline.fit(part(split_training(training_df), "train")).save(f"{tmp_path}/unit")
    loaded = PipelineModel.load(f"{tmp_path}/unit")
    scored_df = loaded.transform(scoring_df)
    actual_df = scored_df.select(
        *s.PAIR_COLUMNS, vector_to_array("probability")[1], "prediction"
    )
    assert rows(actual_df) == rows(short_runs.saved_model_scoring(spark, sample))
    assert rows(scored_df.select(scoring_df.columns)) == rows(scoring_df)
    assert loaded.stages[1].settings() == QUICK_SETTINGS["boosted"]


def test_forest_stage_matches_directly_trained_forest(spark, tmp_path):
    stages.build_pipeline(ROLES, FOREST).fit(make_training_df(spark, 1)).save(
        f"{tmp_path}/unit"
    )
    scored_df = PipelineModel.load(f"{tmp_path}/unit").transform(
        make_training_df(spark, 2)
    )
    baseline = build_training_set(make_training_df(spark, 1), ROLES).fit(FOREST)
    actual_df = scored_df.select("key", vector_to_array("probability")[1], "prediction")
    assert rows(actual_df) == rows(
        baseline.predict(make_training_df(spark, 2), ["key"])
    )
    auc_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="outcome"
    )
    assert auc_evaluator.evaluate(scored_df) > 0.9


def test_macro_f1_evaluator_weights_classes_equally(spark):
    pairs = [(0, 0)] * 8 + [(0, 1), (1, 0), (1, 1)]
    df = make_df(spark, "label bigint, prediction bigint", pairs)
    assert stages.MacroF1Evaluator().evaluate(df) == pytest.approx(macro_f1(pairs))
    with pytest.raises(DataError, match="no row"):
        stages.MacroF1Evaluator().evaluate(df.filter("label > 1"))


def test_classifier_rejects_non_binary_labels(spark):
    df = spark.range(3).select(col("id").alias("label"), lit(0).alias("features"))
    with pytest.raises(DataError, match="must be 0 or 1"):
        stages.BoostedClassifier().fit(df)

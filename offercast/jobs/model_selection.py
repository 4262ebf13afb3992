"""Tuning any `pyspark.ml` classifier behind the library's preprocessing, by MLlib's own search.

This is the way to try a model that the library does not have, such as a linear baseline. The split,
the folds and the score are those of `training.search_grid`, so the two can be compared. Unlike it,
this learns the preprocessing anew in every fold, and keeps no record to resume from.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import product

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offercast import schemas as s
from offercast.errors import InputError
from offercast.jobs.training import CANDIDATES, MODEL, N_FOLDS, REPORTS
from offercast.ml.stages import MacroF1Evaluator, assembler_for
from offercast.operators.metrics import classification_report
from offercast.operators.sampling import FOLD, SPLIT, TRAIN, stratified_folds
from offercast.plans.modelling import column_roles, part, split_training
from offercast.runtime import checkpoint, scratch_scope, small_table, stage, written
from offercast.sources.book import write_table
from offercast.sources.outputs import Output

LINEAR_GRID = {"regParam": (0.001, 0.03, 1.0)}

_TYPES = {bool: "boolean", int: "bigint", float: "double", str: "string"}


class _SharedPreprocessing(Pipeline):
    """An assembler and a classifier. A fold is preprocessed once for all of the candidates."""

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, PipelineModel]]:
        assembler, classifier = self.getStages()
        learned = assembler.fit(dataset)
        named = [
            value
            for one in paramMaps
            for value in classifier.extractParamMap(one).values()
        ]
        unused = [name for name in learned.learned.predictors if name not in named]
        vectors = checkpoint(learned.transform(dataset).drop(*unused))
        fits = classifier.fitMultiple(vectors, paramMaps)
        # Several threads draw from the result at once, which a generator would refuse.
        return map(lambda fit: (fit[0], PipelineModel([learned, fit[1]])), fits)


@scratch_scope()
def select_model(
    training: DataFrame,
    output: str,
    classifier: Estimator,
    grid: Mapping[str, Sequence],
    parallelism: int = 3,
) -> DataFrame:
    """Cross-validate every combination of `grid`, whose keys name the classifier's Params.

    One version of `output` gets the best as a `PipelineModel`, its validation and test reports, and
    the table that is returned: the settings, `mean_f1`, `std_f1` over the folds, and `is_best`. Of
    equally good candidates the first is best. `parallelism` models share the heap at a time.
    """
    if unknown := [
        name for name in grid if not classifier.hasParam(name) or not grid[name]
    ]:
        raise InputError(
            f"{type(classifier).__name__} cannot be tuned by {', '.join(unknown)}"
        )
    split_rows = split_training(training)
    roles = column_roles(split_rows)
    columns = {"labelCol": roles.label, "keyCol": roles.key}
    classifier = classifier.copy(
        {
            classifier.getParam(n): column
            for n, column in columns.items()
            if classifier.hasParam(n)
        }
    )
    params = [classifier.getParam(name) for name in grid]
    candidates = list(
        product(*[map(param.typeConverter, grid[param.name]) for param in params])
    )
    tuned = CrossValidator(
        estimator=_SharedPreprocessing(stages=[assembler_for(roles), classifier]),
        estimatorParamMaps=[dict(zip(params, values)) for values in candidates],
        evaluator=MacroF1Evaluator(labelCol=s.LABEL),
        numFolds=N_FOLDS,
        foldCol=FOLD,
        parallelism=parallelism,
    ).fit(
        stage(
            stratified_folds(part(split_rows, TRAIN), s.LABEL, s.LINE, N_FOLDS), "folds"
        )
    )

    best = tuned.avgMetrics.index(max(tuned.avgMetrics))
    scores = enumerate(zip(candidates, tuned.avgMetrics, tuned.stdMetrics))
    rows = [
        (*values, mean, spread, number == best)
        for number, (values, mean, spread) in scores
    ]
    schema = {name: _TYPES[type(value)] for name, value in zip(grid, candidates[0])}
    schema |= {"mean_f1": "double", "std_f1": "double", "is_best": "boolean"}
    with Output(training.sparkSession, output).publish() as version:
        tuned.bestModel.save(f"{version.path}/{MODEL}")
        held_out = tuned.bestModel.transform(split_rows.filter(col(SPLIT) != TRAIN))
        reports = classification_report(
            held_out, s.LABEL, s.PREDICTION, [SPLIT], both_classes=True
        )
        write_table(reports, f"{version.path}/{REPORTS}")
        table = small_table(training.sparkSession, rows, schema).coalesce(1)
        return written(table, f"{version.path}/{CANDIDATES}")

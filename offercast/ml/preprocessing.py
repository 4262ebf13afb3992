"""Imputation, scaling and encoding, fitted on one DataFrame and applicable to any other.

Each step is immutable. `fit` is distributed and `transform` is row-wise, so it supports streaming
and a row's result never depends on other rows. MLlib's built-in stages differ in ways that matter
here: its imputer rejects strings, its scaler uses the sample standard deviation, and its indexer
holds every category on the driver. `offercast.ml.stages` wraps these steps as Pipeline stages.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, lit, when
from pyspark.sql.pandas.types import to_arrow_type

from offercast.errors import DataError, require_columns
from offercast.functions.scalars import collection_literal, log1p_or_zero, number
from offercast.ml.vocabulary import VOCABULARY_SCHEMA, OneHot
from offercast.operators.profiles import compute_column_modes, profile_columns, tally
from offercast.operators.statistics import Moments, compute_column_moments
from offercast.runtime import (
    run_in_parallel,
    scratch_scope,
    create_small_dataframe,
    stage,
)
from offercast.schemas import to_ddl
from offercast.sources import files

SCALED, ONE_HOT, LOG = "scaled", "one_hot", "log"
FEATURE_DICTIONARY_SCHEMA = {
    "slot_no": "bigint",
    "block": "string",
    "predictor": "string",
    "category": "string",
    "n_rows": "bigint",
    "fill_text": "string",
    "fill_number": "double",
    "n_imputed": "bigint",
    "mean_value": "double",
    "scale_value": "double",
}

_PRECISION_BITS = 38


def sparse_vector(
    name: str, size: int, entries: Sequence[tuple[Column, Column]]
) -> Column:
    """Build a sparse MLlib vector from ascending (index, value) `entries`, skipping null indices.

    VectorAssembler adds metadata for every feature to the query plan, which limits the vector size.
    Vectors are instead assembled in Arrow batches, which preserves full double precision.
    """
    fields = to_arrow_type(VectorUDT.sqlType()).fields

    @arrow_udf(VectorUDT())
    def assemble(indices: pa.Array, values: pa.Array) -> pa.Array:
        is_valid = indices.flatten().is_valid()
        n_rows = len(indices)
        n_valid_before = np.append(0, is_valid.to_numpy(zero_copy_only=False).cumsum())
        offsets = n_valid_before[
            np.append(0, indices.value_lengths().to_numpy().cumsum())
        ]
        lists = [
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), array.flatten().filter(is_valid)
            )
            for array in (indices, values)
        ]
        headers = np.zeros(n_rows, np.int8), np.full(n_rows, size, np.int32)
        arrays = [
            arr.cast(f.type)
            for arr, f in zip([*map(pa.array, headers), *lists], fields)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    indices = F.array(*[index.cast("int") for index, _ in entries])
    values = F.array(*[value.cast("double") for _, value in entries])
    return assemble(indices, values).alias(
        name, metadata={"ml_attr": {"num_attrs": size}}
    )


class _JsonPersistable:
    """Mixin that saves and loads fitted state as a JSON file."""

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        return cls(**files.read_json(spark, path))


@dataclass(frozen=True)
class ModeImputer(_JsonPersistable):
    """Imputes missing numeric and string values with each column's mode in the training data."""

    modes: Mapping[str, str | float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "ModeImputer":
        return cls.from_modes(compute_column_modes(df, columns))

    @classmethod
    def from_modes(cls, modes: Mapping[str, str | float | None]) -> "ModeImputer":
        if empty_cols := [name for name, mode in modes.items() if mode is None]:
            raise DataError(
                f"the fitting rows hold no value of {', '.join(empty_cols)}"
            )
        return cls(modes)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.fillna(dict(self.modes))


@dataclass(frozen=True)
class Standardizer(_JsonPersistable):
    """Subtracts the mean and divides by the population standard deviation, or by 1 if it is 0."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        return cls.from_moments(compute_column_moments(df, columns))

    @classmethod
    def from_moments(cls, moments: Mapping[str, Moments]) -> "Standardizer":
        means, deviations = {}, {}
        for name, stats in moments.items():
            # Detect constant columns by min == max, since the variance may have rounding error.
            is_constant = stats.low == stats.high
            means[name] = stats.low if is_constant else stats.mean
            deviations[name] = 1.0 if is_constant else math.sqrt(stats.variance) or 1.0
        return cls(means, deviations)

    def settled(self) -> "Standardizer":
        """Return a copy with the low-order bits, which depend on summation order, rounded off.

        Trees compare scaled values with thresholds, so those bits could change a model.
        """

        def quantize(statistics: Mapping[str, float | None]) -> dict:
            return {
                name: value and value - math.remainder(value, steps[name])
                for name, value in statistics.items()
            }

        steps = {
            n: 2.0 ** (math.frexp(d)[1] - _PRECISION_BITS)
            for n, d in self.deviations.items()
        }
        return Standardizer(quantize(self.means), quantize(self.deviations))

    def scaled(self) -> dict[str, Column]:
        return {
            name: (number(name) - lit(mean)) / self.deviations[name]
            for name, mean in self.means.items()
        }

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.scaled())


@dataclass(frozen=True)
class Preprocessor:
    """Builds a feature vector from predictors: scaled, one-hot, then unscaled log features.

    Persisted as its `dictionary`. `n_imputed` counts each predictor's missing training values.
    """

    imputer: ModeImputer
    scaler: Standardizer
    encoder: OneHot
    logged: list[str]
    n_imputed: Mapping[str, int]

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        logged: Sequence[str],
    ) -> "Preprocessor":
        """Fit the imputer, scaler and encoder, with statistics that reflect the imputed data.

        All three share one scan of `df`, plus a recount for any modes it leaves unresolved.
        Imputation adds no categories, and its effect on the moments is derived from the counts.
        """
        columns = list(dict.fromkeys([*categorical, *numeric, *logged]))
        counts_df = stage(tally(df, columns), "tally")
        profile, encoder = run_in_parallel(
            df.sparkSession,
            partial(profile_columns, df, columns, counts_df),
            partial(OneHot.from_tally, counts_df, categorical),
        )
        input_cols = [*numeric, *categorical, *logged]
        imputer = ModeImputer.from_modes(
            {name: profile.modes[name] for name in input_cols}
        )
        moments = {
            name: profile.moments[name].filled_with(imputer.modes[name])
            for name in numeric
        }
        is_mode = F.col("category") == _lookup_by_predictor(
            imputer.modes, categorical, "string"
        )
        n_imputed = when(
            is_mode, _lookup_by_predictor(profile.n_missing, categorical, "bigint")
        )
        table = encoder.table.withColumn(
            "n_rows", F.col("n_rows") + n_imputed.otherwise(0)
        )
        scaler = Standardizer.from_moments(moments)
        return cls(
            imputer,
            scaler,
            replace(encoder, table=table),
            list(logged),
            profile.n_missing,
        )

    def settled(self) -> "Preprocessor":
        return replace(self, scaler=self.scaler.settled())

    @property
    def predictors(self) -> list[str]:
        return sorted(self.imputer.modes)

    @property
    def width(self) -> int:
        return len(self.scaler.means) + self.encoder.width + len(self.logged)

    def sources(self, indices: Sequence[int] | None = None) -> list[str]:
        """Return the source predictor for each feature index, defaulting to all features."""
        names = [*self.scaler.means, *self.encoder.sizes, *self.logged]
        sizes = [1] * len(self.scaler.means) + [*self.encoder.sizes.values()]
        end_offsets = list(accumulate(sizes + [1] * len(self.logged)))
        selected_indices = range(self.width) if indices is None else indices
        return [names[bisect_right(end_offsets, index)] for index in selected_indices]

    def dictionary(self) -> DataFrame:
        """Return the fitted state as one `FEATURE_DICTIONARY_SCHEMA` row per feature.

        Each row has its `block`, `predictor` and that predictor's fill value. Scaled features also
        have a mean and scale, and one-hot features have a `category` and its row count.
        """
        means = self.scaler.means
        scales = self.scaler.deviations
        modes = self.imputer.modes

        def make_row(index: int, block: str, name: str, mean=None, scale=None) -> tuple:
            imputation_fields = None, modes[name], self.n_imputed[name]
            return index, block, name, None, None, *imputation_fields, mean, scale

        log_offset = self.width - len(self.logged)
        rows = [
            make_row(i, SCALED, col, means[col], scales[col])
            for i, col in enumerate(means)
        ]
        rows += [make_row(i, LOG, col) for i, col in enumerate(self.logged, log_offset)]
        one_hot_df = self.encoder.table.withColumns(
            {
                "slot_no": F.col("slot_no") + len(means),
                "block": lit(ONE_HOT),
                "fill_text": _lookup_by_predictor(modes, self.encoder.sizes, "string"),
                "n_imputed": _lookup_by_predictor(
                    self.n_imputed, self.encoder.sizes, "bigint"
                ),
            }
        )
        numeric_df = create_small_dataframe(
            one_hot_df.sparkSession, rows, FEATURE_DICTIONARY_SCHEMA
        ).coalesce(1)
        return numeric_df.unionByName(one_hot_df, allowMissingColumns=True)

    @classmethod
    def from_dictionary(cls, dictionary: DataFrame) -> "Preprocessor":
        """Rebuild a preprocessor from a feature `dictionary` without collecting its categories."""
        group_cols = [
            name
            for name in FEATURE_DICTIONARY_SCHEMA
            if name not in ("slot_no", "category", "n_rows")
        ]
        rows = (
            dictionary.groupBy(group_cols)
            .agg(F.min("slot_no").alias("slot_no"))
            .collect()
        )
        rows.sort(key=lambda row: row.slot_no)
        scaled, one_hot, logged = (
            {row.predictor: row for row in rows if row.block == block}
            for block in (SCALED, ONE_HOT, LOG)
        )
        modes = {
            r.predictor: r.fill_number if r.fill_text is None else r.fill_text
            for r in rows
        }
        means = {name: row.mean_value for name, row in scaled.items()}
        scales = {name: row.scale_value for name, row in scaled.items()}
        one_hot_df = dictionary.where(F.col("block") == ONE_HOT).select(
            *VOCABULARY_SCHEMA
        )
        table = one_hot_df.withColumn("slot_no", F.col("slot_no") - len(scaled))
        return cls(
            ModeImputer(modes),
            Standardizer(means, scales),
            OneHot.of_table(table, list(one_hot)),
            list(logged),
            {row.predictor: row.n_imputed for row in rows},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.dictionary().write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        return cls.from_dictionary(
            spark.read.schema(to_ddl(FEATURE_DICTIONARY_SCHEMA)).parquet(path)
        )

    def transform(
        self, df: DataFrame, keep: Sequence[str], output: str = "features"
    ) -> DataFrame:
        """Return the `keep` columns and the features as an array of doubles with no null or NaN."""
        vector = concat(
            F.array(*self.scaler.scaled().values()),
            self.encoder.slots("double"),
            F.array(*map(log1p_or_zero, self.logged)),
        )
        return self._encoded(df, keep, vector.alias(output))

    def vectors(
        self, df: DataFrame, keep: Sequence[str], output: str = "features"
    ) -> DataFrame:
        """Like `transform`, but return the features as sparse MLlib vectors."""
        scaled = self.scaler.scaled().values()
        log_offset = self.width - len(self.logged)
        entries = [
            *[(lit(i), value) for i, value in enumerate(scaled)],
            *[
                (F.col(name) + len(scaled), lit(1.0))
                for name in self.encoder.slot_columns
            ],
            *[
                (lit(i), log1p_or_zero(name))
                for i, name in enumerate(self.logged, log_offset)
            ],
        ]
        return self._encoded(df, keep, sparse_vector(output, self.width, entries))

    def _encoded(self, df: DataFrame, keep: Sequence[str], vector: Column) -> DataFrame:
        """Select `keep` and `vector`, aliasing passthrough columns so they are not imputed."""
        require_columns(df.columns, self.predictors, "the table to encode")
        aliases = {f"_kept_{i}": name for i, name in enumerate(keep)}
        inputs = df.select(
            *[F.col(n).alias(tmp) for tmp, n in aliases.items()], *self.predictors
        )
        indexed_df = self.encoder.indexed(self.imputer.transform(inputs))
        return indexed_df.select(
            *[F.col(tmp).alias(name) for tmp, name in aliases.items()], vector
        )


def _lookup_by_predictor(values: Mapping, names: Sequence[str], dtype: str) -> Column:
    """Look up the row's `predictor` in `values`, restricted to the keys in `names`."""
    lookup = collection_literal(
        {name: values[name] for name in names}, f"map<string, {dtype}>"
    )
    return lookup[F.col("predictor")]

"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = (
    "version digest site line lines number removed carried spans start end anchor copies count"
    " chunk fingerprint score predicted label quality partition offset length ids tile leader"
    " component_id keep_id matches n_tokens lang_pred item_id _salt dotted.name"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12 34 !!",
    "a\x00b",
    "日本語のテキスト 😀",
    "é" * 300,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text`, string `extra_columns` and `CONFLICTING_COLUMNS`."""
    schema = ", ".join(
        ["doc_id bigint", "text string", *[f"{name} string" for name in extra_columns]]
    )
    conflicting_columns = [lit(-1).alias(name) for name in CONFLICTING_COLUMNS]
    return make_df(spark, schema, rows).select("*", *conflicting_columns)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    syllables = "ta re mi son ku lo ven di pra che mun ol".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count)).capitalize() + "."

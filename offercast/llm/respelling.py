"""Normalize spelling using the canonical forms found by `spelling.spelling_variants`.

The variants table grows with the corpus, so it is not broadcast. Instead, each distinct text is
joined to the few entries for its own words. A `Sieve` filters out nearly all other words before
the shuffle.
"""

import re
import string
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, map_from_entries, struct

from offercast.errors import require_columns
from offercast.llm.arrays import decode_strings
from offercast.llm.spelling import LATIN_1_LETTERS, extract_word_occurrences
from offercast.llm.tasks import (
    Columns,
    select_id_and_text,
    map_blocks,
    stored,
    with_version,
)
from offercast.operators.sieve import Sieve
from offercast.operators.skew import salted_join
from offercast.runtime import stage

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def respell(
    docs: DataFrame, variants: DataFrame, letters: str = LATIN_1_LETTERS
) -> DataFrame:
    """Replace each variant `word` with its `root`, returning `doc_id`, `text` and `n_respelled`.

    Texts are tokenized as in `extract_word_occurrences`. Replacements preserve an initial capital
    or all caps (ASCII letters only); all other text is unchanged. A rare but correct word can be a
    variant of a frequent one, so filter `variants` first if that matters.

    Null texts become empty strings, duplicate rows are each rewritten, and rows with a null id are
    dropped. Variants containing a null are ignored. If a word has several roots, the first in code
    point order is used.
    """
    require_columns(variants.columns, ["word", "root"], "the table of variants")
    word_pattern = re.compile(f"[{letters}]+")

    def respell_batch(batch: pa.RecordBatch) -> Columns:
        rows = zip(decode_strings(batch["text"]), batch["roots"].to_pylist())
        respelled = [
            _normalize_spelling(text, word_pattern, dict(roots or ()))
            for text, roots in rows
        ]
        return batch["doc_id"], *zip(*respelled)

    texts = with_version(select_id_and_text(docs))
    texts_with_roots = salted_join(
        texts, _roots_by_text(texts, variants, letters), ["version"]
    )
    return map_blocks(
        texts_with_roots,
        respell_batch,
        "doc_id bigint, text string, n_respelled bigint",
    )


@stored
def _roots_by_text(texts: DataFrame, variants: DataFrame, letters: str) -> DataFrame:
    """Build a word-to-root map for each `version`. Version collisions only add unused entries."""
    roots = (
        variants.filter("word != root").groupBy("word").agg(F.min("root").alias("root"))
    )
    roots = stage(roots, "roots")
    words = extract_word_occurrences(
        texts.selectExpr("version AS doc_id", "text"), letters
    )
    candidates = Sieve.of(roots, "word").sift(words.toDF("version", "word")).distinct()
    matches = salted_join(stage(candidates, "suspects"), roots, ["word"], "inner")
    entries = collect_list(struct("word", "root"))
    return matches.groupBy("version").agg(map_from_entries(entries).alias("roots"))


def _normalize_spelling(
    text: str, word_pattern: re.Pattern, roots: Mapping[str, str]
) -> tuple[str, int]:
    parts, last_end = [], 0
    for match in word_pattern.finditer(text if roots else ""):
        if (root := roots.get(match[0].translate(_TO_LOWER))) is not None:
            parts += [text[last_end : match.start()], _match_case(match[0], root)]
            last_end = match.end()
    return "".join([*parts, text[last_end:]]), len(parts) // 2


def _match_case(word: str, root: str) -> str:
    if word.isupper():
        return root.translate(_TO_UPPER)
    return root[:1].translate(_TO_UPPER) + root[1:] if word[0].isupper() else root

"""Queries that run each operator with its production settings on the tables in a folder.

The folder contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`), `labels.parquet`
(`doc_id`, `quality`), `benchmark.parquet` (`item_id`, `text`) and `embeddings.parquet` (`vec_id`,
`embedding`).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from offercast.errors import InputError
from offercast.llm import spelling
from offercast.llm.decontamination import flag_contaminated
from offercast.llm.exact_dedup import find_exact_duplicates
from offercast.llm.jaccard_join import find_near_duplicates
from offercast.llm.language import fit_language_model
from offercast.llm.licenses import scan_licenses
from offercast.llm.line_dedup import remove_boilerplate
from offercast.llm.packing import pack_documents
from offercast.llm.personal_data import (
    BASE_KINDS,
    detect_pii,
    fit_tagger_on_synthetic_data,
)
from offercast.llm.quality import score_quality
from offercast.llm.substring_dedup import remove_duplicate_substrings
from offercast.llm.token_counts import count_tokens
from offercast.llm.whitening import quantise_embeddings, compute_whitened_components

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path under `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document and their positions."""
    return scan_licenses(read_table(spark, folder, "documents"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of each document, holding out a third of the labels for testing."""
    is_held_out = _in_fold(1, 3)
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out)
    scores = score_quality(read_table(spark, folder, "documents"), train_labels)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and measure its longest prefix within `TOKEN_LIMIT`."""
    docs = read_table(spark, folder, "documents")
    truncation = col("truncations")[0]
    return count_tokens(
        docs, resolve_tokenizer_path(tokenizer_dir), [TOKEN_LIMIT]
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        truncation["n_chars"].alias("chars_within_limit"),
        truncation["n_tokens"].alias("tokens_within_limit"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains benchmark items and list the matching items."""
    docs = read_table(spark, folder, "documents")
    return flag_contaminated(docs, read_table(spark, folder, "benchmark"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    groups = find_exact_duplicates(
        read_table(spark, folder, "documents"), carry=sha2("text", 256)
    )
    return groups.withColumnRenamed("carried", "text_sha256")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Strip each document of boilerplate lines that appear in ten or more sources."""
    cleaned = remove_boilerplate(read_table(spark, folder, "documents"))
    n_removed = size("removed_lines").cast("bigint").alias("n_removed")
    return cleaned.select("doc_id", "text", "n_lines", n_removed)


def packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return each piece's position and checksum."""
    docs = read_table(spark, folder, "documents")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for testing."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, 4)
    predictions = fit_language_model(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and return per-document statistics."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, folder, "documents"), min_length=200
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each long, frequent word to the canonical form it may be a misspelling of."""
    occurrences = spelling.extract_word_occurrences(
        read_table(spark, folder, "documents")
    )
    return spelling.spelling_variants(occurrences)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the rule-based spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    docs = read_table(spark, folder, "documents")
    base_spans = F.filter("spans", lambda s: s["base"])
    return detect_pii(docs, fit_tagger_on_synthetic_data(docs)).select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Project each embedding onto the first 32 principal components, scaled to unit variance."""
    return compute_whitened_components(
        quantise_embeddings(read_table(spark, folder, "embeddings"))
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

FOLDER contains the `documents`, `labels` and `benchmark` tables. Each stage takes the session, the
previous stage's output and that folder. All stages except the last preserve their input columns,
including any extra ones. Every stage drops rows with a null `doc_id`, treats null text as empty,
and returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from offercast.llm.decontamination import MIN_ITEM_WORDS, benchmark_matches
from offercast.llm.jaccard_join import find_near_duplicates
from offercast.llm.line_dedup import remove_boilerplate
from offercast.llm.packing import pack_documents
from offercast.llm.quality import score_quality
from offercast.llm.queries import SEQUENCE_TOKENS, read_table, resolve_tokenizer_path
from offercast.llm.tasks import deduplicate_rows, materialize_step
from offercast.runtime import stage
from offercast.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on `labels`.

    Nothing is rejected without labels. If a row is rejected, all rows with its id are dropped.
    """
    scores = score_quality(docs, read_table(spark, sf_dir, "labels"))
    return _drop_rejected(docs, scores.filter("predicted = 0"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and drop rows left blank as a result.

    The first document containing such a line keeps it, so widely mirrored text is not lost.
    `n_chars` is recomputed for modified rows. Other rows pass through, even with null or empty text.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    row = struct(*map(_quoted_col, passthrough_cols)).alias("row")
    passthrough = struct(row, col("text").isNull().alias("no_text"))
    cleaned_df = remove_boilerplate(docs, keep_first=True, carry=passthrough)
    is_modified = size("removed_lines") > 0
    columns = {name: col("carried.row")[name] for name in passthrough_cols}
    columns["text"] = when(~col("carried.no_text"), col("text"))
    if "n_chars" in columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_modified, n_chars).otherwise(columns["n_chars"])
    filtered_df = cleaned_df.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.select(*[columns[name].alias(name) for name in docs.columns])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each cluster of exact or near duplicates.

    Texts with no words are not clustered and are retained. Rows sharing an id are kept or dropped
    together, based on whichever of their texts has the lowest SHA-256.
    """
    clusters = find_near_duplicates(docs, shingle_words=5, threshold=0.8)
    return _drop_rejected(
        deduplicate_rows(docs), clusters.filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item, along with all rows sharing their id.

    Items shorter than `MIN_ITEM_WORDS` words are ignored because they can match by chance.
    """
    matches = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return _drop_rejected(docs, matches.filter(col("item_words") >= MIN_ITEM_WORDS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return the segments with their token ids and a checksum."""
    segments = pack_documents(docs, resolve_tokenizer_path(), SEQUENCE_TOKENS)
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to `documents`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = materialize_step(spark, name, partial(stage_fn, spark, docs, sf_dir))
    return docs


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join on the rejected ids, staged first so Spark can size and broadcast a small set."""
    rejected_ids = stage(rejected_df.select("doc_id"), "rejected")
    retained_df = docs.filter(col("doc_id").isNotNull()).join(
        rejected_ids, "doc_id", "left_anti"
    )
    return retained_df.select(*map(_quoted_col, docs.columns))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()

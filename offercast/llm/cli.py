"""Run a corpus operator, or fit a model once and score other corpora with it."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from offercast.errors import DataError, InputError
from offercast.llm import queries, respelling
from offercast.llm.language import LanguageModel, fit_language_model
from offercast.llm.personal_data import (
    detect_pii,
    fit_tagger,
    fit_tagger_on_synthetic_data,
)
from offercast.llm.quality import (
    QualityModel,
    compute_document_statistics,
    fit_quality_model,
)
from offercast.llm.queries import read_table
from offercast.llm.saved_models import load_model, save_model
from offercast.llm.skip_chain import Tagger
from offercast.llm.span_grades import evaluate_spans
from offercast.llm.whitening import Whitener, fit_whitener, quantise_embeddings
from offercast.session import build_session
from offercast.sources import files

OPERATORS = {
    query.__name__: query
    for query in (
        queries.license_scan,
        queries.quality_classifier,
        queries.token_counts,
        queries.decontamination,
        queries.exact_dedup,
        queries.line_dedup,
        queries.packing,
        queries.language_id,
        queries.suffix_array_dedup,
        queries.jaccard_join,
        queries.spelling_variants,
        queries.personal_data,
        queries.embedding_whitening,
    )
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Apply one operator with its production settings, and write its result."""
    OPERATORS[args.operator](spark, args.input).write.parquet(args.output)


def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on the documents, or a whitening on the embeddings, and save it."""
    read_input = partial(read_table, spark, args.input)
    match args.kind:
        case "quality":
            model = fit_quality_model(
                compute_document_statistics(read_input("documents")),
                read_input("labels"),
            )
        case "language":
            model = fit_language_model(read_input("documents"))
        case "personal_data":
            docs = read_input("documents")
            model = (
                fit_tagger(docs)
                if "spans" in docs.columns
                else fit_tagger_on_synthetic_data(docs)
            )
        case "whitening":
            model = fit_whitener(quantise_embeddings(read_input("embeddings")))
    save_model(spark, model, args.output)


def score(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to every document or embedding. This needs no labels."""
    read_input = partial(read_table, spark, args.input)
    match model := load_model(spark, args.model):
        case QualityModel():
            result = model.score(compute_document_statistics(read_input("documents")))
        case LanguageModel():
            result = model.predict(read_input("documents"))
        case Tagger():
            result = detect_pii(read_input("documents"), model, masked=True)
        case Whitener():
            result = model.transform(quantise_embeddings(read_input("embeddings")))
    result.write.parquet(args.output)


def grade(spark: SparkSession, args: Namespace) -> None:
    """Write a saved tagger's precision and recall on documents with labelled spans."""
    if not isinstance(tagger := load_model(spark, args.model), Tagger):
        raise InputError(f"{args.model} is no tagger of personal data")
    docs = read_table(spark, args.input, "documents")
    evaluate_spans(detect_pii(docs, tagger), docs).write.parquet(args.output)


def respell(spark: SparkSession, args: Namespace) -> None:
    """Write the documents with every spelling variant in its usual form."""
    docs = read_table(spark, args.input, "documents")
    variants = spark.read.parquet(args.variants)
    respelling.respell(docs, variants).write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="offercast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_name, arg_options in (
        (run, "operator", {"choices": list(OPERATORS)}),
        (
            fit,
            "kind",
            {"choices": ["quality", "language", "personal_data", "whitening"]},
        ),
        (score, "--model", {"required": True, "help": "the file that `fit` wrote"}),
        (
            grade,
            "--model",
            {"required": True, "help": "the file that `fit personal_data` wrote"},
        ),
        (
            respell,
            "--variants",
            {"required": True, "help": "what `run spelling_variants` wrote"},
        ),
    ):
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(arg_name, **arg_options)
        subparser.add_argument(
            "--input", required=True, help="the folder of the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a path that does not exist yet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its output path."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if files.exists(spark, args.output):
            raise InputError(f"{args.output} exists already")
        args.command(spark, args)
    except (DataError, InputError) as error:
        sys.exit(f"offercast.llm: {error}")
    print(args.output)

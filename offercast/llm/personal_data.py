"""Detection and masking of personally identifiable information (PII).

Regular expressions with validators detect the fixed-format `BASE_KINDS`. A skip-chain conditional
random field adds context-dependent entities, such as names, addresses and secrets, and propagates
each label to other mentions in the same document. Texts are tagged without a shuffle.
"""

import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from offercast.errors import require_columns
from offercast.llm.arrays import decode_strings
from offercast.llm.planted_examples import generate_synthetic_examples
from offercast.llm.skip_chain import SkipChainGraph, Span, Tagger, train
from offercast.llm.tasks import Columns, select_id_and_text, map_blocks, spread

BASE_KINDS = ("email", "ip", "card", "phone")

# These patterns avoid backtracking over long runs, so every scan takes linear time.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Lookup table for the value of every second digit in the Luhn checksum.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean, confidence: double>>"


def detect_pii(docs: DataFrame, tagger: Tagger, masked: bool = False) -> DataFrame:
    """Return `doc_id` and the PII `spans` of each row, plus the masked `text` if `masked` is set.

    A span has a `kind`, zero-based code point offsets `start` and `end`, a `base` flag for
    rule-based matches, and a `confidence`. Base spans of different kinds may overlap; tagger spans
    never overlap another span. Spans are sorted by start, then in `BASE_KINDS` order. A token that
    is equally likely to be inside or outside a span is treated as outside. Masking replaces a span
    with its kind, e.g. [EMAIL]; overlapping spans share one mask.

    A null or empty text has no spans and is masked to an empty string. Duplicate rows are tagged
    separately.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag_texts(block: pa.RecordBatch) -> Columns:
        texts = decode_strings(block["text"])
        base_spans = [find_rule_based_spans(text) for text in texts]
        doc_spans = [[(*span, True, 1.0) for span in spans] for spans in base_spans]
        for text_idx, span, confidence in broadcast_tagger.value.spans(
            SkipChainGraph(texts, base_spans)
        ):
            doc_spans[text_idx].append((*span, False, confidence))
        for spans in doc_spans:
            spans.sort(key=lambda span: span[1])
        return (
            block["doc_id"],
            doc_spans,
            *([[*map(_mask_spans, texts, doc_spans)]] if masked else []),
        )

    schema = f"doc_id bigint, spans {_SPANS_TYPE}{', text string' if masked else ''}"
    return map_blocks(spread(select_id_and_text(docs)), tag_texts, schema)


def find_rule_based_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each base kind and drop the invalid ones."""
    spans = list(_find_emails(text))
    rules = (
        (_IP_PATTERN, _is_valid_ipv4),
        (_CARD_PATTERN, _is_valid_card),
        (_PHONE_PATTERN, _is_valid_phone),
    )
    for kind, (pattern, is_valid) in zip(BASE_KINDS[1:], rules):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain and prepend the longest local part not overlapping an earlier address."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_valid_ipv4(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_valid_card(match: str) -> bool:
    if len(match) < 12 or not 12 <= len(digits := _extract_digits(match)) <= 19:
        return False
    return (
        sum(map(int, digits[::-2]))
        + sum(_LUHN_DOUBLED_DIGITS[int(d)] for d in digits[-2::-2])
    ) % 10 == 0


def _is_valid_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _mask_spans(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def fit_tagger(
    labelled_docs: DataFrame, max_examples: int = 2000, max_chars: int = 5000
) -> Tagger:
    """Train a tagger on the `spans` column (`kind`, `start`, `end`) of labelled documents.

    Training samples one passage of up to `max_chars` from each of at most `max_examples` texts.
    Null spans are ignored. If there are no spans, the tagger adds nothing to the base kinds.
    """
    require_columns(labelled_docs.columns, ["spans"], "the table of labelled documents")

    def to_example(row: Row) -> tuple[str, list[Span]]:
        annotations = [
            (span.kind, span.start, span.end) for span in row.spans or () if span
        ]
        return row.text, [
            Span(kind, max(0, start - row.offset), end - row.offset)
            for kind, start, end in filter(lambda span: None not in span, annotations)
            if end > max(start, row.offset)
        ]

    sample = _sample_passages(labelled_docs, max_examples, max_chars, col("spans"))
    return train([to_example(row) for row in sample])


def fit_tagger_on_synthetic_data(
    docs: DataFrame, n_examples: int = 1200, max_chars: int = 600
) -> Tagger:
    """Train a tagger for an unlabelled corpus using synthetic PII.

    PII is injected into one passage of up to `max_chars` from each of at most `n_examples` texts,
    so the corpus itself supplies negative examples. The tagger detects names, addresses, account
    numbers, national telephone numbers and secrets, limited to the phrases covered by
    `generate_synthetic_examples`.
    """
    passages = [row.text for row in _sample_passages(docs, n_examples, max_chars)]
    return train(generate_synthetic_examples(passages, n_examples))


def _sample_passages(
    docs: DataFrame, n: int, max_chars: int, *extra_cols: Column
) -> list[Row]:
    """Sample up to `n` rows, each with a passage as `text` and its `offset` in the document.

    Rows and offsets are chosen by hash, so the sample does not depend on partitioning.
    """
    texts = select_id_and_text(docs, *extra_cols)
    row_hash = xxhash64("doc_id", "text")
    sampled = texts.filter(pmod(row_hash, lit(max(1, texts.count() // (2 * n)))) == 0)
    offset = pmod(
        xxhash64(row_hash), greatest(length("text") - max_chars + 1, lit(1))
    ).cast("int")
    with_offsets = sampled.withColumns({"draw": row_hash, "offset": offset})
    passages = with_offsets.withColumn(
        "text", substring("text", col("offset") + 1, lit(max_chars))
    )
    return passages.orderBy("draw").head(n)

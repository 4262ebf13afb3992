"""Licence detection using the Dice coefficient of word bigrams.

The Dice coefficient is twice the number of shared bigrams divided by the total in both texts. To
reach a threshold t, the shorter text needs at least t / (2 - t) times as many bigrams as the longer
one. Templates are sorted by size, so this length filter leaves only a few candidates per passage.

Versions of a licence have nearly identical text, so Dice similarity identifies the licence and the
version is parsed from the matched passage.
"""

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from offercast.llm.arrays import (
    HashSet,
    PlainWords,
    Ragged,
    gram_hashes,
    decode_strings,
)
from offercast.llm.license_templates import LicenseTemplate, build_default_templates
from offercast.llm.tasks import Columns, select_id_and_text, map_blocks, spread

# Templates are broadcast, so cap their total size. The defaults use about 1/30 of this limit.
MAX_TEMPLATE_CHARS = 2**23

# Each entry is a spelling variant followed by its canonical form.
_SPELLING_VARIANTS = [
    "licence license",
    "licenced licensed",
    "licences licenses",
    "https http",
]
# Maximum number of consecutive unknown bigrams allowed within a run of template bigrams.
_GAP_TOLERANCES = (0, 8)
# Minimum bigram counts for a header and a full licence. Shorter templates are notices.
_HEADER, _WHOLE = 30, 500
_VERSIONED_ID_PATTERN = re.compile(r"(.+)-(\d+\.\d+)")
_TITLE_VERSION_PATTERN = re.compile(
    r"licen[cs]e\W+version (\d+(?:\.\d+)*)", re.IGNORECASE
)
_ANY_VERSION_PATTERN = re.compile(
    r"(?:(?:version|v)\W{0,3}|(?=\d+\.\d))(\d+(?:\.\d+)*)", re.IGNORECASE
)
# A passage may end just before, or partway through, a version number that is in no template.
_TRAILING_VERSION_PATTERN = re.compile(
    r"(?:,? ?(?:version |v\.? ?)?\d+)?(?:\.\d+)*", re.IGNORECASE
)
_SCHEMA = (
    "doc_id bigint, matches"
    " array<struct<license: string, terms: string, dice: double, start: bigint, end: bigint>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each row's `doc_id`, top `license` with its `terms` and `dice`, and all `matches`.

    Texts are lowercased and stripped of punctuation. A licence is usually a small part of a
    document, so each line, paragraph and run of template bigrams is scored, as is the full text.
    Each match has a Dice score of at least `threshold` and zero-based character offsets `start`
    and `end`. Matches are ranked by shared bigrams, then Dice score, then position; any that
    overlap a higher-ranked match are dropped. Template ties go to the shorter, then the first.

    If the stated version has no template, or a notice states no version, the licence is reported
    without one (e.g. GPL) rather than mapped to a different version.

    Unmatched texts, including null and empty ones, get a null licence and no matches. Duplicate
    rows are kept. No shuffle is required.
    """
    templates = tuple(build_default_templates() if templates is None else templates)
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS:,} characters"
        )
    broadcast_templates = docs.sparkSession.sparkContext.broadcast(templates)

    def match_templates(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], _get_matcher(
            broadcast_templates.value, threshold
        ).matches(decode_strings(batch["text"]))

    top_match = get("matches", 0)
    return map_blocks(
        spread(select_id_and_text(docs)), match_templates, _SCHEMA
    ).select(
        "doc_id",
        *[top_match[name].alias(name) for name in ("license", "terms", "dice")],
        "matches",
    )


class _MatchScore(NamedTuple):
    dice: float
    shared: int
    template: LicenseTemplate


class _LicenseMatcher:
    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        self._spellings = PlainWords.of(_SPELLING_VARIANTS).hashes.rows()
        hashes = self._normal_words([template.text for template in templates]).hashes
        bigrams = [Counter(gram_hashes(words, 2).tolist()) for words in hashes.rows()]
        self._by_size = sorted(
            zip(bigrams, templates), key=lambda pair: pair[0].total()
        )
        self._sizes = np.array(
            [counts.total() for counts, _ in self._by_size], np.int64
        )
        # Split by size class: common English in full licences would blur notice boundaries.
        vocabularies = defaultdict(set)
        for counts in bigrams:
            vocabularies[bisect([_HEADER, _WHOLE], counts.total())].update(counts)
        self._wordings = [HashSet(list(vocab)) for vocab in vocabularies.values()]
        self._known = HashSet(list(set().union(*bigrams)))
        self._terms = {template.license: template.terms for template in templates}
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._least_share = self._threshold / (2 - self._threshold)
        self._best_template = lru_cache(maxsize=2**10)(self._compare)

    def _normal_words(self, texts: Sequence[str]) -> PlainWords:
        words = PlainWords.of(texts)
        for variant, canonical in self._spellings:
            words.hashes.values[words.hashes.values == variant] = canonical
        return words

    def matches(self, texts: Sequence[str]) -> list[list[tuple]]:
        words = self._normal_words(texts)
        hashes = words.hashes
        bigrams = gram_hashes(words.hashes.values, 2)
        hits = self._known.places_in(bigrams)
        hits = hits[hashes.owner_of(hits) == hashes.owner_of(hits + 1)]
        hits_by_vocab = [
            hits[vocab.places_in(bigrams[hits])] for vocab in self._wordings
        ]
        passages = np.hstack(
            [
                *_iter_structural_spans(texts, words),
                *_iter_bigram_runs(hashes, hits_by_vocab),
            ]
        )

        candidates = []
        for start, end, low, high in set(
            map(tuple, self._within_bounds(*passages, hits))
        ):
            if score := self._best_template(
                bigrams[start : end - 1].tobytes(), low, high
            ):
                candidates.append((-score.shared, -score.dice, start, end, score))

        matches_by_text: list[list[tuple]] = [[] for _ in texts]
        is_matched = np.zeros(len(hashes.values), bool)
        for *_, start, end, score in sorted(candidates):
            if not is_matched[start:end].any():
                is_matched[start:end] = True
                text_idx = hashes.owner_of(start)
                span = words.span(start, end)
                license_and_terms = self._as_stated(score, texts[text_idx], *span)
                matches_by_text[text_idx].append(
                    (*license_and_terms, score.dice, *span)
                )
        return matches_by_text

    def _as_stated(
        self, score: _MatchScore, text: str, start: int, end: int
    ) -> tuple[str, str]:
        """Resolve a match's licence and terms using the version stated in the passage."""
        license_id, terms, _ = score.template
        if not (id_match := _VERSIONED_ID_PATTERN.fullmatch(license_id)):
            return license_id, terms
        family, template_version = id_match.groups()
        if score.shared >= _WHOLE:
            versions = _TITLE_VERSION_PATTERN.findall(text, start, end)[:1] or [
                template_version
            ]
        else:
            versions = _ANY_VERSION_PATTERN.findall(
                text, start, _TRAILING_VERSION_PATTERN.match(text, end).end()
            )
        stated_ids = [
            f"{family}-{version}{'' if '.' in version else '.0'}"
            for version in versions
        ]
        resolved_id = (
            license_id
            if license_id in stated_ids
            else next(filter(self._terms.get, stated_ids), family)
        )
        return resolved_id, self._terms.get(resolved_id, terms)

    def _within_bounds(
        self, starts: np.ndarray, ends: np.ndarray, hits: np.ndarray
    ) -> list:
        """Return candidate passages, each with the template range that passes the length filter."""
        numerator, denominator = self._least_share.as_integer_ratio()
        sizes = ends - starts - 1
        lows = np.searchsorted(self._sizes * denominator, sizes * numerator)
        highs = np.searchsorted(self._sizes * numerator, sizes * denominator, "right")
        n_hits = np.searchsorted(hits, ends - 1) - np.searchsorted(hits, starts)
        is_candidate = (
            (sizes > 0) & (lows < highs) & (n_hits * denominator >= sizes * numerator)
        )
        return np.column_stack([starts, ends, lows, highs])[is_candidate].tolist()

    def _compare(self, passage: bytes, low: int, high: int) -> _MatchScore | None:
        bigrams = Counter(np.frombuffer(passage, np.uint64).tolist())
        best = None
        for counts, template in self._by_size[low:high]:
            n_shared = (bigrams & counts).total()
            n_total = bigrams.total() + counts.total()
            dice = 2 * n_shared / n_total
            if dice >= float(self._threshold) and (best is None or dice > best.dice):
                best = _MatchScore(dice, n_shared, template)
        return best


@lru_cache(maxsize=1)
def _get_matcher(
    templates: tuple[LicenseTemplate, ...], threshold: float
) -> _LicenseMatcher:
    return _LicenseMatcher(templates, threshold)


def _iter_structural_spans(
    texts: Sequence[str], words: PlainWords
) -> Iterator[np.ndarray]:
    """Yield text, paragraph and line spans as two rows of word offsets: start and exclusive end."""
    bounds = words.hashes.bounds
    line_starts = [np.int64([])]
    for text, word_offset, starts in zip(
        texts, bounds, Ragged(words.starts, bounds).rows()
    ):
        newlines = np.int32([match.start() for match in re.finditer("\n", text)])
        line_starts.append(word_offset + np.searchsorted(starts, newlines))
    line_starts = np.concatenate(line_starts)
    paragraph_starts = line_starts[1:][np.diff(line_starts) == 0]
    for split_points in (line_starts[:0], paragraph_starts, line_starts):
        span_bounds = np.sort(np.concatenate([bounds, split_points]))
        yield np.array([span_bounds[:-1], span_bounds[1:]])


def _iter_bigram_runs(
    words: Ragged, hits_by_vocab: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield start and end word offsets of each vocabulary's bigram runs, with and without gaps."""
    for hits, max_gap in product(filter(len, hits_by_vocab), _GAP_TOLERANCES):
        breaks = (np.diff(hits) > max_gap + 1) | (np.diff(words.owner_of(hits)) > 0)
        yield np.array(
            [hits[np.append(True, breaks)], hits[np.append(breaks, True)] + 2]
        )

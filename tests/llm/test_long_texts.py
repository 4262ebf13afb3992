"""Test that slicing long texts bounds memory without changing results, using synthetic data."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from offercast.llm import arrays, exact_dedup, language, licenses, quality
from offercast.llm.arrays import ranges, to_utf8_bytes
from offercast.llm.license_templates import build_default_templates
from offercast.llm.pieces import PieceIndex
from offercast.llm.substring_dedup import split_anchored_segments
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

PAGE = f"{prose(1, 150)}\nReleased under the MIT License.\n\n{prose(2, 30)} {prose(3, 2000)}\n"
WEIGHTS = np.arange(2**17, dtype=np.float32).reshape(2, -1) % 7


def chunk_ends(texts):
    return exact_dedup._find_chunk_ends(
        to_utf8_bytes(pa.array(texts)), 256
    ).values.tolist()


def segments(texts):
    return split_anchored_segments(to_utf8_bytes(pa.array(texts)), 200, 50)


STEPS = {
    "licences": lambda texts: licenses._get_matcher(
        tuple(build_default_templates()), 0.85
    ).matches(texts),
    "quality": lambda texts: np.array(quality.compute_text_statistics(texts)).tolist(),
    "items": lambda texts: sorted(
        PieceIndex([1], [prose(2, 30)], 0.2, None).matches(texts)
    ),
    "chunks": chunk_ends,
    "language": lambda texts: language._HashedNgrams(texts).margins(WEIGHTS).tolist(),
}


@pytest.mark.parametrize("name", STEPS)
def test_results_are_independent_of_slice_size(name, monkeypatch):
    texts = [*EDGE_CASE_TEXTS[1:], PAGE, "", PAGE[100:1500]]
    expected = STEPS[name](texts)
    monkeypatch.setattr(arrays, "SLICE", 37)
    assert STEPS[name](texts) == expected


def test_window_anchors_are_independent_of_slice_size(monkeypatch):
    def get_window_anchors():
        anchors, starts, ends = segments(["short", PAGE, "", PAGE[100:1500]])
        return [
            *zip(
                ranges(starts, ends - starts - 199),
                np.repeat(anchors, ends - starts - 199),
            )
        ]

    expected = get_window_anchors()
    monkeypatch.setattr(arrays, "SLICE", 333)
    assert get_window_anchors() == expected


@pytest.mark.parametrize("step", [*STEPS.values(), segments], ids=[*STEPS, "segments"])
def test_peak_memory_is_a_small_multiple_of_text_size(step, monkeypatch):
    monkeypatch.setattr(arrays, "SLICE", 2**16)
    step([PAGE])
    text = PAGE * 400
    tracemalloc.start()
    try:
        step([text])
        assert tracemalloc.get_traced_memory()[1] < 9 * len(text)
    finally:
        tracemalloc.stop()

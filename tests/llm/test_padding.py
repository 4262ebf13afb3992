"""Test assembling packed pieces into padded training sequences."""

import numpy as np

from offercast.llm.packing import assemble_padded_sequences
from tests.support import make_df, rows

PIECE_SCHEMA = "sequence_id bigint, offset bigint, length bigint, ids binary"


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    placements = [
        (0, 2, [0]),
        (0, 0, [5, 6]),
        (1, 0, [1, 2, 3, 4]),
        (2, 0, [7]),
        (3, 0, [8] * 7),
    ]
    pieces = [
        (*position, len(ids), np.array(ids, "<u4").tobytes())
        for *position, ids in placements
    ]
    padded = rows(
        assemble_padded_sequences(
            make_df(spark, PIECE_SCHEMA, pieces), capacity=6, pad_id=70_000
        )
    )
    assert [
        (length, np.frombuffer(ids, "<u4").tolist()) for _, length, ids in padded
    ] == [
        (3, [5, 6, 0, 70_000, 70_000, 70_000]),
        (4, [1, 2, 3, 4]),
        (1, [7]),
        (7, [8] * 7),
    ]


def test_empty_input_returns_no_sequences(spark):
    assert assemble_padded_sequences(make_df(spark, PIECE_SCHEMA, [])).isEmpty()

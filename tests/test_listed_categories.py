"""Tests for encoding with a small vocabulary. Edge-case and corrupted categories are synthetic."""

from offercast.ml import vocabulary
from tests.support import make_df, get_physical_plan, rows


def test_inline_vocabulary_lookup_matches_broadcast_join(spark, monkeypatch):
    categories = [
        b"",
        b"a",
        b"A",
        b"a ",
        b"it's \\",
        "ñ".encode(),
        b"\xff",
        b"\xfe",
        None,
        b"unseen",
    ]
    raw_df = make_df(spark, "id bigint, raw binary", list(enumerate(categories)))
    df = raw_df.selectExpr(
        "id", "string(raw) AS word", "string(id % 2) AS odd", "string(NULL) gap"
    )
    encoder = vocabulary.OneHot.fit(df.filter("id < 9"), ["word", "gap", "odd"])
    inline_df = encoder.indexed(df).select("id", *encoder.slot_columns)
    monkeypatch.setattr(vocabulary, "MAX_LISTED_BYTES", 0, raising=False)
    joined_df = encoder.indexed(df).select("id", *encoder.slot_columns)
    assert "Join" not in get_physical_plan(
        inline_df
    ) and "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert inline_df.dtypes == joined_df.dtypes and rows(inline_df) == rows(joined_df)
    assert {row[1] for row in rows(inline_df)} == {*range(8), None}

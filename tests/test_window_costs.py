"""Tests for lag windows over a long calendar, using synthetic data with gaps and duplicate periods."""

from offercast.operators.panel import build_calendar_windows
from tests.support import make_df, get_physical_plan, rows


def test_single_window_operator_handles_gaps_and_duplicate_periods(spark):
    periods = [1, 1, 2, 63, 63, 63, 64, 65, 65, 127, 128, 128]
    records = [(7, period, line, float(line)) for line, period in enumerate(periods)]
    history_df = make_df(
        spark, "id bigint, period bigint, line bigint, x double", records
    )
    windows_df = build_calendar_windows(
        history_df, ["id"], "period", range(130), tiebreak="line", measures=["x"]
    )
    dense = [
        x
        for period in range(130)
        for x in [row[3] for row in records if row[1] == period] or [None]
    ]
    assert get_physical_plan(windows_df).count("Window [") == 1
    assert sorted(rows(windows_df)) == [
        (7, n, *dense[n : n + 3]) for n in range(len(dense) - 2)
    ]

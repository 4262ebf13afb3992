"""Change detection between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    size,
    struct,
    when,
)

INSERTED = "inserted"
DELETED = "deleted"
UPDATED = "updated"


def change_log(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
    tolerance: float = 1e-12,
) -> DataFrame:
    """Return one row per key that was inserted, deleted, or updated in any of `compare_cols`.

    `key_cols` must form a unique key in each table and may contain nulls. `change_kind` gives the
    type of change, and `changed_columns` lists the updated columns sorted by name. Comparisons are
    null-safe, and doubles are considered equal within the relative `tolerance`.
    """
    double_cols = {name for name, dtype in new_df.dtypes if dtype == "double"}

    def pack_snapshot(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            struct(*key_cols).alias("identity"), struct(*compare_cols).alias(name)
        )

    def has_changed(name: str) -> Column:
        before = col("old")[name]
        after = col("new")[name]
        is_equal = before.eqNullSafe(after)
        if name in double_cols:
            is_close = F.abs(before - after) <= tolerance * greatest(
                F.abs(before), F.abs(after)
            )
            is_equal |= coalesce(is_close, lit(False))
        return ~is_equal

    change_kind = (
        when(isnull("old"), INSERTED).when(isnull("new"), DELETED).otherwise(UPDATED)
    )
    changed_cols = [
        when((change_kind == UPDATED) & has_changed(name), name)
        for name in sorted(compare_cols)
    ]
    joined_df = pack_snapshot(old_df, "old").join(
        pack_snapshot(new_df, "new"), "identity", "full"
    )
    changes_df = joined_df.select(
        "identity.*",
        change_kind.alias("change_kind"),
        array_compact(array(*changed_cols)).alias("changed_columns"),
    )
    return changes_df.filter(
        (col("change_kind") != UPDATED) | (size("changed_columns") > 0)
    )

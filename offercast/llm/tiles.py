"""Split neighbourhoods of candidate sets into comparison tiles that cover every missing edge.

After random tiling, most of a near-duplicate group forms one connected component. Sets outside the
largest component are flagged `stray`. A *grid* of tiles pairs every row-side set with every
column-side set. With few strays, a single grid of strays against all members takes linear work.

Pages that share a template are all strays, as is a second group just below the threshold. These are
pruned by prefix and positional filtering, with shingles ordered rarest first. The overlap of two
sets is bounded by the shingles either has left from their first common one, so each position has a
`reach`: the size of the largest set whose match could start there. Only positions that could match
another component are kept. These form small per-shingle grids, and each neighbourhood uses either
those or its single grid, whichever shuffles fewer texts.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from offercast.llm.shingles import SignatureScheme, hashed_shingles
from offercast.llm.tasks import Columns, map_blocks, stored
from offercast.operators.skew import salted_join
from offercast.runtime import stage

_SIDE_COLS = ["leader", "grid", "doc_id", "weight", "is_row", "is_column"]


def required_tile_count(weight: Column, tile_bytes: int) -> Column:
    return ceil(F.sum(weight) / tile_bytes)


def assign_random_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to up to two tiles in its neighbourhood, so shared members link the tiles."""
    tile_numbers = array_distinct(
        array(_hash_bucket("n_tiles", 1), _hash_bucket("n_tiles", 2))
    )
    assignments = members.select(
        "leader", "doc_id", explode(tile_numbers).alias("number")
    )
    return assignments.select(xxhash64("leader", "number").alias("tile"), "doc_id")


@stored
def stray_tiles(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    scheme: SignatureScheme,
    tile_bytes: int,
) -> DataFrame:
    """Assign tiles so that every pair of similar members from different `components` shares one."""
    rank = struct(coalesce("size", lit(1)), coalesce("component", "doc_id")).alias(
        "rank"
    )
    ranked = members.join(components, "doc_id", "left")
    ranked = stage(ranked.select("leader", "doc_id", "weight", "reads", rank), "ranked")
    # In a similar pair, the set in the smaller component probes the other set's candidate list.
    side_cols = {
        "grid": col("leader"),
        "is_row": expr("reads AND stray"),
        "is_column": lit(True),
    }
    sides = (
        _flag_non_top_ranks(ranked, "leader").withColumns(side_cols).select(*_SIDE_COLS)
    )
    grids = _plan_grids(sides, tile_bytes)
    if (expensive_grids := grids.filter("n_rows > 1")).isEmpty():
        return _assign_grid_tiles(sides, grids)

    expensive_members = salted_join(
        ranked, expensive_grids.select("leader"), ["leader"], "left_semi"
    )
    shingle_sides = _sides_by_shingle(_places(expensive_members, texts, scheme))
    shingle_grids = _plan_grids(shingle_sides, tile_bytes)
    shingle_costs = shingle_grids.groupBy("leader").agg(
        F.sum("cost").alias("small_cost")
    )
    split_leaders = expensive_grids.join(shingle_costs, "leader", "left").filter(
        "nvl(small_cost, 0) < cost"
    )
    split_leaders = stage(split_leaders.select("leader"), "divided")
    shingle_grids = salted_join(shingle_grids, split_leaders, ["leader"], "left_semi")
    unsplit_grids = grids.join(split_leaders, "leader", "left_anti")
    return _assign_grid_tiles(sides, unsplit_grids).union(
        _assign_grid_tiles(shingle_sides, shingle_grids)
    )


def _hash_bucket(count_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), col(count_col))


def _with_group_aggregates(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Aggregate by `key` and join the results back. A window would send a hot key to one task."""
    aggregates = stage(df.groupBy(key).agg(*map(expr, agg_exprs)), "totals")
    return salted_join(df, aggregates, [key], "inner")


def _flag_non_top_ranks(df: DataFrame, key: str) -> DataFrame:
    with_top_rank = _with_group_aggregates(df, key, "max(rank) AS top")
    return stage(
        with_top_rank.withColumn("stray", expr("rank != top")).drop("rank", "top"),
        "strays",
    )


@stored
def _places(members: DataFrame, texts: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return each prefix `shingle` where a match could start, with its `reach` and the set `size`."""

    def list_shingles(block: pa.RecordBatch) -> Columns:
        shingle_sets = hashed_shingles(block["text"], scheme.shingle_words)
        keys = [
            block[name].take(shingle_sets.owners()) for name in ("leader", "doc_id")
        ]
        return (
            *keys,
            shingle_sets.sizes[shingle_sets.owners()],
            shingle_sets.values.view("int64"),
        )

    member_texts = members.select("leader", "doc_id").join(texts, "doc_id")
    schema = "leader bigint, doc_id bigint, size bigint, shingle bigint"
    shingles = map_blocks(member_texts, list_shingles, schema)
    shingles = stage(
        shingles.withColumn("shingle", xxhash64("leader", "shingle")), "shingles"
    )
    counts = stage(shingles.groupBy("shingle").count().filter("count > 1"), "counts")
    frequency_window = Window.partitionBy("leader", "doc_id").orderBy(
        desc("count"), "shingle"
    )
    shared_shingles = salted_join(shingles, counts, ["shingle"], "inner")
    positions = shared_shingles.withColumn(
        "rest", row_number().over(frequency_window).cast("bigint")
    )
    reach_expr = (
        f"rest * {scheme.whole + scheme.part} div {scheme.part} - size AS reach"
    )
    prefix_positions = positions.filter(
        f"rest * {scheme.whole} >= size * {scheme.part}"
    )
    return prefix_positions.join(members, ["leader", "doc_id"]).selectExpr(
        "leader", "doc_id", "weight", "rank", "shingle", "size", reach_expr
    )


@stored
def _sides_by_shingle(places: DataFrame) -> DataFrame:
    """Assign the positions that could match another component to two grids per shingle.

    The smaller of two similar sets has `reach >= size` and is flagged `deep`. One grid pairs deep
    strays with all sets; the other pairs the remaining strays with deep non-stray sets.
    """
    extrema_exprs = (
        "max(struct(reach, rank)) AS far",
        "min(struct(size, rank)) AS small",
    )
    other_component_exprs = [
        "max(reach) FILTER (WHERE rank != far.rank) AS next_reach",
        "min(size) FILTER (WHERE rank != small.rank) AS next_size",
    ]
    places = stage(
        _with_group_aggregates(places, "shingle", *extrema_exprs), "extremes"
    )
    candidates = _with_group_aggregates(
        places, "shingle", *other_component_exprs
    ).filter(
        "size <= if(rank = far.rank, next_reach, far.reach)"
        " AND reach >= if(rank = small.rank, next_size, small.size)"
    )
    member_cols = "leader", "doc_id", "weight"
    candidates = stage(
        candidates.selectExpr(*member_cols, "rank", "shingle", "reach >= size AS deep"),
        "open",
    )
    grids_expr = (
        "stack(2, xxhash64(shingle, 1), stray AND deep, true,"
        " xxhash64(shingle, 2), stray AND NOT deep, deep AND NOT stray)"
        " AS (grid, is_row, is_column)"
    )
    sides = _flag_non_top_ranks(candidates, "shingle").selectExpr(
        *member_cols, grids_expr
    )
    return sides.filter("is_row OR is_column").select(*_SIDE_COLS)


def _plan_grids(sides: DataFrame, tile_bytes: int) -> DataFrame:
    """Compute each grid's size in tiles (`n_rows`, `n_columns`) and `cost`, dropping duplicate grids."""
    grid_sizes = sides.groupBy("leader", "grid").agg(
        required_tile_count(expr("if(is_row, weight, 0)"), tile_bytes).alias("n_rows"),
        required_tile_count(expr("if(is_column, weight, 0)"), tile_bytes).alias(
            "n_columns"
        ),
        count_if("is_row").alias("in_rows"),
        count_if("is_column").alias("in_columns"),
        bit_xor(xxhash64("doc_id", "is_row", "is_column")).alias("members"),
    )
    grid_costs = grid_sizes.withColumn(
        "cost", expr("in_rows * n_columns + in_columns * n_rows")
    )
    by_members = grid_costs.filter("cost > 0").groupBy(
        "leader", "members", "n_rows", "n_columns", "cost"
    )
    return stage(by_members.agg(F.min("grid").alias("grid")), "grids")


def _assign_grid_tiles(sides: DataFrame, grids: DataFrame) -> DataFrame:
    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0).cast("bigint"), col(count_col) - 1))

    def assign_tiles(side_flag: str, row: Column, column: Column) -> DataFrame:
        assignments = sized_sides.filter(side_flag).select(
            "*", row.alias("row"), column.alias("column")
        )
        return assignments.select(
            xxhash64("grid", "row", "column").alias("tile"), "doc_id"
        )

    sized_sides = salted_join(
        sides, grids.select("grid", "n_rows", "n_columns"), ["grid"], "inner"
    )
    row_tiles = assign_tiles(
        "is_row", _hash_bucket("n_rows"), explode_range("n_columns")
    )
    return row_tiles.union(
        assign_tiles("is_column", explode_range("n_rows"), _hash_bucket("n_columns"))
    ).distinct()

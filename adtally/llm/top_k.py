"""Exact top-k search by inner product, with the three-phase uniform threshold (Cao and Wang, 2004).

Vector components are split round-robin into ``lists`` groups. For a given query, each group yields
a list of partial scores, and a candidate's score is the sum of its entries across all lists. Queries
and candidates are partitioned into blocks, and a task holds the lists of one tile: a query block
paired with a candidate block.

1. Each tile emits the scores of the top candidates in its lists. The k-th best score is a safe
   cutoff, because k candidates are known to reach it.
2. The cutoff is sent to every tile. A candidate that reaches it must reach ``cutoff / lists`` in
   some list, so only the entries at or above that uniform threshold are needed.
3. The remaining entries of those candidates are looked up, and the exact scores are ranked.

All lists for a candidate are in the same tile, so only scores that reach the cutoff are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import stored
from adtally.llm.words import counts_to_group_ids, concat_ranges
from adtally.session import get_shuffle_partitions

# Inner products fit in 64 bits when the vectors' squared norms are below this limit.
MAX_SQUARED_LENGTH = 2.0**62
_NO_CUTOFF = -(2**63) + 1
_MAX_ENTRIES_PER_BATCH = 2**21
_SCORES_SCHEMA = "query_id long, vec_id long, score long"

# Takes partial scores indexed by (list, query, candidate) and the per-query cutoffs. Returns a
# (query, candidate) mask of the pairs to score exactly.
Selector = Callable[[np.ndarray, np.ndarray], np.ndarray]


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < MAX_SQUARED_LENGTH, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    lists: int = 2,
    block_rows: int = 8192,
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers; other columns are ignored.
    Ties go to the smaller id, and a query with fewer than ``k`` candidates returns all of them. With
    ``exclude_self``, the candidate with the query's id is excluded. Shorter vectors are zero-padded,
    and rows are deduplicated by id, keeping the lexicographically smallest vector. Rows are dropped
    if their id, their vector or any component is null, or if their scores could overflow 64 bits.
    If either input is empty, so is the result.
    """
    if min(k, lists, block_rows) < 1:
        raise ValueError("k, lists and block_rows must be positive")
    queries_df, candidates_df = stored(_get_valid_vectors(queries_df)), stored(
        _get_valid_vectors(candidates_df)
    )
    num_partitions = get_shuffle_partitions(queries_df.sparkSession)
    grid_rows = max(math.ceil(queries_df.count() / block_rows), 1)
    grid_cols = max(
        math.ceil(candidates_df.count() / block_rows),
        math.ceil(num_partitions / grid_rows),
    )

    def rank_candidates(
        phase_queries_df: DataFrame, selector: Selector, max_per_query: int
    ) -> DataFrame:
        def search(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, lists, selector, max_per_query, exclude_self)

        tiles_df = _replicate_to_tiles(
            phase_queries_df, candidates_df, grid_rows, grid_cols
        ).repartitionById(num_partitions, "tile")
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            tiles_df.groupBy("tile")
            .applyInArrow(search, _SCORES_SCHEMA)
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )

    initial_top_k_df = rank_candidates(
        queries_df,
        _make_top_entries_selector(k + exclude_self),
        min(k, math.ceil(2 * k / grid_cols)),
    )
    cutoffs_df = initial_top_k_df.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"),
        F.col("score").alias("cutoff"),
        F.col("vec_id").alias("cutoff_id"),
    )
    return rank_candidates(
        stored(queries_df.join(cutoffs_df, "vec_id", "left")),
        _select_above_threshold,
        k,
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        df.filter(F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_LENGTH))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.col("vector").cast("array<long>")).alias("vector"))
    )


def _replicate_to_tiles(
    queries_df: DataFrame, candidates_df: DataFrame, grid_rows: int, grid_cols: int
) -> DataFrame:
    """Replicate each query to the tiles in its grid row, and each candidate to those in its column."""
    row, column = (
        F.pmod(F.hash("vec_id"), F.lit(num_blocks))
        for num_blocks in (grid_rows, grid_cols)
    )
    row_tiles = F.sequence(row * grid_cols, row * grid_cols + (grid_cols - 1))
    column_tiles = F.sequence(
        column, column + (grid_rows - 1) * grid_cols, F.lit(grid_cols)
    )
    null_long = F.lit(None).cast("long")
    tiled_queries_df = queries_df.withColumn("asks", F.lit(True)).withColumn(
        "tile", F.explode(row_tiles)
    )
    return (
        candidates_df.withColumns(
            {"asks": F.lit(False), "cutoff": null_long, "cutoff_id": null_long}
        )
        .withColumn("tile", F.explode(column_tiles))
        .unionByName(tiled_queries_df, allowMissingColumns=True)
    )


def _make_top_entries_selector(top_n: int) -> Selector:
    """Phase 1: build a selector for candidates among the ``top_n`` highest entries of any list."""

    def select_top_entries(partial: np.ndarray, _: np.ndarray) -> np.ndarray:
        num_skipped = max(partial.shape[2] - top_n, 0)
        is_selected = np.zeros(partial.shape[1:], bool)
        for list_scores in partial:
            np.put_along_axis(
                is_selected,
                np.argpartition(list_scores, num_skipped)[:, num_skipped:],
                True,
                axis=1,
            )
        return is_selected

    return select_top_entries


def _select_above_threshold(partial: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Phase 2: select candidates with a partial score of at least ``cutoff / lists`` in any list."""
    threshold = -(-cutoffs // len(partial))
    return (partial >= threshold[:, None]).any(axis=0)


def _search_tile(
    tile: pa.Table,
    lists: int,
    selector: Selector,
    max_per_query: int,
    exclude_self: bool,
) -> pa.Table:
    """Score the selected candidates exactly and return each query's best that meet its cutoff."""
    queries = tile.filter(tile["asks"])
    candidates = tile.filter(pc.invert(tile["asks"]))
    num_dims = pc.max(pc.list_value_length(tile["vector"])).as_py()
    vec_ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates, num_dims)
    results = [np.empty((3, 0), np.int64)]
    batch_size = max(_MAX_ENTRIES_PER_BATCH // (lists * len(vec_ids) + 1), 1)
    for offset in range(0, len(queries) if len(vec_ids) else 0, batch_size):
        batch = queries.slice(offset, batch_size)
        query_ids = batch["vec_id"].to_numpy()
        cutoffs = batch["cutoff"].fill_null(_NO_CUTOFF).to_numpy()
        cutoff_ids = batch["cutoff_id"].fill_null(0).to_numpy()
        partial = _compute_partial_scores(_to_matrix(batch, num_dims), vectors, lists)

        query_idx, candidate_idx = np.nonzero(selector(partial, cutoffs))
        score = partial[:, query_idx, candidate_idx].sum(axis=0)
        vec_id = vec_ids[candidate_idx]
        is_eligible = score >= cutoffs[query_idx] + (vec_id > cutoff_ids[query_idx])
        if exclude_self:
            is_eligible &= vec_id != query_ids[query_idx]
        query_idx = query_idx[is_eligible]
        vec_id = vec_id[is_eligible]
        score = score[is_eligible]
        top_idx = np.lexsort((vec_id, -score, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < max_per_query
        ]
        results.append(
            np.stack([query_ids[query_idx[top_idx]], vec_id[top_idx], score[top_idx]])
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), num_dims), np.int64)
    matrix[counts_to_group_ids(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _compute_partial_scores(
    queries: np.ndarray, candidates: np.ndarray, lists: int
) -> np.ndarray:
    """Return partial scores indexed by (list, query, candidate), using float64 only when exact."""
    max_product = math.prod(
        int(np.abs(matrix).max(initial=0)) for matrix in (queries, candidates)
    )
    dtype = np.float64 if max_product * queries.shape[1] < 2**53 else np.int64
    partial = np.empty((lists, len(queries), len(candidates)), np.int64)
    for group in range(lists):
        left, right = (
            matrix[:, group::lists].astype(dtype) for matrix in (queries, candidates)
        )
        partial[group] = left @ right.T
    return partial

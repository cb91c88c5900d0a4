import random

import pytest
from pyspark.sql import functions as F

from adtally.llm.top_k import quantize, top_inner_products
from tests.llm.corpus import table, with_clashing_columns
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


@pytest.mark.parametrize(("lists", "spread"), [(2, 30), (5, 1), (3, 400_000_000)])
def test_top_k_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, as_if_large, lists, spread
):
    rng = random.Random(lists)
    vectors = [[rng.randint(-spread, spread) for _ in range(9)] for _ in range(400)]
    vectors += [vectors[3]] * 200 + [[0] * 9] * 10
    rows = list(zip(rng.sample(range(-1000, 1000), len(vectors)), vectors))
    queries = rows[::5]
    input_dfs = table(spark, queries, VECTOR_SCHEMA), table(spark, rows, VECTOR_SCHEMA)
    actual = top_inner_products(*input_dfs, k=7, lists=lists, block_rows=64)
    assert collect_sorted_rows(actual) == brute_force_top_k(queries, rows, 7)


def test_handles_all_negative_scores_and_fewer_candidates_than_k(spark):
    queries = [(0, [5, 1])]
    candidates = [(n, [-n, n % 3]) for n in range(1, 40)]
    for k in (3, 100):
        input_dfs = table(spark, queries, VECTOR_SCHEMA), table(
            spark, candidates, VECTOR_SCHEMA
        )
        actual = top_inner_products(*input_dfs, k)
        assert collect_sorted_rows(actual) == brute_force_top_k(queries, candidates, k)


def test_handles_edge_case_rows_and_empty_inputs(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [4]), (3, []), (4, [-1, 5])]
    edge_case_rows = [
        (1, [1, 2, 3]),
        (2, [9]),
        (None, [1]),
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
    ]
    df = with_clashing_columns(table(spark, valid_rows + edge_case_rows, VECTOR_SCHEMA))
    assert collect_sorted_rows(top_inner_products(df, df, 2)) == brute_force_top_k(
        valid_rows, valid_rows, 2
    )
    assert top_inner_products(df, df.limit(0), 2).count() == 0
    assert top_inner_products(df.limit(0), df, 2).count() == 0


def test_quantize_floors_and_nulls_non_finite_or_overflowing_values(spark):
    components = [0.99, -0.001, float("nan"), float("-inf"), 3e38, None]
    df = table(spark, [(components,)], "x array<float>")
    assert df.select(quantize(F.col("x"), 64)).first()[0] == [
        63,
        -1,
        None,
        None,
        None,
        None,
    ]

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from adtally.llm import buckets, jaccard
from adtally.llm.components import connected_components
from adtally.llm.jaccard import drop_near_duplicates, jaccard_groups, jaccard_links
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents,
    apply_random_edits,
    random_words,
    collect_records,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def build_shingle_sets(texts: list[list[str]], size: int) -> list[set]:
    return [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, 1))
            if words
        }
        for words in texts
    ]


def find_similar_pairs(
    shingle_sets: list[set], threshold: float
) -> dict[tuple[int, int], float]:
    min_similarity = Fraction(str(threshold))
    return {
        (left_id, right_id): overlap / len(a | b)
        for (left_id, a), (right_id, b) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(a & b))
        and overlap >= min_similarity * (len(a) + len(b) - overlap)
    }


def brute_force_clusters(
    texts: list[list[str]], size: int, threshold: float
) -> list[tuple]:
    sets = build_shingle_sets(texts, size)
    return list(
        zip(
            map(len, sets),
            label_connected_components(len(sets), find_similar_pairs(sets, threshold)),
        )
    )


def make_near_duplicates(seed: int, vocabulary: int) -> list[list[str]]:
    """Generate star- and chain-shaped clusters of near-duplicates around the similarity threshold.

    Document lengths fall on both sides of the size band boundaries.
    """
    rng = random.Random(seed)
    texts = [random_words(rng, rng.randrange(60), vocabulary) for _ in range(60)]
    for length in (1, 3, 9, 17, 31, 34, 62, 66, 70, 125, 135, 260):
        star_center = chain_tail = random_words(rng, length, vocabulary)
        for _ in range(8):
            chain_tail = apply_random_edits(
                rng, chain_tail, 1 + length // 40, vocabulary
            )
            texts += [
                chain_tail,
                apply_random_edits(
                    rng, star_center, rng.randint(0, 2 + length // 20), vocabulary
                ),
            ]
        full_text = random_words(rng, length, vocabulary)
        texts += [
            full_text,
            full_text[: length * 9 // 10 + 1],
            full_text[length // 5 :],
        ]
    large_cluster_base = random_words(rng, 120, vocabulary)
    texts += [
        apply_random_edits(rng, large_cluster_base, rng.randrange(7), vocabulary)
        for _ in range(150)
    ]
    rng.shuffle(texts)
    return texts


def assert_matches_brute_force(
    spark, texts: list[list[str]], size: int, threshold: float
) -> None:
    actual = collect_records(
        jaccard_groups(
            make_documents(spark, list(map(" ".join, texts))), size, threshold
        )
    )
    expected = brute_force_clusters(texts, size, threshold)
    assert [(row["n_shingles"], row["component_id"]) for row in actual] == expected
    assert 20 < len({component for _, component in expected}) < len(texts) - 20


@pytest.mark.parametrize(
    ("vocabulary", "size", "threshold"), [(2000, 3, 0.9), (3, 5, 0.8), (1500, 1, 0.3)]
)
def test_clusters_match_brute_force(spark, vocabulary, size, threshold):
    assert_matches_brute_force(
        spark, make_near_duplicates(size, vocabulary), size, threshold
    )


@pytest.mark.parametrize(
    ("vocabulary", "size", "threshold"), [(2000, 3, 0.9), (400, 1, 0.8)]
)
def test_join_finds_all_similar_pairs_of_distinct_texts(
    spark, vocabulary, size, threshold
):
    texts = list(dict.fromkeys(map(" ".join, make_near_duplicates(11, vocabulary))))
    expected = find_similar_pairs(
        build_shingle_sets([text.split() for text in texts], size), threshold
    )
    assert threshold in expected.values()
    actual = collect_sorted_rows(
        jaccard_links(make_documents(spark, texts * 2), size, threshold)
    )
    assert actual == [(*pair, similarity) for pair, similarity in expected.items()]


def test_sweeps_match_brute_force_with_small_tiles_and_no_pivot_pairs(
    spark, monkeypatch
):
    original_pivot_pairs = jaccard._pivot_pairs
    monkeypatch.setattr(
        jaccard, "_pivot_pairs", lambda plans: original_pivot_pairs(plans).limit(0)
    )
    monkeypatch.setattr(jaccard, "TILE_ROWS", (16, 16))
    monkeypatch.setattr(jaccard, "FIRST_PROPOSALS", 3)
    monkeypatch.setattr(buckets, "GATHERED_BYTES", 1000)
    assert_matches_brute_force(spark, make_near_duplicates(7, 2000), 5, 0.8)


def test_large_cluster_needs_few_comparisons_per_document(
    spark, as_if_large, monkeypatch
):
    original_verify = jaccard._verified
    comparison_counts = []

    def count_and_verify(pairs, *args):
        comparison_counts.append(pairs.select("id", "other").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    rng = random.Random(1)
    base = random_words(rng, 200)
    near_duplicates = [
        base[:i] + [f"own{n}"] + base[i:] for n in range(2000) for i in [n % 200]
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, list(map(" ".join, near_duplicates)))
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert sum(comparison_counts) < 3 * len(near_duplicates)


def test_exact_duplicates_do_not_cause_partition_skew(spark, as_if_large):
    docs = make_documents(
        spark, ["one text that many documents have"] * 3000 + ["another one"]
    )
    actual = collect_records(
        jaccard_groups(docs).selectExpr("*", "spark_partition_id() AS task")
    )
    assert [row["component_id"] for row in actual] == [0] * 3000 + [3000]
    assert max(Counter(row["task"] for row in actual).values()) < 1000


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{n}" for n in range(120_000))
    rows = [
        *enumerate(BLANK_TEXTS * 2),
        (6, "Two\n\nWords"),
        (6, "Two\n\nWords"),
        (7, "two words"),
        (8, "two words too"),
        (9, "É"),
        (10, "é"),
        (11, long_text),
        (12, f"{long_text} end"),
        (None, "two words"),
    ]
    docs = with_clashing_columns(table(spark, rows))
    actual = collect_records(jaccard_groups(docs))
    assert [row["n_shingles"] for row in actual] == [0] * 6 + [1] * 6 + [
        119_996,
        119_997,
        1,
    ]
    assert [row["component_id"] for row in actual] == [
        *range(6),
        6,
        6,
        6,
        8,
        9,
        10,
        11,
        11,
        None,
    ]
    deduplicated = collect_records(
        drop_near_duplicates(docs.filter("doc_id IS NULL OR doc_id < 11"))
    )
    assert [row["doc_id"] for row in deduplicated] == [*range(7), 8, 9, 10, None]


def test_handles_empty_input(spark):
    assert jaccard_groups(make_documents(spark, [])).count() == 0


def test_connected_components_on_graph_exceeding_single_task_limit(spark):
    rng = random.Random(0)
    path_edges = [(n, n + 1) for n in range(150)]
    star_edges = [(200, n) for n in range(201, 300)]
    edges = (
        path_edges
        + star_edges
        + [tuple(rng.choices(range(300, 500), k=2)) for _ in range(120)]
    )
    labels = dict(
        connected_components(table(spark, edges, "id long, other long"), 40).collect()
    )
    expected = label_connected_components(500, edges)
    assert labels.keys() == {node for edge in edges for node in edge}
    assert all(expected[node] == expected[label] for node, label in labels.items())
    assert len(set(labels.values())) == len({expected[node] for node in labels})

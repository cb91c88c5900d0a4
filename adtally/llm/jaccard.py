"""Exact Jaccard similarity join on word shingles, using universe partitioning (Deng et al., 2015).

Two similar sets differ in at most ``d`` tokens. Tokens are hash-partitioned into segments, whose
number depends on the sets' size band. A set can probe a segment once, to find sets with the same
subset there, or twice, to also find subsets one deletion away. A match missed by ``n`` probes of a
segment differs in at least ``n`` of its tokens, so any ``d + 1`` probes find every match. Each set
chooses the cheapest probes, measured by the lengths of the posting lists they read.

1. Screening: a set with more than ``d`` unshared subsets has no match and is pruned. Only the
   remaining sets are indexed with their deletions, and identical texts are indexed once.
2. Each remaining set allocates its probes.
3. Each set is first verified against a pivot, a central set from the lists it probes. This connects
   a group of near-duplicates with one comparison per duplicate.
4. Further passes compare the probes with the rest of their lists, but only across components, since
   additional links within a component do not change the result.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.buckets import bucket_count, find_duplicates
from adtally.llm.components import connected_components
from adtally.llm.frames import (
    ROW_COLUMN,
    pack_columns,
    broadcast_if_small,
    select_non_null_texts,
    stored,
    materialize_and_clean_up,
    text_bytes,
    unpack_columns,
)
from adtally.llm.segments import (
    DELETIONS_SCHEMA,
    LINKS_SCHEMA,
    CANDIDATE_PAIRS_SCHEMA,
    SKETCH_SCHEMA,
    SUBSETS_SCHEMA,
    SimilarityScheme,
    shared_items,
)
from adtally.llm.words import apply_text_udf, iter_chunk_slices
from adtally.operators.frames import union_with_label, union_all
from adtally.operators.joins import join_lookup
from adtally.session import get_shuffle_partitions

# Long posting lists are compared in tiles. These bound the tile size, in both probes and members.
TILE_ROWS = (64, 2048)
# Candidate limit per probe and tile in the first pass. While any probe has more candidates, another
# pass runs with the limit raised by this many times its value.
FIRST_PROPOSALS = 16
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_ROWS_PER_TASK = 50_000


def jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    A text's shingle set holds its distinct sequences of ``shingle_words`` consecutive words, or a
    single shingle of all its words if it is shorter. Texts are split on ASCII whitespace, with A to
    Z lowercased, and are never truncated. Two documents are linked if their Jaccard similarity is
    at least ``threshold``.

    A text that is null or has no words has an empty set and no links. A row with a null id has no
    links and no component. Duplicate rows get the same result, other columns pass through, and
    empty input gives empty output.
    """
    scheme = _build_scheme(shingle_words, threshold)
    shingle_count = apply_text_udf(scheme.exact_sizes, "long")
    rows = pack_columns(docs, digest=_digest(), n_shingles=shingle_count)
    doc_id = F.col(ROW_COLUMN)["doc_id"]
    component = F.when(doc_id.isNotNull(), F.least("component_id", doc_id)).alias(
        "component_id"
    )
    groups = materialize_and_clean_up(_text_groups, docs, scheme)
    grouped = join_lookup(
        rows, groups, ["digest"], spread_by=f"{ROW_COLUMN}.doc_id", how="left"
    )
    return unpack_columns(grouped, "n_shingles", component)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the document with the smallest id in each ``jaccard_groups`` component, unchanged.

    At most one row is kept per id. All rows with a null id are kept.
    """
    groups = materialize_and_clean_up(
        _text_groups, docs, _build_scheme(shingle_words, threshold)
    )
    members = (
        select_non_null_texts(docs)
        .select("doc_id", _digest().alias("digest"))
        .join(groups, "digest")
    )
    duplicate_ids = stored(
        members.filter(F.col("doc_id") > F.col("component_id")).select("doc_id")
    )
    docs_with_id = pack_columns(docs, doc_id=F.col("doc_id")).dropna(subset="doc_id")
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col(ROW_COLUMN)["text"])
    )
    deduped = (
        docs_with_id.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("turn", row_num)
        .filter("turn = 1")
    )
    return unpack_columns(deduped).union(docs.filter(F.col("doc_id").isNull()))


def jaccard_links(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return all ``jaccard_groups`` links as ``doc_id``, a larger ``other_id`` and ``similarity``.

    Identical texts are represented by their smallest id. Near-duplicates are not, so the result can
    grow quadratically with group size. For deduplication, use ``jaccard_groups``, which avoids this.
    """
    return materialize_and_clean_up(
        _find_all_links, docs, _build_scheme(shingle_words, threshold)
    )


def _find_all_links(docs: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    sets, plans = _build_index(docs, scheme)
    empty_labels = sets.select("id", F.col("id").alias("component")).limit(0)
    pairs = _generate_candidate_pairs(
        _get_unresolved_list_entries(plans, empty_labels),
        sets,
        empty_labels,
        scheme,
        sys.maxsize,
    )
    links = _verified(pairs, sets, scheme)
    id_lookup = sets.select("id", "doc_id")
    id_cols = ("doc_id", "other_id")
    return (
        links.join(id_lookup, "id")
        .join(id_lookup.toDF("other", "other_id"), "other")
        .select(F.least(*id_cols), F.greatest(*id_cols), "similarity")
        .toDF(*id_cols, "similarity")
    )


def _build_scheme(shingle_words: int, threshold: float) -> SimilarityScheme:
    if shingle_words < 1 or not 0.01 <= threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold lies between 0.01 and 1"
        )
    return SimilarityScheme(shingle_words, Fraction(threshold).limit_denominator(10**6))


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _map_in_arrow(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        )

    return rows.mapInArrow(map_partition, schema)


def _build_index(
    docs: DataFrame, scheme: SimilarityScheme
) -> tuple[DataFrame, DataFrame]:
    """Return the sets that may have a match, and their probe plans."""
    sets = _find_candidate_sets(select_non_null_texts(docs), scheme)
    texts = sets.select("id", "text")
    return sets, stored(
        _allocate_probes(
            _map_in_arrow(texts, scheme.subsets, SUBSETS_SCHEMA),
            _estimate_probe_costs(texts, scheme),
        )
    )


def _text_groups(docs: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Return the ``digest`` and ``component_id`` of every text that may have a match."""
    sets, plans = _build_index(docs, scheme)
    links = _verified(_pivot_pairs(plans), sets, scheme)
    labels = connected_components(links)
    entries = _get_unresolved_list_entries(plans, labels)
    max_candidates = FIRST_PROPOSALS
    has_more = True
    while has_more:
        candidates = stored(
            _generate_candidate_pairs(entries, sets, labels, scheme, max_candidates)
        )
        num_candidates, has_more = candidates.agg(
            F.count("*"), F.bool_or("has_more")
        ).first()
        if num_candidates:
            links = links.union(_verified(candidates, sets, scheme))
            labels = connected_components(links)
        max_candidates *= FIRST_PROPOSALS + 1

    members = _with_component(sets.select("id", "digest", "doc_id"), labels)
    component_ids = stored(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return stored(
        members.join(component_ids, "component").select("digest", "component_id")
    )


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _find_candidate_sets(texts: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Return distinct texts that pass screening, each with an ``id`` and its smallest ``doc_id``."""
    buckets = bucket_count(
        texts.sparkSession, text_bytes(texts), _TEXT_BYTES_PER_BUCKET
    )
    extract_items = functools.partial(scheme.screening_items, buckets=buckets)
    shared = find_duplicates(
        texts, extract_items, shared_items, buckets, "doc_id long, needed int"
    )
    shared_counts = shared.groupBy("doc_id", "needed").count()
    candidate_ids = broadcast_if_small(
        shared_counts.filter(F.col("count") >= F.col("needed")).select("doc_id")
    )
    distinct_texts = (
        texts.join(candidate_ids, "doc_id", "left_semi")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumns(
            {
                "digest": _digest(),
                "sketch": apply_text_udf(scheme.sketches, SKETCH_SCHEMA),
            }
        )
    )
    return stored(distinct_texts.withColumn("id", F.monotonically_increasing_id()))


def _estimate_probe_costs(texts: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Estimate probe costs for each subset that equals another or is one deletion away from one.

    The first probe reads ``equal`` other sets. The second reads ``near`` sets: those with a subset
    in ``smaller`` and, if ``has_larger``, those that have this subset as a deletion.
    """
    list_sizes = stored(
        _map_in_arrow(texts, scheme.subsets, SUBSETS_SCHEMA).groupBy("subset").count()
    )
    neighbours = (
        _map_in_arrow(texts, scheme.deletions, DELETIONS_SCHEMA)
        .join(list_sizes.toDF("smaller", "with_smaller"), "smaller")
        .groupBy("subset", "smaller", "with_smaller")
        .agg(F.sum("sets").alias("with_larger"))
    )
    neighbours = stored(neighbours)
    reverse_cols = F.col("smaller").alias("subset"), F.col("with_larger").alias("near")
    partial_costs = [
        list_sizes.filter(F.col("count") > 1).select(
            "subset", (F.col("count") - 1).alias("equal")
        ),
        neighbours.select("subset", "smaller", F.col("with_smaller").alias("near")),
        neighbours.select(*reverse_cols, F.lit(True).alias("has_larger")),
    ]
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in ("equal", "near"))
    has_larger = (F.count("has_larger") > 0).alias("has_larger")
    smaller = F.collect_list("smaller").alias("smaller")
    return stored(
        union_all(partial_costs).groupBy("subset").agg(*totals, has_larger, smaller)
    )


def _allocate_probes(subsets: DataFrame, probe_costs: DataFrame) -> DataFrame:
    """Return the posting lists to read (``probes``) and be indexed in (``joins``) per set and band.

    A subset's hash keys the list of sets that have it, and its bitwise complement keys the list of
    sets that have it as a deletion. Each set skips its ``slack`` most expensive probes. A second
    probe depends on the first, so it never ranks as cheaper. A set whose probes all find empty
    lists has no match.
    """
    subset = F.col("subset")
    equal_count = F.col("equal")
    exact_lists = F.array_compact(F.array(F.when(equal_count > 0, subset)))
    deletion_lists = F.array_compact(
        F.array(F.when(F.col("has_larger"), F.bitwise_not(subset)))
    )

    def build_probe(number: int, cost: Column, lists: Column) -> Column:
        probe_number = F.lit(number).alias("turn")
        return F.struct(cost.alias("cost"), subset, probe_number, lists.alias("lists"))

    probes = F.array(
        build_probe(1, equal_count, exact_lists),
        build_probe(
            2, F.greatest(equal_count, "near"), F.concat("smaller", deletion_lists)
        ),
    )
    index_keys = F.array_append(
        F.transform("smaller", lambda x: F.bitwise_not(x)), subset
    )
    probes_by_cost_desc = F.sort_array(F.flatten(F.collect_list(probes)), asc=False)
    selected_lists = F.slice(
        F.col("choices")["lists"], F.col("slack").cast("int") + 1, F.size("choices")
    )
    return (
        subsets.join(probe_costs, "subset")
        # A set's subsets are spread across tasks, so partial aggregation would only inflate the shuffle.
        .repartition("id")
        .groupBy("id", "band", "slack")
        .agg(
            probes_by_cost_desc.alias("choices"),
            F.flatten(F.collect_list(index_keys)).alias("joins"),
            F.sum(equal_count).alias("centrality"),
        )
        .select("id", "centrality", F.flatten(selected_lists).alias("probes"), "joins")
        .filter(F.size("probes") > 0)
    )


def _pivot_pairs(plans: DataFrame) -> DataFrame:
    """Pair each set with the most frequent pivot (most central member) of the lists it probes."""
    members = plans.select("id", "centrality", F.explode("joins").alias("list"))
    pivot = F.min(F.struct((-F.col("centrality")).alias("remoteness"), "id")).alias(
        "pivot"
    )
    return (
        plans.select("id", F.explode("probes").alias("list"))
        .join(stored(members.groupBy("list").agg(pivot)), "list")
        .filter(F.col("id") != F.col("pivot.id"))
        .groupBy("id")
        .agg(F.mode("pivot", deterministic=True)["id"].alias("other"))
    )


def _verified(pairs: DataFrame, sets: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    distinct_pairs = pairs.select("id", "other").distinct()
    texts = sets.select("id", "text")
    text_pairs = distinct_pairs.join(texts, "id").join(
        texts.toDF("other", "other_text"), "other"
    )
    return stored(_map_in_arrow(text_pairs, scheme.similar_pairs, LINKS_SCHEMA))


def _get_unresolved_list_entries(plans: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the probe and member entries of each probed ``list`` that spans multiple components."""
    labelled_plans = _with_component(plans, labels)
    entries_by_role = {
        role
        == "probes": labelled_plans.select(
            "id", "component", F.explode(role).alias("list")
        )
        for role in ("probes", "joins")
    }
    entries = union_with_label("probes", entries_by_role)
    is_unresolved = F.bool_or("probes") & (F.min("component") < F.max("component"))
    lists = (
        entries.groupBy("list")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .select("list")
    )
    return stored(
        entries.join(broadcast_if_small(lists), "list", "left_semi").drop("component")
    )


def _generate_candidate_pairs(
    entries: DataFrame,
    sets: DataFrame,
    labels: DataFrame,
    scheme: SimilarityScheme,
    max_candidates: int,
) -> DataFrame:
    """Generate candidate pairs across components.

    Both sets in a similar pair find each other, so only the one in the smaller component needs to
    probe. Members of a very large component are therefore never compared with each other.
    """
    component_sizes = stored(
        labels.groupBy("component").agg(F.count("*").alias("weight"))
    )
    rank = F.struct(F.zeroifnull("weight").alias("weight"), "component")
    weighted_entries = _with_component(entries, labels).join(
        component_sizes, "component", "left"
    )
    entries = stored(
        weighted_entries.select("list", "id", "probes", rank.alias("rank"))
    )
    tiled_lists = _with_tile_grid(stored(_find_multi_component_lists(entries)))
    total_rows = tiled_lists.agg(F.sum("load")).first()[0] or 0
    num_tasks = bucket_count(sets.sparkSession, total_rows, _ROWS_PER_TASK)

    def generate_candidates(tiles: pa.Table) -> pa.Table:
        return scheme.proposals(tiles, max_candidates)

    is_probe, rank = F.col("probes"), F.col("rank")
    num_own_blocks = F.when(is_probe, F.col("down")).otherwise(F.col("across"))
    num_other_blocks = F.when(is_probe, F.col("across")).otherwise(F.col("down"))
    own_block = F.pmod(F.xxhash64("list", "id"), num_own_blocks)
    other_block = F.col("block")
    tile = F.when(is_probe, F.xxhash64("list", own_block, other_block)).otherwise(
        F.xxhash64("list", other_block, own_block)
    )
    return (
        entries.join(tiled_lists, "list")
        .filter(F.when(is_probe, rank < F.col("top")).otherwise(rank > F.col("bottom")))
        .join(sets.select("id", "sketch.*"), "id")
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), num_other_blocks - 1))
        )
        .select(tile.alias("tile"), "probes", "id", "size", "bitmap", "rank.*")
        .withColumn("task", F.pmod("tile", F.lit(num_tasks)).cast("int"))
        .repartitionById(get_shuffle_partitions(sets.sparkSession), "task")
        .groupBy("task")
        .applyInArrow(generate_candidates, CANDIDATE_PAIRS_SCHEMA)
    )


def _find_multi_component_lists(entries: DataFrame) -> DataFrame:
    """Return lists spanning multiple components, with counts of the probes and members to compare."""
    role_counts = F.count_if("probes").alias("probing"), F.count_if(
        ~F.col("probes")
    ).alias("members")
    num_probes = F.col("probing")
    num_members = F.col("members")
    return (
        entries.groupBy("list", "rank")
        .agg(*role_counts)
        .groupBy("list")
        .agg(
            (F.sum(num_probes) - F.max_by(num_probes, "rank")).alias("probing"),
            (F.sum(num_members) - F.min_by(num_members, "rank")).alias("members"),
            F.max("rank").alias("top"),
            F.min("rank").alias("bottom"),
        )
        .filter((num_probes > 0) & (num_members > 0))
    )


def _with_tile_grid(lists: DataFrame) -> DataFrame:
    """Split each list into a ``down`` by ``across`` grid of tiles, sized to balance task load."""
    num_probes = F.col("probing")
    num_members = F.col("members")
    total_rows = lists.agg(F.sum(num_probes + num_members)).first()[0] or 0
    min_rows, max_rows = TILE_ROWS
    tile_size = min(
        max(total_rows // get_shuffle_partitions(lists.sparkSession) // 2, min_rows),
        max_rows,
    )
    probe_blocks = F.ceil(num_probes / tile_size)
    member_blocks = F.ceil(num_members / tile_size)
    replicated_rows = num_probes * member_blocks + num_members * probe_blocks
    return lists.withColumns(
        {"down": probe_blocks, "across": member_blocks, "load": replicated_rows}
    )

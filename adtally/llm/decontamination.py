"""Benchmark decontamination using a prefix-filtered set join and only DataFrame functions.

A benchmark window is represented as a set of shingles with their offsets. If a document span must
contain ``needed`` of a window's ``n`` shingles, it contains at least one of any ``n - needed + 1``.
Only that many shingles, the rarest in the corpus, are therefore joined to the documents. Each match
gives a candidate position for the window. Length and position filters prune impossible candidates,
and the rest are verified by comparing their words exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import (
    ascii_lower,
    pack_columns,
    covered,
    select_evaluated_once,
    merge_spans,
    stored,
    unpack_columns,
)

# Runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
FILTER_BLOCKS = 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text``.

    Texts are compared word by word, with A to Z lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. It matches a document span of
    the same length if at least the fraction ``containment`` of its shingles appear at the same
    offsets; a value of 1 requires identical words.

    The added columns are ``n_words``; ``spans``, the matched word ranges, zero-based and
    end-exclusive; ``n_hit``, the number of words in those spans; ``item_ids``, sorted and distinct;
    and ``contaminated``. Null and empty texts in either input have no words, and texts are never
    truncated. Each row is evaluated on its own text, even if its id is null or duplicated. An item
    with a null id still matches but is omitted from ``item_ids``. With an empty benchmark, no
    document is contaminated. Other columns pass through, and empty input gives empty output.
    """
    item_windows = _item_windows(benchmark, window_words)
    matches = _find_window_matches(docs, item_windows, shingle_words, containment)
    item_ids = (
        matches.select("key", "window")
        .distinct()
        .join(item_windows, "window")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    hits = stored(merge_spans(matches, "key").join(item_ids, "key"))
    n_words = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    return unpack_columns(
        pack_columns(docs, key=_text_join_key(), n_words=n_words).join(
            hits, "key", "left"
        ),
        "n_words",
        F.zeroifnull(covered(F.col("spans"))).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("spans").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    matches = _find_window_matches(
        docs, _item_windows(benchmark, window_words), shingle_words, containment
    )
    matched_keys = stored(matches.select("key").distinct())
    return unpack_columns(
        pack_columns(docs, key=_text_join_key()).join(matched_keys, "key", "left_anti")
    )


def _text_join_key() -> Column:
    """Build a null-safe join key for a row's text. Unlike nulls, structs with null fields match."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _find_window_matches(
    docs: DataFrame, item_windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return ``key``, ``window``, ``start`` and ``end`` for every window match in a text."""
    if shingle_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "shingles need a word, and containment lies above 0 and up to 1"
        )
    texts = docs.select(_text_join_key().alias("key"), "text")
    windows = _with_shingle_counts(item_windows, shingle_words, containment)
    widths = [width for (width,) in windows.select("width").distinct().collect()]
    shingles = _corpus_shingles(texts, widths or [shingle_words])
    prefixes = stored(_rarest_prefixes(windows, shingles, shingle_words))
    return stored(
        _verified(texts, stored(_find_candidate_positions(shingles, prefixes)))
    )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(WORD_PATTERN), 0)


def _shingle_hash(words: str, position: str, width: int) -> Column:
    """Hash the ``width`` words starting at ``position``.

    Out-of-range words are null and do not affect the hash, so a short window hashes as its own words.
    """
    return F.xxhash64(
        *(F.get(words, F.col(position) + offset) for offset in range(width))
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    if window_words < 1:
        raise ValueError("windows need a word")
    items = select_evaluated_once(benchmark, "item_id", words=_words("text")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.slice("words", F.col("start"), window_words).alias("window")
    return stored(
        items.withColumn("start", F.explode(starts))
        .select("item_id", window)
        .distinct()
    )


def _with_shingle_counts(
    item_windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return distinct windows with their shingle width, shingle count and required match count."""
    width = F.least(F.size("window"), F.lit(shingle_words))
    num_shingles = F.size("window") - width + 1
    min_matches = F.ceil(num_shingles * F.lit(Decimal(str(containment)))).cast("int")
    columns = {"width": width, "size": num_shingles, "needed": min_matches}
    return item_windows.select("window").distinct().withColumns(columns)


def _corpus_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return one shingle hash per text, word position and benchmark shingle width."""
    tokenized = select_evaluated_once(texts, key=F.col("key"), words=_words("text"))
    positions = tokenized.select("*", F.posexplode("words").alias("position", "word"))
    hashes = F.array(*(_shingle_hash("words", "position", width) for width in widths))
    return positions.select(
        "key",
        F.size("words").alias("n_words"),
        "position",
        F.explode(hashes).alias("shingle"),
    )


def _apply_bloom_filter(shingles: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prune shingles with a Bloom filter of ``wanted`` to avoid shuffling most of the corpus.

    The filter is a table of at most ``FILTER_BLOCKS`` rows, regardless of the benchmark size.
    """
    block = F.pmod("shingle", F.lit(FILTER_BLOCKS))
    mask = F.expr(
        "shiftleft(1L, int(shingle >> 58)) | shiftleft(1L, int(shingle >> 52))"
    )
    bloom_filter = stored(
        wanted.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("taken"))
    )
    might_contain = (block == F.col("block")) & (
        mask.bitwiseAND(F.col("taken")) == mask
    )
    return shingles.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _rarest_prefixes(
    windows: DataFrame, shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each window's prefix of rarest shingles, excluding those absent from the corpus."""
    offsets = F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    window_shingles = windows.withColumn("offset", offsets).withColumn(
        "shingle", _shingle_hash("window", "offset", shingle_words)
    )
    frequencies = stored(
        _apply_bloom_filter(shingles, window_shingles).groupBy("shingle").count()
    )
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(
            (F.col("rank") <= F.col("size") - F.col("needed") + 1)
            & (F.col("count") > 0)
        )
        .select("shingle", "offset", "window", "width", "needed")
    )


def _find_candidate_positions(shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect the candidate windows for each text, along with their starting word positions."""
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    long_enough = F.col("n_words") >= length
    in_bounds = start.between(0, F.col("n_words") - length)
    candidate = F.struct(start.alias("start"), "window", "width", "needed")
    return (
        _apply_bloom_filter(shingles, prefixes)
        .join(prefixes, "shingle")
        .filter(long_enough & in_bounds)
        .groupBy("key")
        .agg(F.collect_set(candidate).alias("places"))
    )


def _verified(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Verify candidates before exploding them, to avoid copying a text's words for each one."""

    def is_match(candidate: Column) -> Column:
        start = candidate["start"]
        window = candidate["window"]
        width = candidate["width"]
        matched_positions = F.filter(
            F.sequence(F.lit(1), F.size(window) - width + 1),
            lambda pos: F.slice("words", start + pos, width)
            == F.slice(window, pos, width),
        )
        return F.size(matched_positions) >= candidate["needed"]

    return (
        select_evaluated_once(
            texts.join(candidates, "key"), "key", "places", words=_words("text")
        )
        .select("key", F.inline(F.filter("places", is_match)))
        .select(
            "key", "window", "start", (F.col("start") + F.size("window")).alias("end")
        )
    )

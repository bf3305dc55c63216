"""Detect near-duplicate documents with 64-bit SimHash (Charikar, 2002) and an inverted index of its bytes.

Two fingerprints within Hamming distance d have equal bytes in at least 8 - d of their 8 positions.
The index has a posting list of fingerprints for each (position, byte). Only pairs that share at
least 8 - d posting lists become candidates and have their Hamming distance verified.

In a single global index, each posting list would hold 1/256 of the corpus. The index is therefore
sharded on subsets of the bytes, using several masks so that every near-duplicate pair shares at least
one shard. Shard key bytes match for every pair in the shard, so only the other positions are indexed.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from isoclime.llm.batches import slice_by_cost
from isoclime.llm.text import ascii_lower, document_key, join_findings
from isoclime.operators.components import connected_components
from isoclime.operators.grouping import skew_aware_join, with_group_aggregates
from isoclime.session import materialise, shuffle_partitions

BYTES = 8
SEED = 42
MAX_DISTANCE = 3
# Larger shards are split into blocks of about this many fingerprints, and each pair of blocks is compared once.
BLOCK_ROWS = 512
_PAIRS_AT_ONCE = 1 << 20
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a long.

    Each shingle of `shingle_words` words is ASCII-lowercased and hashed by XXH64 with seed 42. A
    bit is set if it is set in over half of the hashes. A shorter text forms a single shingle, and
    a text that is null or has no words gets a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return F.arrow_udf(hash_texts, "long")(text.cast("binary"))


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, with the fingerprint as 16 hex digits.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. component_id
    is the smallest doc_id in the document's connected component. Texts without words are linked
    like any other, and duplicate rows are preserved. Documents with null ids still connect their
    neighbours, but component_id is null only if every id in the component is null.
    """
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 2 * BYTES, "0")).alias(
        "fingerprint"
    )
    members = _find_duplicate_components(documents, shingle_words, max_distance)
    components_df = with_group_aggregates(
        members, ["component"], "key", component_id=(F.min, "key.doc_id")
    )
    return components_df.select("key.doc_id", hex_fingerprint, "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest doc_id in each component from `find_near_duplicates`.

    Null ids sort last. Ties on id are broken by the text hash, and among rows with the same id and
    text an arbitrary one is kept.
    """
    members = (
        _find_duplicate_components(documents, shingle_words, max_distance)
        .groupBy("component", "key")
        .count()
    )
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
    ranked_df = with_group_aggregates(
        members, ["component"], "key", first=(F.min, sort_key)
    )
    flagged_df = ranked_df.withColumn("stays", F.col("key") == F.col("first.key"))
    # Most documents are unique, so join only the keys that are dropped or duplicated.
    affected_keys = materialise(
        flagged_df.filter("NOT stays OR count > 1").select("key", "stays")
    )
    joined_df = join_findings(documents, affected_keys)
    deduplicated_df = joined_df.filter("stays IS NULL")
    if not affected_keys.filter("stays").isEmpty():
        deduplicated_df = deduplicated_df.union(
            joined_df.filter("stays").dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")


def text_components(
    texts: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (fingerprint, key, component) for each distinct (key, text), using only built-in functions.

    Fingerprints and components match `find_near_duplicates`. Each key must identify a single text.
    """
    return _assign_components(
        _compute_fingerprints_native(texts, shingle_words),
        _find_links_native,
        max_distance,
    )


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (a, b) that give the distinct fingerprints the same components as all near-duplicate pairs.

    Each task merges its verified pairs locally and emits at most one edge per group member, so a
    large cluster of near duplicates never produces a row per pair.
    """

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for rows in slice_by_cost(sizes**2, _PAIRS_AT_ONCE):
                members = batch["members"][rows].flatten().to_numpy()
                pairs = _find_near_pairs(
                    members, sizes[rows], batch["mask"][rows].to_numpy(), max_distance
                )
                roots = members[_find_component_roots(len(members), *pairs)]
                yield pa.record_batch(
                    {"a": roots[roots != members], "b": members[roots != members]}
                )

    return _build_shard_groups(fingerprints, max_distance).mapInArrow(
        find_links, "a long, b long"
    )


def _find_links_native(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all near-duplicate pairs (a, b). Distinct neighbours per fingerprint are bounded at any cluster size."""
    members = _build_shard_groups(fingerprints, max_distance).select(
        "members", F.explode("members").alias("a")
    )
    neighbours = F.filter(
        "members",
        lambda b: (F.col("a") < b)
        & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= max_distance),
    )
    return members.select("a", F.explode(neighbours).alias("b"))


def _build_shard_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build (mask, members) groups of bounded size, such that every near-duplicate pair shares at least one."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    masks = F.array(*(F.lit(mask).cast("long") for mask in _shard_masks(max_distance)))
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    entries = entries.withColumn(
        "shard", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    sizes = entries.groupBy("mask", "shard").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")
    )
    entries = skew_aware_join(
        entries, materialise(sizes.filter("blocks > 1")), ["mask", "shard"], "left"
    ).fillna({"blocks": 1})

    block_id = F.pmod(F.xxhash64("fingerprint"), "blocks")
    block_pairs = entries.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block_pairs = block_pairs.withColumns(
        {"low": F.least(block_id, "other"), "high": F.greatest(block_id, "other")}
    )
    group_keys = ["mask", "shard", "low", "high"]
    # Repartition first: rows in a task rarely share a group, so map-side aggregation would not shrink the shuffle.
    partitioned_df = block_pairs.repartition(
        shuffle_partitions(fingerprints.sparkSession), *group_keys
    )
    groups = partitioned_df.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )
    return groups.filter(F.size("members") > 1).select("mask", "members")


def _find_duplicate_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    return _assign_components(
        documents.select(document_key(), fingerprint_col),
        fingerprint_links,
        max_distance,
    )


def _assign_components(
    fingerprints: DataFrame,
    link_fn: Callable[[DataFrame, int], DataFrame],
    max_distance: int,
) -> DataFrame:
    fingerprints = materialise(fingerprints)
    links = link_fn(
        materialise(fingerprints.select("fingerprint").distinct()), max_distance
    )
    members = skew_aware_join(
        fingerprints,
        connected_components(links).toDF("fingerprint", "component"),
        ["fingerprint"],
        "left",
    )
    return members.withColumn("component", F.coalesce("component", "fingerprint"))


def _compute_fingerprints_native(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return (key, fingerprint) using only built-in functions. The values match `fingerprint`."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    # Normalise whitespace first, since splitting on a single character avoids a regular expression.
    normalised = reduce(
        lambda text, space: F.replace(text, F.lit(space), F.lit(" ")),
        "\t\n\v\f\r",
        F.col("text"),
    )
    lowercase_df = texts.withColumn("text", ascii_lower(F.col("text")))
    words_df = lowercase_df.select(
        "key",
        F.explode(F.array(F.array_remove(F.split(normalised, " "), ""))).alias("words"),
    )
    n_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    word_cols = [f"word_{offset}" for offset in range(shingle_words)]
    shifted_words = (
        F.slice("words", offset + 1, n_shingles) for offset in range(shingle_words)
    )
    shingles = words_df.select(
        "key", F.inline_outer(F.arrays_zip(*shifted_words))
    ).toDF("key", *word_cols)
    shingle_hash = F.when(F.col(word_cols[0]).isNull(), 0).otherwise(
        F.xxhash64(F.concat_ws(" ", *word_cols))
    )

    # Each 64-bit sum packs the counts for two bit positions, one in each 32-bit half.
    sum_exprs = (f"sum(shiftright(hash, {bit}) & {1 << 32 | 1})" for bit in range(32))
    aggregates = F.count("*").alias("shingles"), F.expr(
        f"array({', '.join(sum_exprs)})"
    ).alias("sums")
    bit_counts_df = (
        shingles.select("key", shingle_hash.alias("hash"))
        .groupBy("key")
        .agg(*aggregates)
    )
    low = F.transform("sums", lambda packed: packed % 2**32)
    high = F.transform("sums", lambda packed: F.shiftright(packed, 32))

    def append_bit(acc: Column, bit_count: Column) -> Column:
        return F.shiftleft(acc, 1).bitwiseOR(
            (2 * bit_count > F.col("shingles")).cast("long")
        )

    majority_bits = F.aggregate(
        F.reverse(F.concat(low, high)), F.lit(0).cast("long"), append_bit
    )
    return bit_counts_df.select("key", majority_bits.alias("fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only recognise ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(8 * BYTES, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_AT_ONCE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, len(bit_counts)).sum(axis=0, dtype=np.uint32)
    majority_bits = 2 * bit_counts > len(hashes)
    return int.from_bytes(
        np.packbits(majority_bits, bitorder="little"), "little", signed=True
    )


def _shard_masks(max_distance: int) -> list[int]:
    """Return the shard key bitmasks. With the bytes split into d + 2 bands, d differing bits leave at least two equal."""
    bands = np.array_split(np.arange(BYTES), max_distance + 2)
    byte_masks = (
        np.isin(np.arange(BYTES), np.concatenate(pair))
        for pair in combinations(bands, 2)
    )
    return [
        int.from_bytes((0xFF * byte_mask).tolist(), "little", signed=True)
        for byte_mask in byte_masks
    ]


def _find_near_pairs(
    members: np.ndarray, sizes: np.ndarray, masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of near-duplicate fingerprints within each group. Groups are contiguous in `members`."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    encoded_pairs = []
    for shift in range(0, 8 * BYTES, 8):
        indices = np.flatnonzero((masks[group_ids] >> shift) & 0xFF == 0)
        first, second = _posting_list_pairs(
            group_ids[indices] << 8 | (members[indices] >> shift) & 0xFF
        )
        encoded_pairs.append(indices[first] * len(members) + indices[second])
    pairs, match_counts = np.unique(np.concatenate(encoded_pairs), return_counts=True)
    first, second = np.divmod(pairs, len(members))

    shard_bytes = np.bitwise_count(masks.view(np.uint64)) // 8
    is_candidate = match_counts + shard_bytes[group_ids[first]] >= BYTES - max_distance
    first = first[is_candidate]
    second = second[is_candidate]
    is_match = (
        np.bitwise_count((members[first] ^ members[second]).view(np.uint64))
        <= max_distance
    )
    return first[is_match], second[is_match]


def _posting_list_pairs(list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs i < j of entries on the same posting list."""
    order = np.argsort(list_ids, kind="stable")
    n_following = (
        np.searchsorted(list_ids[order], list_ids[order], "right")
        - np.arange(len(list_ids))
        - 1
    )
    first = np.repeat(np.arange(len(list_ids)), n_following)
    offsets = np.arange(len(first)) - np.repeat(
        np.cumsum(n_following) - n_following, n_following
    )
    return order[first], order[first + 1 + offsets]


def _find_component_roots(
    count: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the connected component of each of `count` nodes."""
    roots = np.arange(count)
    while (roots[first] != roots[second]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[first], roots[second]),
            np.minimum(roots[first], roots[second]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

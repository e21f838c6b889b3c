"""SimHash near-duplicate detection using a meet-in-the-middle search over Hamming balls.

Two fingerprints are within Hamming distance d if and only if a variant of one with up to ceil(d/2) flipped bits is
also a variant of the other with up to floor(d/2). Each distinct fingerprint therefore emits every variant in its
half-radius ball, the variants are shuffled, and collisions yield the matching pairs.

For distance 3, a ball has 2,081 variants. The partition key, `route`, is their bit prefix, so all variants of a
fingerprint that share a prefix are shuffled as one row and expanded by the receiving task. Skewed routes are split
on longer prefixes, down to a single variant if needed, where the row count is bounded by the size of a ball.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, shiftrightunsigned, struct, xxhash64

from mastline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
    sorted_distinct,
    to_list_array,
    iter_complete_groups,
)
from mastline.llm.documents import KEY_TYPE, document_key, pack_documents
from mastline.llm.texts import split_batches_by_bytes, split_words
from mastline.operators.components import connected_components
from mastline.operators.kernels import lowest_connected
from mastline.operators.relational import first_per_group, join_dimension, union_all
from mastline.sources.storage import write_and_reload

SHINGLE_SEED = 42
_MIN_ROUTE_BITS = 10
_EXTRA_ROUTE_BITS = 12
_VARIANTS_PER_CHUNK = 2**16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_route_rows: int = 50_000,
) -> DataFrame:
    """Return the `key`, `fingerprint` and group representative's key (`first`) per row of `docs` (`doc_id`, `text`).

    Fingerprints within Hamming distance `max_distance` share an edge, and each group is a connected component. Its
    representative is the row with the smallest id, nulls last. No edge is lost regardless of group size;
    `max_route_rows` only limits how much a task holds in memory at once.

    Null and empty texts have fingerprint zero and are matched normally. Long texts are not truncated, and duplicate
    rows each produce a result. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = write_and_reload(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_df = write_and_reload(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )

    edges = write_and_reload(
        link_similar_fingerprints(distinct_df, max_distance, max_route_rows),
        "fingerprint-links",
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    members = write_and_reload(
        distinct_df.join(components, "fingerprint"), "linked-fingerprints"
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = join_dimension(members, representatives, "component").select(
        "fingerprint", "leader"
    )
    groups = distinct_df.join(assignments, "fingerprint", "left").withColumn(
        "first", coalesce("leader", "first")["key"]
    )
    return join_dimension(fingerprints, groups, "fingerprint").select(
        "key", "fingerprint", "first"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one representative row, with all its columns, per group from `find_near_duplicate_groups`."""
    representatives = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter(col("key") == col("first"))
    deduplicated = first_per_group(
        pack_documents(docs), ["key"], [xxhash64(col("row").cast("string"))]
    )
    return deduplicated.join(representatives.select("key"), "key", "left_semi").select(
        "row.*"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the `key` and 64-bit SimHash `fingerprint` of each document.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, including duplicates. A shingle
    is `shingle_words` consecutive ASCII-lowercased words joined by spaces, or all words if the text has fewer.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, 2**20):
            fingerprints = _majority_bits(*_hash_shingles(batch["text"], shingle_words))
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": fingerprints.view(np.int64)}
            )

    return docs.select(document_key(), "text").mapInArrow(
        fingerprint_batches, f"key {KEY_TYPE}, fingerprint bigint"
    )


def link_similar_fingerprints(
    distinct_df: DataFrame, max_distance: int, max_route_rows: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all fingerprint pairs within `max_distance`."""
    radius = (max_distance + 1) // 2
    variants = distinct_df.select("fingerprint", col("fingerprint").alias("variant"))
    route_bits = max(
        _MIN_ROUTE_BITS, (256 * distinct_df.count() // max_route_rows).bit_length()
    )
    unexpanded_bits = 64
    suffix_bits = max(0, 64 - route_bits)
    edge_dfs = []
    while True:
        variants = _expand_bit_flips(
            variants, range(suffix_bits, unexpanded_bits), radius
        )
        variants = variants.withColumn(
            "route", shiftrightunsigned("variant", suffix_bits)
        )
        skewed_routes = write_and_reload(
            variants.groupBy("route").count().filter(col("count") > max_route_rows),
            "crowded-routes",
        )
        if not suffix_bits or skewed_routes.isEmpty():
            return union_all(
                [*edge_dfs, _link_within_routes(variants, suffix_bits, max_distance)]
            )
        edge_dfs.append(
            _link_within_routes(
                variants.join(skewed_routes, "route", "left_anti"),
                suffix_bits,
                max_distance,
            )
        )
        variants = variants.join(skewed_routes, "route", "left_semi")
        unexpanded_bits = suffix_bits
        suffix_bits = max(0, suffix_bits - _EXTRA_ROUTE_BITS)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(texts)
    joined_words = (
        pc.binary_join(
            to_list_array(words, [0, len(words)]), pa.scalar(" ", words.type)
        )[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    word_counts = np.diff(offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    shingle_starts = concat_ranges(offsets[:-1], shingle_counts)
    spans = zip(
        word_starts[shingle_starts].data,
        (word_starts[shingle_starts + np.repeat(widths, shingle_counts)] - 1).data,
    )
    hashes = (
        xxhash.xxh64_intdigest(joined_words[start:end], SHINGLE_SEED)
        for start, end in spans
    )
    return np.fromiter(hashes, np.uint64, len(shingle_starts)), lengths_to_offsets(
        shingle_counts
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    fingerprints = np.zeros(len(offsets) - 1, np.uint64)
    for bit in range(64):
        fingerprints |= (
            2 * sum_runs(hashes >> bit & 1, offsets) > np.diff(offsets)
        ).astype(np.uint64) << bit
    return fingerprints


def _build_flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip up to `max_flips` of the given bit positions."""
    combinations = (
        positions
        for count in range(max_flips + 1)
        for positions in itertools.combinations(bits, count)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in combinations], np.uint64
    ).view(np.int64)


def _expand_bit_flips(variants: DataFrame, bits: range, radius: int) -> DataFrame:
    """Explode each variant into all flips of `bits` that stay within `radius` of its fingerprint."""
    mask_lists = (
        ", ".join(f"{mask}L" for mask in _build_flip_masks(bits, radius - used_flips))
        for used_flips in range(radius + 1)
    )
    masks_expr = f"array({', '.join(f'array({masks})' for masks in mask_lists)})[bit_count(fingerprint ^ variant)]"
    exploded = variants.selectExpr(
        "fingerprint", "variant", f"explode_outer({masks_expr}) AS mask"
    )
    return exploded.selectExpr("fingerprint", "variant ^ mask AS variant")


def _link_within_routes(
    variants: DataFrame, suffix_bits: int, max_distance: int
) -> DataFrame:
    """Repartition by route, expand the low `suffix_bits` in each task, and link fingerprints whose variants collide."""
    masks = [
        _build_flip_masks(range(suffix_bits), max_flips)
        for max_flips in range((max_distance + 1) // 2 + 1)
    ]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for routes in iter_complete_groups(batches, "route"):
            fingerprints = routes["fingerprint"].to_numpy()
            base_variants = routes["variant"].to_numpy()
            if forests := list(
                _find_collisions(fingerprints, base_variants, masks, max_distance)
            ):
                yield _build_spanning_forest(pa.Table.from_batches(forests))

    return (
        variants.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def _find_collisions(
    fingerprints: np.ndarray,
    base_variants: np.ndarray,
    masks: list[np.ndarray],
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Yield edges by probing the sorted smaller-radius variants with chunks of the larger-radius variants."""
    target_chunks = list(
        _enumerate_variants(fingerprints, base_variants, masks, max_distance // 2)
    )
    if not target_chunks:
        return
    targets = np.concatenate([variants.ravel() for _, variants in target_chunks])
    order = targets.argsort()
    targets = targets[order]
    target_rows = np.concatenate(
        [np.repeat(rows, variants.shape[1]) for rows, variants in target_chunks]
    )[order]
    # Almost no variants have a match. A hash prefilter rejects them faster than a binary search would.
    slot_bits = min(26, (32 * len(targets)).bit_length())
    occupied = np.zeros(2**slot_bits, bool)
    occupied[_hash_to_slots(targets, slot_bits)] = True

    for rows, variants in _enumerate_variants(
        fingerprints, base_variants, masks, (max_distance + 1) // 2
    ):
        probe_indices = np.flatnonzero(
            occupied[_hash_to_slots(variants.ravel(), slot_bits)]
        )
        probes = variants.ravel()[probe_indices]
        match_starts = targets.searchsorted(probes)
        match_counts = targets.searchsorted(probes, side="right") - match_starts
        a = np.repeat(rows[probe_indices // variants.shape[1]], match_counts)
        b = target_rows[concat_ranges(match_starts, match_counts)]
        a, b = np.divmod(
            sorted_distinct(
                (a * len(fingerprints) + b)[fingerprints[a] < fingerprints[b]]
            ),
            len(fingerprints),
        )
        within_distance = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        if within_distance.any():
            yield _build_spanning_forest(
                pa.table(
                    {
                        "a": fingerprints[a[within_distance]],
                        "b": fingerprints[b[within_distance]],
                    }
                )
            )


def _enumerate_variants(
    fingerprints: np.ndarray,
    base_variants: np.ndarray,
    masks: list[np.ndarray],
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices, each with a matrix of those rows' variants within `radius`."""
    used_flips = np.bitwise_count((fingerprints ^ base_variants).view(np.uint64))
    for remaining_flips in range(radius + 1):
        rows = np.flatnonzero(used_flips == radius - remaining_flips)
        chunk_size = max(1, _VARIANTS_PER_CHUNK // len(masks[remaining_flips]))
        for start in range(0, len(rows), chunk_size):
            chunk_rows = rows[start : start + chunk_size]
            yield chunk_rows, base_variants[chunk_rows, None] ^ masks[remaining_flips]


def _hash_to_slots(variants: np.ndarray, slot_bits: int) -> np.ndarray:
    return (
        variants.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - slot_bits)
    ).view(np.int64)


def _build_spanning_forest(edges: pa.Table) -> pa.RecordBatch:
    star_edges = lowest_connected(edges).rename_columns(["a", "b"])
    return star_edges.filter(pc.not_equal(star_edges["a"], star_edges["b"]))

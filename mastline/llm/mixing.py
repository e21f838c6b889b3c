"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source is a stream of its documents in random order, repeated or truncated to its target word count and divided
into blocks. The tree recursively splits the sources' exact block quotas between halves of the shards. Each shard then
takes its quota from a disjoint range of the source's permuted blocks and randomises the order of its own blocks. Only
keys and sizes are shuffled until the texts are joined back, and everything runs in the JVM.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from mastline.llm.dealing import (
    even_bounds,
    with_shuffled_offset,
    build_splitting_tree,
    with_bin,
)
from mastline.llm.documents import document_key, pack_documents
from mastline.operators.ordering import with_row_number
from mastline.sources.storage import write_and_reload

# Maps a source's name and index to its weight. Indices are zero-based, with names sorted by code point, nulls last.
WeightFunction = Callable[[Column, Column], Column]


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name. Unlisted sources, including null, get `default`."""

    def get_weight(source: Column, place: Column) -> Column:
        return coalesce(
            *(when(source == name, float(value)) for name, value in weights.items()),
            lit(default),
        )

    return get_weight


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns `weights` round-robin to the sources in name order."""
    return lambda source, place: lit([float(weight) for weight in weights])[
        place % len(weights)
    ]


@dataclass(frozen=True)
class MixPlan:
    """How much a mix samples from each source and document, and the shard assignment of each draw.

    `sources`: `source`, `source_no`, `source_size` and `target`, in words.
    `sizes`: `key`, `source_no` and `size` of every document.
    `draws`: one row per draw of a document, with its `key`, `source_no`, `size`, `epoch`, `shard`, the `slot` of its
    block in the shard, its `offset` in the block, and the number of words `taken`. That equals `size`, except for the
    one document in which a source reaches its target.
    `repeats`: each `key` that was duplicated before disambiguation, or None if all keys were unique.
    """

    sources: DataFrame
    sizes: DataFrame
    draws: DataFrame
    repeats: DataFrame | None

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken`, `source` and `first_place` per document."""
        first_position = F.min(struct("shard", "slot")).alias("first_place")
        draw_totals = self.draws.groupBy("key", "source_no").agg(
            F.sum("taken").alias("taken"), first_position
        )
        usage = self.sizes.join(draw_totals, ["key", "source_no"], "left").join(
            self.sources, "source_no"
        )
        usage = usage.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_place",
        )
        return usage.fillna(0, "taken")

    def documents(self, docs: DataFrame, place: str | None = "place") -> DataFrame:
        """Return the mixed corpus: each row of `docs` once per draw, with a struct sort key named by `place`, if set.

        Texts are never truncated: the document in which a source reaches its target is included if at least half of it
        is sampled. An existing column named by `place` is replaced, and all others pass through.
        """
        rows = pack_documents(docs)
        if self.repeats is not None:
            rows = _disambiguate_duplicate_keys(
                rows.select("*", _null_safe_source_key("row.source")), self.repeats
            )
        rows = rows.join(self.draws.filter(2 * col("taken") >= col("size")), "key")
        if place:
            rows = rows.withColumn(
                "row",
                col("row").withField(place, struct("shard", "slot", "offset", "epoch")),
            )
        return rows.select("row.*")


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    shards: int = 16,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `text`, `source`) containing `fraction` times their total word count.

    Words are allocated to sources by weight. No source is repeated beyond `max_epochs`; its excess is redistributed to
    the others by weight. Each source meets its target to the nearest word, and shards differ by at most one block.
    Words are separated by ASCII whitespace. The result is deterministic for the same rows and arguments.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null and empty texts
    have size 0 and are never sampled. A long text belongs to the block where it starts. Duplicate rows are separate
    documents. Other columns are ignored, and empty input produces an empty mix.
    """
    if shards < 1 or block_words < 1:
        raise ValueError("There must be at least one shard, and one word in a block.")
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))
    doc_sizes = docs.select(
        document_key(), _null_safe_source_key(), word_count.cast("bigint").alias("size")
    )
    doc_sizes = write_and_reload(doc_sizes.hint("rebalance"), "document-sizes")
    duplicate_keys = doc_sizes.groupBy("key").count().filter("count > 1").select("key")
    duplicate_keys = (
        None
        if duplicate_keys.isEmpty()
        else write_and_reload(duplicate_keys, "repeated-keys")
    )
    if duplicate_keys is not None:
        doc_sizes = write_and_reload(
            _disambiguate_duplicate_keys(doc_sizes, duplicate_keys), "document-sizes"
        )

    # Materialised tables have a known size, so Spark broadcasts them only if small and otherwise splits skewed sources.
    totals = doc_sizes.groupBy(col("origin.source").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    sources = write_and_reload(
        _with_targets(totals, weight_fn, fraction, max_epochs), "source-targets"
    )
    sizes = doc_sizes.join(
        sources.select(_null_safe_source_key(), "source_no"), "origin"
    ).drop("origin")

    streams = write_and_reload(
        _build_source_streams(sizes, sources, block_words, seed), "source-streams"
    )
    blocks = streams.select("source_no", "block").distinct()
    quotas = write_and_reload(
        compute_shard_quotas(blocks, shards, seed), "shard-quotas"
    )
    permuted = with_shuffled_offset(blocks, "turn", "source_no", ["block"], seed)
    assigned = write_and_reload(
        with_bin(permuted.join(quotas, "source_no"), "shard", "turn", "bounds", shards),
        "drawn-blocks",
    )
    shuffled = with_shuffled_offset(
        assigned, "slot", "shard", ["source_no", "block"], seed
    )
    return MixPlan(
        sources,
        sizes,
        streams.join(shuffled, ["source_no", "block"]).drop("block", "turn"),
        duplicate_keys,
    )


def compute_shard_quotas(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return the cumulative per-shard block quotas of each `source_no`, as `bounds`."""
    ends = (
        blocks.groupBy("source_no")
        .count()
        .withColumn("end", F.sum("count").over(Window.orderBy("source_no")))
    )
    root = ends.agg(
        array_prepend(sort_array(collect_list("end")), 0).alias("kinds"),
        coalesce(F.max("end"), lit(0)).alias("total"),
    )
    leaves = build_splitting_tree(
        root.withColumn("sizes", even_bounds("total", shards)), shards, seed
    )
    counts = expr(
        "transform(slice(kinds, 2, size(kinds)), (reached, i) -> reached - kinds[i])"
    )
    quotas = leaves.select("part", posexplode(counts).alias("kind", "quota"))
    cumulative = quotas.withColumn(
        "bound", F.sum("quota").over(Window.partitionBy("kind").orderBy("part"))
    )
    bounds = cumulative.groupBy("kind").agg(
        array_prepend(sort_array(collect_list("bound")), 0).alias("bounds")
    )
    source_indices = ends.select(
        "source_no", (row_number().over(Window.orderBy("source_no")) - 1).alias("kind")
    )
    return source_indices.join(bounds, "kind").drop("kind")


def _null_safe_source_key(source_col: str = "source") -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source_col).cast("string").alias("source")).alias("origin")


def _disambiguate_duplicate_keys(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Assign a unique key to each row whose `key` is in `duplicate_keys`, however many rows share it.

    Rows with the same `key` and `origin` get the same set of new keys regardless of their other columns, so sizes and
    texts that were disambiguated separately still join.
    """
    tiebreakers = {
        "content": xxhash64(struct("*").cast("string")),
        "any_order": monotonically_increasing_id(),
    }
    duplicates = with_row_number(
        df.join(duplicate_keys, "key", "left_semi").withColumns(tiebreakers),
        ["key", "origin", *tiebreakers],
        "copy",
    )
    rekeyed = duplicates.withColumn(
        "key", col("key").withField("text_hash", xxhash64("key.text_hash", "copy"))
    )
    return df.join(duplicate_keys, "key", "left_anti").unionByName(
        rekeyed.select(df.columns)
    )


def _with_targets(
    totals: DataFrame, weight_fn: WeightFunction, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling. The windows process one row per source.

    Sources saturate in order of capacity per unit weight. Each source gives a candidate level (words per unit weight)
    by assuming that only the sources before it are saturated. No candidate exceeds the true level and one equals it,
    so the maximum is used.
    """
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    indexed = totals.withColumn(
        "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    weighted = indexed.withColumn(
        "weight", greatest(weight_fn(col("source"), col("source_no")), lit(0.0))
    )

    saturation_level = try_divide(capacity, weight)
    prefix_window = Window.orderBy(saturation_level.asc_nulls_last(), "source_no")
    suffix_window = Window.orderBy(
        saturation_level.desc_nulls_first(), desc("source_no")
    )
    global_window = Window.partitionBy()
    remaining = fraction * F.sum("source_size").over(global_window) - (
        F.sum(capacity).over(prefix_window) - capacity
    )
    levels = weighted.withColumn(
        "level", try_divide(remaining, F.sum(weight).over(suffix_window))
    )
    target = least(
        capacity.cast("double"),
        weight * coalesce(F.max("level").over(global_window), lit(0.0)),
    )
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def _build_source_streams(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled documents, repeat them in epochs up to its target, and number the blocks."""
    doc_offsets = with_shuffled_offset(
        sizes.filter("size > 0"), "start", "source_no", ["key"], seed, col("size")
    )
    targets = sources.select(
        "source_no", "source_size", F.round("target").cast("bigint").alias("wanted")
    )
    return (
        doc_offsets.join(targets, "source_no")
        .filter("start < wanted")
        .select(
            "*",
            posexplode(sequence("start", col("wanted") - 1, "source_size")).alias(
                "epoch", "at"
            ),
        )
        .selectExpr(
            "key",
            "source_no",
            "size",
            "epoch",
            "least(size, wanted - at) AS taken",
            f"at div {block_words} AS block",
            f"at % {block_words} AS offset",
        )
    )

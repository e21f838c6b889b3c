"""Shuffle rows uniformly into shards of exactly equal size, using a hypergeometric communication matrix.

The matrix specifies how many rows each partition sends to each shard. It is sampled from the row counts alone, with
the distribution induced by a uniform permutation (Gustedt, "Randomized permutations in a coarse grained parallel
environment"). Each partition permutes its rows and splits them according to its matrix row, and each shard permutes
the rows it receives. There is no global sort, no task holds a whole shard, and everything runs in the JVM.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from mastline.llm.dealing import (
    even_bounds,
    with_shuffled_offset,
    build_splitting_tree,
    with_bin,
)
from mastline.operators.ordering import with_row_number
from mastline.sources.storage import write_and_reload, write_parquet

_MIN_PARTITIONS = 256


def assign_shards(
    rows: DataFrame, shards: int, seed: int = 0, rows_per_partition: int = 200_000
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` in it, both zero-based. Shard sizes differ by at most one.

    The result depends only on the rows and arguments, not on the input layout or cluster configuration. The input is
    read twice, so materialise it first if it is nondeterministic.

    Nulls and empty or long texts need no special handling, each duplicate row gets its own position, and empty input
    produces empty output. Existing `shard` or `slot` columns are replaced; all others pass through.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    packed = rows.drop("shard", "slot").select(struct("*").alias("row"))
    packed, hash_counts = _hash_and_count_rows(
        packed, most_copies=max(1, rows_per_partition // 100)
    )
    partitions = max(
        _MIN_PARTITIONS,
        (hash_counts.agg(F.sum("rows")).first()[0] or 0) // rows_per_partition,
    )
    partition_id = pmod("content", lit(partitions)).cast("int").alias("part")
    matrix = write_and_reload(
        communication_matrix(
            hash_counts.select(partition_id, "rows"), partitions, shards, seed
        ),
        "communication-matrix",
    )

    duplicate_number = row_number().over(
        Window.partitionBy("part", "content").orderBy("content")
    )
    shuffle_window = Window.partitionBy("part").orderBy(
        xxhash64(lit(seed), "content", "repeat"), "content", "repeat"
    )
    ranked = (
        packed.select("*", partition_id)
        .repartition("part")
        .withColumn("repeat", duplicate_number)
    )
    ranked = ranked.select(
        "row",
        "part",
        (row_number().over(shuffle_window) - 1).cast("bigint").alias("rank"),
    )
    assigned = with_bin(ranked.join(matrix, "part"), "shard", "rank", "bounds", shards)

    # The matrix alone determines each rank's shard, so shard-side counts are computed without scanning the rows.
    partition_size = element_at("bounds", -1)
    ranks = matrix.filter(partition_size > 0).withColumn(
        "rank", explode(sequence(lit(0).cast("bigint"), partition_size - 1))
    )
    assigned_ranks = with_bin(ranks, "shard", "rank", "bounds", shards)
    shuffled = with_shuffled_offset(
        assigned, "slot", "shard", ["part", "rank"], seed, census=assigned_ranks
    )
    return shuffled.select("row.*", "shard", "slot")


def communication_matrix(
    senders: DataFrame, partitions: int, shards: int, seed: int
) -> DataFrame:
    """For each `part` in `senders`, return the cumulative number of `rows` sent to each shard, as `bounds`."""
    all_partitions = senders.sparkSession.range(-1, partitions).select(
        col("id").cast("int").alias("part")
    )
    counts = (
        senders.unionByName(all_partitions.withColumn("rows", lit(0)))
        .groupBy("part")
        .agg(F.sum("rows").alias("rows"))
    )
    ends = counts.select(F.sum("rows").over(Window.orderBy("part")).alias("end"))
    root = ends.agg(
        sort_array(collect_list("end")).alias("sizes"), F.max("end").alias("total")
    )
    leaves = build_splitting_tree(
        root.withColumn("kinds", even_bounds("total", shards)), partitions, seed
    )
    return leaves.withColumnRenamed("kinds", "bounds")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, partitioned by shard. Reading a shard's files in name order gives slot order."""
    write_parquet(
        sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        ),
        folder,
        "shard",
    )


def _hash_and_count_rows(
    packed: DataFrame, most_copies: int
) -> tuple[DataFrame, DataFrame]:
    """Return each `row` with its `content` hash, and the number of `rows` per hash.

    Identical rows share a partition. To avoid skew, hashes with more than `most_copies` rows are salted with a row
    number. The numbering order does not matter because the rows are identical.
    """
    packed = packed.withColumn("content", xxhash64(col("row").cast("string")))
    hash_counts = write_and_reload(
        packed.groupBy("content").agg(count("*").alias("rows")), "row-contents"
    )
    is_skewed = col("rows") > most_copies
    if hash_counts.filter(is_skewed).isEmpty():
        return packed, hash_counts

    skewed_keys = write_and_reload(hash_counts.filter(is_skewed), "crowded-contents")
    skewed_rows = packed.join(skewed_keys, "content", "left_semi").withColumn(
        "any_order", monotonically_increasing_id()
    )
    salted = with_row_number(skewed_rows, ["content", "any_order"], "copy").selectExpr(
        "row", "xxhash64(content, copy) AS content"
    )
    return (
        packed.join(skewed_keys, "content", "left_anti").unionByName(salted),
        hash_counts.filter(~is_skewed).unionByName(
            salted.selectExpr("content", "1 AS rows")
        ),
    )

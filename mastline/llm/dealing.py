"""Exact random partitioning in SQL: hypergeometric sampling, a splitting tree built on it, and random permutations.

All randomness comes from hashing the seed with the context of each draw, so reruns and task retries are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, shiftright, when, xxhash64

_LEVELS_PER_TASK = 5


def even_bounds(total: str, num_parts: int) -> Column:
    """Return the offsets, from 0, that split the column `total` into `num_parts` sizes differing by at most one."""
    return expr(
        f"transform(sequence(0L, {num_parts}L), i -> i * ({total} div {num_parts}) + least(i, {total} % {num_parts}))"
    )


def hypergeometric_sql(good: str, total: str, draws: str, seeds: str) -> str:
    """Build SQL that samples the number of `good` items among `draws` taken without replacement from `total`.

    Uses the Gumbel-max trick: accumulate the log ratios of successive outcome probabilities, add Gumbel noise and
    take the argmax. Only tail outcomes too unlikely for a 53-bit random number to select are skipped,
    so the cost grows with the square root of the counts.
    """
    mean = "(urn.draws * (urn.good / greatest(urn.total, 1)))"
    max_deviation = f"(9 * sqrt({mean} * (1 - urn.good / greatest(urn.total, 1))) + 20)"
    lower_bound = f"greatest(0L, urn.draws + urn.good - urn.total, floor({mean} - {max_deviation}))"
    upper_bound = f"least(urn.good, urn.draws, ceil({mean} + {max_deviation}))"
    pmf_ratio = "(urn.good - k) / (k + 1) * (urn.draws - k) / (urn.total - urn.good - urn.draws + k + 1)"
    gumbel_noise = "-ln(-ln((shiftrightunsigned(xxhash64(urn.seed, k), 12) + 0.5D) / 4503599627370496D))"
    return f"""transform(
        array(named_struct('good', {good}, 'total', {total}, 'draws', {draws}, 'seed', xxhash64({seeds}))),
        urn -> aggregate(
            sequence({lower_bound}, {upper_bound}),
            named_struct('weight', 0D, 'best', named_struct('mark', double('-inf'), 'k', 0L)),
            (walk, k) -> named_struct(
                'weight', walk.weight + ln({pmf_ratio}),
                'best', greatest(walk.best, named_struct('mark', walk.weight + {gumbel_noise}, 'k', k))),
            walk -> walk.best.k))[0]"""


def build_splitting_tree(root: DataFrame, num_parts: int, seed: int) -> DataFrame:
    """Allocate items of several categories to parts of given sizes exactly as a uniform shuffle would, using only counts.

    `root` is one row with two arrays of cumulative counts from 0 to the number of items: `kinds` by category, and
    `sizes` for the `num_parts` parts. Each level halves the parts and splits the categories between the halves with
    one multivariate hypergeometric draw. Returns one row per `part` with its cumulative category counts in `kinds`.
    """
    nodes = root.select(lit(0).alias("part"), "sizes", "kinds")
    midpoint = "int(size(sizes) div 2)"
    children_sql = f"""inline(array(
        named_struct('part', part, 'sizes', slice(sizes, 1, {midpoint} + 1), 'kinds', drawn),
        named_struct(
            'part', part + {midpoint},
            'sizes', slice(sizes, {midpoint} + 1, size(sizes)),
            'kinds', zip_with(kinds, drawn, (held, gone) -> held - gone))))"""
    for level in range((num_parts - 1).bit_length()):
        if level and level % _LEVELS_PER_TASK == 0:
            nodes = nodes.repartition(2**level, "part")
        sample_sql = _multivariate_hypergeometric_sql(
            "kinds", f"sizes[{midpoint}] - sizes[0]", f"{seed}, {level}, part"
        )
        nodes = nodes.selectExpr("*", f"explode_outer(array({sample_sql})) AS drawn")
        nodes = nodes.selectExpr(children_sql).filter("size(sizes) > 1")
    return nodes.select("part", "kinds")


def with_bin(
    df: DataFrame, output_col: str, value_col: str, bounds_col: str, num_bins: int
) -> DataFrame:
    """Add the bin index of `value_col` by binary search over the cumulative `bounds_col`, then drop `bounds_col`."""
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range((num_bins - 1).bit_length())):
        candidate_bin = col(output_col) + 2**power
        df = df.withColumn(
            output_col,
            when(
                get(bounds_col, candidate_bin) <= col(value_col), candidate_bin
            ).otherwise(col(output_col)),
        )
    return df.drop(bounds_col)


def with_shuffled_offset(
    df: DataFrame,
    output_col: str,
    group_col: str,
    id_cols: Sequence[str],
    seed: int,
    weight: Column | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Randomly permute each group and add each row's offset: the total `weight` of preceding rows (default 1 each).

    `id_cols` must uniquely identify rows within a group, and `group_col` must not be null. To handle groups of any
    size, the random order is split into range buckets based on the shuffle partition count; the result does not depend
    on that count. Bucket sizes come from `census`, if given: a cheaper DataFrame with the same groups, IDs and weights.
    """
    weight = lit(1) if weight is None else weight
    sort_key = xxhash64(lit(seed), lit(output_col), group_col, *id_cols)
    bucket_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    bucket = shiftright(sort_key, 64 - bucket_bits).alias("lot_range")

    def sum_preceding(values: Column, window: Window) -> Column:
        return (
            F.sum(values).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - values
        )

    bucket_sizes = (
        (df if census is None else census)
        .groupBy(group_col, bucket)
        .agg(F.sum(weight).alias("range_size"))
    )
    bucket_start = sum_preceding(
        col("range_size"), Window.partitionBy(group_col).orderBy("lot_range")
    )
    bucket_offsets = bucket_sizes.select(
        group_col, "lot_range", bucket_start.alias("range_start")
    )
    # A sort-merge join produces the partitioning the window needs, so the rows are shuffled only once.
    bucketed_df = df.select("*", bucket).join(
        bucket_offsets.hint("merge"), [group_col, "lot_range"]
    )
    offset_in_bucket = sum_preceding(
        weight, Window.partitionBy(group_col, "lot_range").orderBy(sort_key, *id_cols)
    )
    return bucketed_df.withColumn(
        output_col, col("range_start") + offset_in_bucket
    ).drop("lot_range", "range_start")


def _multivariate_hypergeometric_sql(
    cumulative_counts: str, draws: str, seeds: str
) -> str:
    """Build SQL that samples cumulative category counts for `draws` items by repeatedly bisecting the categories."""
    depth = f"greatest(1, int(ceil(log2(size({cumulative_counts}) - 1.5D))))"

    def bound_sql(index: str) -> str:
        return f"{cumulative_counts}[least(({index}) * shiftleft(1, power), size({cumulative_counts}) - 1)]"

    first_half_count = hypergeometric_sql(
        good=f"{bound_sql('2 * i + 1')} - {bound_sql('2 * i')}",
        total=f"{bound_sql('2 * i + 2')} - {bound_sql('2 * i')}",
        draws="known[i + 1] - so_far",
        seeds=f"{seeds}, power, i",
    )
    return f"""aggregate(
        sequence({depth} - 1, 0, -1),
        array(0L, {draws}),
        (known, power) -> flatten(transform(
            known, (so_far, i) -> if(i + 1 = size(known), array(so_far), array(so_far, so_far + {first_half_count})))),
        known -> slice(known, 1, size({cumulative_counts})))"""

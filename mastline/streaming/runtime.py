"""Shared streaming utilities: the file source, query startup, skew-resistant transformations and the upsert sink."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.streaming import StreamingQuery

from mastline.operators.relational import join_null_safe
from mastline.session import default_settings, is_local
from mastline.sources import storage
from mastline.sources.warehouse import Warehouse

_NO_BATCH_ID = -1
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = 256 * 2**30
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream of size-limited micro-batches."""
    if storage.is_file(spark, path):
        # The file source requires a folder or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each batch's new and updated rows to `write_batch`, checkpointed by `table` name.

    With a trigger interval such as `5 minutes`, the query runs until stopped. Without one, it processes all available
    data and terminates, and the next run resumes from the checkpoint. A missing table is created empty up front.
    """
    spark = warehouse.spark
    if not warehouse.has_table(table):
        write_batch(storage.create_literal_df(spark, [], stream.schema), _NO_BATCH_ID)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the stateful operators run only once. Reloading it also moves the rows out of
        # the streaming session, where adaptive query execution (AQE), and with it skew handling, is disabled.
        with storage.scratch_folder(spark, "batch") as scratch:
            batch_df.write.parquet(f"{scratch}/rows")
            materialized_df = spark.read.schema(batch_df.schema).parquet(
                f"{scratch}/rows"
            )
            if not materialized_df.isEmpty():
                write_batch(materialized_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session configuration when it starts.
    with default_settings(spark, _get_state_store_settings(spark)):
        return writer.option(
            "checkpointLocation", f"{warehouse.location}/progress/{table}"
        ).start()


def upsert(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    partition_by: str | None = None,
) -> None:
    """Upsert `df` into the table, replacing existing rows with matching keys.

    For a partitioned table, only the partitions present in `df` are read and rewritten. Omit `partition_by`
    only for summary tables whose size does not depend on the number of input rows.
    """
    if warehouse.has_table(table):
        existing_df = (
            warehouse.partitions_like(table, df, partition_by)
            if partition_by
            else warehouse.table(table)
        )
        df = df.unionByName(
            join_null_safe(existing_df, df.select(*keys), keys, "left_anti")
        )
    if partition_by:
        warehouse.replace_partitions(table, df, partition_by)
    else:
        warehouse.replace_table(table, df.hint("rebalance"))


def deduplicate_stream(stream: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Deduplicate across all batches on `keys` (all columns by default), keeping the first row."""
    return deduplicate_within_partitions(stream).dropDuplicates(keys)


def deduplicate_within_partitions(stream: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle. Duplicates across batches may remain.

    Streaming deduplication has no map-side aggregation, so all copies of a hot row would otherwise reach one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def join_static(
    stream: DataFrame,
    dimension: DataFrame,
    join_key: str,
    broadcast_rows: int = 1_000_000,
    num_salts: int = 16,
) -> DataFrame:
    """Join a stream to a narrow static dimension without relying on AQE. Duplicate stream rows may be dropped.

    The dimension is counted and broadcast if it has at most `broadcast_rows` rows. Otherwise it is replicated per salt,
    and the stream is locally deduplicated and salted by row hash, spreading a hot key over up to `num_salts` tasks.
    """
    dimension = storage.write_and_reload(dimension, "dimension")
    if dimension.count() <= broadcast_rows:
        return stream.join(broadcast(dimension), join_key)
    replicated = dimension.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted = deduplicate_within_partitions(stream).withColumn(
        "salt", pmod(xxhash64(*stream.columns), num_salts).cast("int")
    )
    return salted.join(replicated, [join_key, "salt"]).drop("salt")


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        # Each shuffle partition opens its own state store, and Spark's default of 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings

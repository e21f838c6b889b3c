"""Shared storage helpers for checkpoints, Parquet output and metadata files on any Hadoop file system."""

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastline.session import is_local

ROW_GROUP_ROWS = 100_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a local session that names none gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="mastline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder for intermediate results and delete it on exit."""
    folder = new_folder(spark, label)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_parquet(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write zstd Parquet in bounded row groups to a folder that must not exist yet."""
    writer = rows.write.option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
    writer.parquet(
        folder, mode="errorifexists", partitionBy=partition_by, compression="zstd"
    )


def write_and_reload(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to the shared folder as Parquet and read it back.

    Unlike a checkpoint, this gives downstream plans accurate size statistics and allows column pruning.
    """
    folder = new_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as a report, without requiring a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as required by a catalog."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def decode_uri(uri: str) -> str:
    """Decode a percent-encoded URI, such as one from `DataFrame.inputFiles`, to the format used by `qualify_path`."""
    return unquote(uri).replace(":///", ":/", 1)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def list_partition_folders(
    spark: SparkSession, folder: str, column: str
) -> dict[str, str]:
    """Map each value of a partition column to its partition folder."""
    names = (
        name for name in list_names(spark, folder) if name.startswith(f"{column}=")
    )
    return {unquote(name.partition("=")[2]): f"{folder}/{name}" for name in names}


def list_metadata_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the JSON metadata files in a folder, sorted by name."""
    return [
        f"{folder}/{name}"
        for name in list_names(spark, folder)
        if name.endswith(".json")
    ]


def write_metadata_file(spark: SparkSession, location: str, content: dict) -> None:
    """Atomically write a small JSON file. Raise FileExistsError if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(
            f"{location} exists; is another job writing to the same place?"
        )


def read_metadata_file(spark: SparkSession, location: str) -> dict:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

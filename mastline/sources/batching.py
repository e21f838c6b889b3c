"""`mapInArrow` helpers that process files and blocks one row at a time and emit size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 512


def flat_map_rows(
    rows: DataFrame, func: Callable[[dict], Iterable[dict]], ddl: str
) -> DataFrame:
    """Flat-map each file or block to a small number of rows, which `func` yields as dicts."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: from_rows(expand_batches(batches, func), arrow_schema), schema
    )


def flat_map_columnar(
    blocks: DataFrame, func: Callable[[dict], Iterable[list]], ddl: str
) -> DataFrame:
    """Flat-map each block to many rows, which `func` yields as lists of Arrow columns and scalars."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)
    return blocks.mapInArrow(
        lambda batches: batches_from_columns(
            expand_batches(batches, func), arrow_schema
        ),
        schema,
    )


def expand_batches(
    batches: Iterable[pa.RecordBatch], func: Callable[[dict], Iterable]
) -> Iterator:
    """Apply `func` to each row and flatten the results. Only one row at a time is copied out of Arrow."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield from func(batch.slice(index, 1).to_pylist()[0])


def from_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches, estimating row size as the length of any `text` plus a fixed overhead."""
    for chunk in _chunk_by_size(
        rows, lambda row: len(row.get("text", b"")) + _ROW_BYTES, _BATCH_BYTES
    ):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def batches_from_columns(
    column_lists: Iterable[list], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Build record batches from lists of columns. Any column except the last may be a scalar."""

    def to_table(column_list: list) -> pa.Table:
        columns = [
            (
                column
                if isinstance(column, pa.Array | pa.ChunkedArray)
                else pa.repeat(column, len(column_list[-1]))
            )
            for column in column_list
        ]
        return pa.Table.from_arrays(columns, schema=schema)

    for chunk in _chunk_by_size(
        map(to_table, column_lists), pa.Table.get_total_buffer_size, _BATCH_BYTES
    ):
        yield from pa.concat_tables(chunk).combine_chunks().to_batches()


def _chunk_by_size(
    items: Iterable, get_size: Callable, target_size: int
) -> Iterator[list]:
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += get_size(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk

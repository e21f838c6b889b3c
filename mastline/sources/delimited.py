"""Parsing for delimited text that Spark's CSV reader cannot split: compressed streams or multiline values.

The text is split into record-aligned blocks. Spark distributes the blocks and Arrow parses them on the executors, so
even a single very large file is parsed by the whole cluster.

A quote is special only as the first character of a field. Inside a quoted field, quotes are escaped by doubling.
Backslashes are literal.
"""

import codecs
import csv
import io
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyarrow import csv as arrow_csv

SEPARATOR = ";"

# Arrow and the JVM use 31-bit offsets for a value, and the record buffer grows by doubling.
LONGEST_RECORD_BYTES = 2**30

# In both patterns, %s is a placeholder for the separator.
_COMPLETE_RECORDS_PATTERN = rb"""(?x:
    [^"]* \n                                     # lines without any quote,
  | [^"\n]*+ (?:                                 # or one record with
        (?> "(?<![^%s\r\n]") (?:[^"]++|"")*+ "?  # quoted fields, which may span lines,
          | " )                                  # and quotes inside plain fields
        [^"\n]*+
    )++ \n
)*+"""

# A lone quote in the middle of a field is either a closing quote or a literal, so the text after it is unquoted.
_UNQUOTED_ANCHOR_PATTERN = rb'"(?<=[^%s\r\n"]")(?=[^"])'
_TAIL_BYTES = 2**14


class MalformedFile(Exception):
    """Raised when the data member does not match its source's expected file format."""


class RecordTooLong(Exception):
    """Raised when a record is too large for a task to buffer. The file is not necessarily malformed."""


def read_blocks(
    stream: BinaryIO, block_bytes: int, separator: str = SEPARATOR
) -> tuple[list[str], Iterator[bytes]]:
    """Return the header fields and an iterator of record-aligned blocks for the rest of the stream."""
    initial_bytes = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    blocks = cut(stream, block_bytes, separator, initial_bytes)
    for block in blocks:
        text = _decode_block(block)
        if header := next(_iter_records(text, separator), None):
            return header, itertools.chain([text.read().encode()], blocks)
    raise MalformedFile("there is no header")


def cut(
    stream: BinaryIO, block_bytes: int, separator: str = SEPARATOR, buffer: bytes = b""
) -> Iterator[bytes]:
    """Split `buffer` followed by the stream into record-aligned blocks. The input must start at a record boundary."""
    while chunk := stream.read(max(block_bytes, len(buffer))):
        buffer += chunk
        if end := find_last_record_end(buffer, separator):
            yield buffer[:end]
            buffer = buffer[end:]
        if len(buffer) >= LONGEST_RECORD_BYTES:
            raise RecordTooLong(
                f"a record runs on for over {LONGEST_RECORD_BYTES} bytes; was a quote left open?"
            )
    yield buffer


def find_last_record_end(text: bytes, separator: str = SEPARATOR) -> int:
    """Return the end offset of the last complete record, or 0. For heavily quoted text, scanning the tail is enough."""
    escaped_separator = re.escape(separator.encode())
    records_regex = re.compile(_COMPLETE_RECORDS_PATTERN % escaped_separator)
    anchor = re.compile(_UNQUOTED_ANCHOR_PATTERN % escaped_separator).search(
        text, max(len(text) - _TAIL_BYTES, len(text) // 2)
    )
    if anchor and (end := records_regex.match(text, anchor.end()).end()) > anchor.end():
        return end
    return records_regex.match(text).end()


def write_blocks(rows: Iterable[list[str]], block_bytes: int) -> Iterator[bytes]:
    """Serialise rows from a non-text source into record-aligned blocks of delimited text."""
    buffer = io.StringIO()
    for row in rows:
        csv.writer(buffer, delimiter=SEPARATOR).writerow(row)
        if buffer.tell() >= block_bytes:
            yield buffer.getvalue().encode()
            buffer = io.StringIO()
    yield buffer.getvalue().encode()


def parse(
    block: bytes,
    columns: Sequence[str],
    separator: str = SEPARATOR,
    strict: bool = False,
) -> pa.Table:
    """Parse a block into string columns, skipping blank lines. Unless `strict`, pad short records with empty fields."""
    try:
        # Prepend a blank line so Arrow does not mistake the start of a value for a byte order mark.
        return arrow_csv.read_csv(
            pa.py_buffer(b"\n" + block),
            arrow_csv.ReadOptions(
                column_names=columns, block_size=len(block) + 1, use_threads=False
            ),
            arrow_csv.ParseOptions(delimiter=separator, newlines_in_values=True),
            arrow_csv.ConvertOptions(column_types=dict.fromkeys(columns, pa.string())),
        )
    except pa.ArrowInvalid:
        return _parse_ragged_rows(block, columns, separator, strict)


def _parse_ragged_rows(
    block: bytes, columns: Sequence[str], separator: str, strict: bool
) -> pa.Table:
    """Fall back to a slower parser that distinguishes short records from malformed ones, as Arrow rejects both."""
    records = list(_iter_records(_decode_block(block), separator))
    for field_count in sorted(set(map(len, records)), reverse=True):
        if field_count > len(columns) or (strict and field_count < len(columns)):
            raise MalformedFile(
                f"a record has {field_count} fields, the header {len(columns)}"
            )
    transposed = itertools.zip_longest(columns, *records, fillvalue="")
    return pa.table(
        {name: pa.array(values, pa.string()) for name, *values in transposed}
    )


def _iter_records(text: io.StringIO, separator: str) -> Iterator[list[str]]:
    # The field size limit is process-wide, so never lower it.
    csv.field_size_limit(max(csv.field_size_limit(), 2 * LONGEST_RECORD_BYTES))
    return filter(None, csv.reader(text, delimiter=separator))


def _decode_block(block: bytes) -> io.StringIO:
    try:
        return io.StringIO(block.decode(), newline="")
    except UnicodeDecodeError as error:
        raise MalformedFile("the text is not UTF-8") from error

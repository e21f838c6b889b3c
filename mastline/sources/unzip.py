"""Archive operations that must run within a single task: opening the ZIP and decompressing a member."""

import hashlib
import io
import lzma
import posixpath
import shutil
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from mastline.functions.headers import column_names
from mastline.sources.delimited import (
    MalformedFile,
    RecordTooLong,
    parse,
    read_blocks,
    write_blocks,
)
from mastline.sources.specs import Source
from mastline.sources.task_files import open_file, resolve_arrow_path
from mastline.sources.workbook import read_sheet

# Errors raised for ZIP files that are corrupt, encrypted or use an unsupported compression method.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    RuntimeError,
    ValueError,
)
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"


class UnreadableArchive(Exception):
    """Raised when a file is not a valid ZIP or cannot be decompressed."""


def text_blocks(
    archive: dict, source: Source | None, block_bytes: int
) -> Iterator[dict]:
    """Yield the data member as numbered blocks of records. Block 0 is the header; a `problem` row ends the output.

    A record too large for a task does not mean the archive is invalid, so it fails the job instead.
    """
    if source is None:
        yield {"problem": "unknown_source", "reason": "no such source is defined"}
        return
    try:
        with _open_archive(archive) as zip_file:
            data_index = source.data_member(zip_file.namelist())
            if data_index is None:
                yield {
                    "problem": "no_member",
                    "reason": f"no member matches {source.member}",
                }
                return
            with zip_file.open(zip_file.infolist()[data_index]) as member:
                yield from _read_member_blocks(member, source, block_bytes)
    except UnreadableArchive as error:
        yield {"problem": "unreadable", "reason": str(error)}
    except RecordTooLong as error:
        raise RecordTooLong(
            f"archive {archive['archive_id']} ({archive['file_name']}): {error}"
        ) from None


def counted(block: dict) -> dict:
    """Replace the block's text with a `records` count, or with a `problem` if parsing fails. This is idempotent."""
    if not (text := block.pop("text", None)):
        return {"records": 0} | block
    try:
        return block | {"records": parse(text, block["columns"]).num_rows}
    except MalformedFile as error:
        return block | {"problem": "malformed", "reason": str(error)}


def members(archive: dict, source: Source | None, extract_to: str | None) -> list[dict]:
    """Return the name, size and digest of every member, optionally extracting the data member.

    A corrupt member is listed with its declared size and no digest. If the data member is corrupt, the archive is
    unreadable and the result is empty.
    """
    entries = []
    try:
        with _open_archive(archive) as zip_file:
            data_index = source.data_member(zip_file.namelist()) if source else None
            for index, info in enumerate(zip_file.infolist()):
                entry = {
                    "ordinal": index + 1,
                    "member_name": info.filename,
                    "is_data": index == data_index,
                }
                try:
                    with _translate_corruption_errors(), zip_file.open(info) as member:
                        digest, size = (
                            hashlib.file_digest(member, "sha256").hexdigest(),
                            member.tell(),
                        )
                except UnreadableArchive:
                    if index == data_index:
                        raise
                    digest, size = None, info.file_size
                entries.append(entry | {"size_bytes": size, "sha256": digest})
            if extract_to and data_index is not None:
                _extract_member(
                    zip_file,
                    zip_file.infolist()[data_index],
                    f"{extract_to}/archive_id={archive['archive_id']}",
                )
    except UnreadableArchive:
        return []
    return entries


def _read_member_blocks(
    member: BinaryIO, source: Source, block_bytes: int
) -> Iterator[dict]:
    try:
        if source.is_workbook:
            header, rows = read_sheet(member.read(), source.banner_rows)
            blocks = write_blocks(rows, block_bytes)
        else:
            header, blocks = read_blocks(member, block_bytes)
        names = column_names(header)
        yield {"block": 0, "header": header, "columns": names}
        for block_number, text in enumerate(filter(None, blocks), start=1):
            yield {"block": block_number, "columns": names, "text": text}
    except MalformedFile as error:
        # The checksum is only verified at EOF. Drain the stream so a corrupt member of any size is marked unreadable.
        while member.read(block_bytes):
            pass
        yield {"problem": "malformed", "reason": str(error)}


@contextmanager
def _open_archive(archive: dict) -> Iterator[zipfile.ZipFile]:
    """Open the archive from its inline `content`, falling back to its `path`."""
    content = archive.get("content")
    stream = open_file(archive["path"]) if content is None else io.BytesIO(content)
    with stream, _translate_corruption_errors(), zipfile.ZipFile(stream) as zip_file:
        yield zip_file


@contextmanager
def _translate_corruption_errors() -> Iterator[None]:
    """Re-raise corruption errors as `UnreadableArchive`.

    Storage errors propagate and fail the task instead. Only bzip2 reports corruption as an OSError.
    """
    try:
        yield
    except (*_CORRUPTION_ERRORS, OSError) as error:
        if isinstance(error, OSError) and str(error) != _BZIP2_CORRUPTION_MESSAGE:
            raise
        raise UnreadableArchive(str(error) or type(error).__name__) from error


def _extract_member(
    zip_file: zipfile.ZipFile, info: zipfile.ZipInfo, location: str
) -> None:
    """Extract to a temporary file and rename it, so a failed or retried task leaves no partial output file.

    Only the member's base name is used, to prevent path traversal outside the target folder.
    """
    file_system, folder = resolve_arrow_path(location)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with zip_file.open(info) as member, file_system.open_output_stream(
        temp_path, compression=None
    ) as target:
        shutil.copyfileobj(member, target)
    file_system.move(temp_path, f"{folder}/{posixpath.basename(info.filename)}")

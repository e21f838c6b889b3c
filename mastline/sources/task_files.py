"""Shared storage access from inside a task, where the Hadoop FileSystem API is unavailable."""

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style location, which is not percent-encoded."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe=":/@"))


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_arrow_path(location)
    return file_system.open_input_file(path)

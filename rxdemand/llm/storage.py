"""Binary files in the shared storage, reached from Python tasks by URI (local, HDFS, S3, GCS)."""

from __future__ import annotations

import re

from pyarrow import fs


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it."""
    if re.match(r"file:/[^/]", path):
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def make_folder(path: str) -> None:
    system, inner = filesystem(path)
    system.create_dir(inner, recursive=True)


def write_file(path: str, data: bytes) -> None:
    system, inner = filesystem(path)
    with system.open_output_stream(inner, compression=None) as out:
        out.write(data)


def read_file(path: str) -> bytes:
    system, inner = filesystem(path)
    with system.open_input_file(inner) as file:
        return file.read()

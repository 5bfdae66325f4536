"""Direct binary file I/O from tasks, on any filesystem that both Spark and Arrow can access."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from basketweave.sources.folders import Folder


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its fully qualified path. Raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.qualified_path()


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``address`` on success.

    A failed task leaves at most a hidden temporary file, and a retry overwrites the previous attempt's output.
    """
    fs, path = _locate(address)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random access."""
    fs, path = _locate(address)
    return fs.open_input_file(path)


def _locate(address: str) -> tuple[FileSystem, str]:
    if address.startswith("/"):
        return FileSystem.from_uri(address)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe=":/@"))

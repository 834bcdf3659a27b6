"""Opening and creating files inside tasks, through Arrow's file systems."""

import os
import sys
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import BinaryIO
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 1 << 20


def open_file(location: str) -> BinaryIO:
    filesystem, path = _resolve_arrow_path(location)
    return filesystem.open_input_file(path)


def create_file(location: str) -> AbstractContextManager[BinaryIO]:
    """Write under a hidden name and rename when done, so that a lost task leaves no half file."""

    @contextmanager
    def writing() -> Iterator[BinaryIO]:
        filesystem, path = _resolve_arrow_path(location)
        draft = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(draft, None, BUFFER_BYTES) as stream:
            yield stream
        filesystem.move(draft, path)

    return writing()


def _resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a location as Hadoop spells it, which is never escaped."""
    scheme = urlsplit(location).scheme
    if scheme in ("", "file"):
        path = location.removeprefix("file://").removeprefix("file:")
        return fs.LocalFileSystem(), os.path.abspath(path)
    rest = quote(location.removeprefix(scheme), safe="/:@")
    return fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + rest)

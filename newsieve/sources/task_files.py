"""Files that tasks read and write by themselves, through Arrow's file systems."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

# A path as Hadoop spells it in full: scheme, perhaps an authority, and the rest without escapes.
_QUALIFIED_PATH_PATTERN = re.compile(r"([a-z][a-z0-9]*):(//[^/]*)?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Here a file is visible while it is written. In an object store it appears whole when closed.
_FILESYSTEMS_WITH_DIRS = ("local", "hdfs")


class TaskFileSystem:
    """One task's connections to file systems. Paths are as `files.qualified` gives them."""

    def __init__(self):
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def read(self, path: str, start: int, end: int, size: int | None = None) -> bytes:
        """A range of a file's bytes. It is an error if the file doesn't have the given `size`."""
        file_system, location = self._locate(path)
        with file_system.open_input_file(location) as file:
            if size not in (None, file.size()):
                raise OSError(
                    f"{path} has {file.size()} bytes, but was listed with {size}"
                )
            return file.read_at(max(min(end, file.size()) - start, 0), start)

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield a stream whose content appears at `path` all at once, when the block ends.

        Two attempts of a task can therefore write the same file without harm to a reader.
        """
        file_system, location = self._locate(path)
        folder = posixpath.dirname(location)
        draft = location
        if file_system.type_name in _FILESYSTEMS_WITH_DIRS:
            file_system.create_dir(folder)
            draft = f"{folder}/.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(draft, compression=None) as stream:
            yield stream
        if draft != location:
            file_system.move(draft, location)

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, rest = _QUALIFIED_PATH_PATTERN.fullmatch(path).groups()
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}/"
        if root not in self._roots:
            self._roots[root] = fs.FileSystem.from_uri(root)
        file_system, bucket = self._roots[root]
        return file_system, bucket.rstrip("/") + rest

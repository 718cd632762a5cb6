"""Reading and writing single files, by name, from inside a task."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


class TaskFolder:
    """A shared folder as a Python worker sees it. Give it a full location (`Folder.uri`)."""

    def __init__(self, uri: str):
        if uri.startswith(("file:", "/")):
            self._system = fs.LocalFileSystem()
            self._root = "/" + uri.removeprefix("file:").lstrip("/")
        else:
            self._system, self._root = fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )

    def holds(self, name: str) -> bool:
        return self._system.get_file_info(posixpath.join(self._root, name)).is_file

    def open(self, name: str) -> pa.NativeFile:
        """A file for reading at any position."""
        return self._system.open_input_file(posixpath.join(self._root, name))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write under a hidden name and publish on success, so a lost task leaves no half file."""
        target = posixpath.join(self._root, name)
        parent = posixpath.dirname(target)
        draft = posixpath.join(parent, f".{uuid4().hex}")
        self._system.create_dir(parent)
        with self._system.open_output_stream(
            draft, compression=None, buffer_size=1 << 16
        ) as out:
            yield out
        self._system.move(draft, target)

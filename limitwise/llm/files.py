"""Writing and reading plain files from Spark tasks, on any file system that pyarrow knows."""

from __future__ import annotations

from typing import BinaryIO
from uuid import uuid4

from pyarrow.fs import FileSystem


def open_to_read(uri: str) -> BinaryIO:
    system, path = FileSystem.from_uri(uri)
    return system.open_input_file(path)


class CommittedFile:
    """A file written under a temporary name and moved to its own when complete.

    Attempts of a task write the same bytes, so a repeated or doubled attempt
    only replaces a file with its equal, and no reader meets half a file.
    """

    def __init__(self, uri: str):
        self.uri = uri
        self._system, self._path = FileSystem.from_uri(uri)
        self._system.create_dir(self._path.rpartition("/")[0], recursive=True)
        self._temporary = f"{self._path}.{uuid4().hex}.tmp"
        self._stream = self._system.open_output_stream(self._temporary)
        self.write = self._stream.write
        self.tell = self._stream.tell

    def commit(self) -> None:
        self._stream.close()
        self._system.move(self._temporary, self._path)

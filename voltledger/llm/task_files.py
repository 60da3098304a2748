"""Atomic file writes from within tasks, for formats that Spark has no writer for."""

import hashlib
import uuid

from pyarrow.fs import FileType

from voltledger.storage.folders import FolderLocation


class AtomicFileWriter:
    """Write to a hidden temporary file and rename it to its content hash once complete.

    A retried task produces the same name for identical content and a different name otherwise, so
    one attempt never invalidates the file metadata recorded by another. A lost executor leaves no
    partially written file visible.
    """

    def __init__(self, folder: FolderLocation):
        self._storage, self._folder = folder.connect()
        self._path = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self._stream = self._storage.open_output_stream(
            self._path, None, buffer_size=2**20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, data: bytes) -> None:
        """Append bytes to the file."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def publish(self, suffix: str) -> str:
        """Close and commit the file, and return its content-addressed name."""
        self._stream.close()
        name = self._digest.hexdigest()[:32] + suffix
        if (
            self._storage.get_file_info(f"{self._folder}/{name}").type
            == FileType.NotFound
        ):
            self._storage.move(self._path, f"{self._folder}/{name}")
        else:
            self._storage.delete_file(self._path)
        return name

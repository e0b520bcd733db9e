"""Task-side I/O on shared storage for file formats that Spark does not support natively.

Each directory has a manifest table, committed by Spark, that lists its files. Readers use the
manifest, so they never see orphaned files from failed task attempts.
"""

import hashlib
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem


def open_for_reading(directory_uri: str, filename: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, directory = FileSystem.from_uri(directory_uri)
    return file_system.open_input_file(f"{directory}/{filename}")


class ContentAddressedWriter:
    """Write to a hidden temporary file, then publish it under a content-addressed name.

    This makes task retries idempotent: a file can only be overwritten with identical content.
    """

    def __init__(self, directory_uri: str) -> None:
        self._file_system, self._folder = FileSystem.from_uri(directory_uri)
        self._file_system.create_dir(self._folder)
        self._draft = f"{self._folder}/.draft-{uuid4().hex}"
        self._stream = self._file_system.open_output_stream(
            self._draft, buffer_size=1 << 20
        )
        self._digest = hashlib.sha1(usedforsecurity=False)
        self.size = 0

    def append(self, content: bytes) -> int:
        """Append bytes to the file and return their start offset."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)
        return self.size - len(content)

    def publish(self, stem: str, suffix: str) -> str:
        """Close the file, move it to its content-addressed name and return that name."""
        self._stream.close()
        filename = f"{stem}-{self._digest.hexdigest()[:16]}{suffix}"
        self._file_system.move(self._draft, f"{self._folder}/{filename}")
        return filename

"""Executor-side file operations for the jobs in ``files``. All are idempotent, so safe to retry after executor loss.

This module is pickled by value and sent to the executors, so it must not import from the rest of the package.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator

import pyarrow.compute as pc
from pyarrow import Buffer, ListArray, RecordBatch, fs, scalar

_BUFFER_SIZE = 1 << 20
_IN_PROGRESS_SUFFIX = ".unfinished"


def iter_rows(batches: Iterable[RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def concat_chunks_by_path(
    batches: Iterable[RecordBatch],
) -> Iterator[tuple[str, Buffer]]:
    """Yield the path and concatenated bytes for each run of consecutive rows with the same path within a batch."""
    for paths, chunks in (batch.columns for batch in batches):
        path_runs = pc.run_end_encode(paths)
        chunk_lists = ListArray.from_arrays(
            [0, *path_runs.run_ends.to_pylist()], chunks
        )
        concatenated = pc.binary_join(chunk_lists, scalar(b"", chunks.type))
        yield from zip(
            path_runs.values.to_pylist(),
            (content.as_buffer() for content in concatenated),
        )


class SharedFolder:
    """Access files by relative path in a folder shared by all executors. Connects to the file system lazily."""

    def __init__(self, uri: str):
        self._uri = uri.replace("s3a://", "s3://", 1)
        self._location = None

    def _locate(self) -> tuple[fs.FileSystem, str]:
        self._location = self._location or fs.FileSystem.from_uri(self._uri)
        return self._location

    @property
    def system(self) -> fs.FileSystem:
        return self._locate()[0]

    @property
    def base(self) -> str:
        return self._locate()[1]

    def resolve(self, path: str) -> str:
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"{path!r} leads out of {self.base}")
        return posixpath.join(self.base, path)

    def entries(self, path: str, recursive: bool) -> Iterator[tuple[str, int | None]]:
        """Yield the path and size of each entry in a subfolder, skipping in-progress writes. Folders have size None."""
        selector = fs.FileSelector(
            self.resolve(path), allow_not_found=True, recursive=recursive
        )
        for entry in self.system.get_file_info(selector):
            if not (
                entry.base_name.startswith(".")
                and entry.base_name.endswith(_IN_PROGRESS_SUFFIX)
            ):
                yield posixpath.relpath(entry.path, self.base), (
                    entry.size if entry.is_file else None
                )

    def holds(self, path: str) -> bool:
        return self.system.get_file_info(self.resolve(path)).is_file

    def sha256(self, path: str) -> str:
        digest = hashlib.sha256()
        with self.system.open_input_stream(
            self.resolve(path), compression=None
        ) as stream:
            while chunk := stream.read(_BUFFER_SIZE):
                digest.update(chunk)
        return digest.hexdigest()

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write to a hidden temporary file and then rename it, so that readers never see a partial file."""
        target_path = self.resolve(path)
        temp_path = posixpath.join(
            posixpath.dirname(target_path), f".{uuid.uuid4().hex}{_IN_PROGRESS_SUFFIX}"
        )
        self.system.create_dir(posixpath.dirname(target_path))
        with self.system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_SIZE
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        self.system.move(temp_path, target_path)

    def move(self, path: str, destination: SharedFolder, new_path: str) -> bool:
        """Move a file to another folder on the same file system and return whether this call moved it.

        An identical file at the destination indicates an interrupted move, which this call completes.
        A file with different content is never overwritten; the source file is left in place.
        """
        if not self.holds(path) or (
            destination.holds(new_path)
            and destination.sha256(new_path) != self.sha256(path)
        ):
            return False
        self.system.create_dir(posixpath.dirname(destination.resolve(new_path)))
        self.system.move(self.resolve(path), destination.resolve(new_path))
        return True

"""File access from Python tasks on executors, where the Hadoop FileSystem API is unavailable."""

import os
from collections.abc import Iterator

from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem

from servery.operators.replay_task import pickle_module_by_value

pickle_module_by_value(__name__)

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Folder.uri` to an Arrow file system and a path on it."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path.removeprefix("//")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}")


def file_names(uri: str) -> Iterator[str]:
    """Yield the file names in a folder. Locally mounted folders are listed lazily, without a stat call per file."""
    filesystem, path = open_folder(uri)
    if isinstance(filesystem, LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (entry.name for entry in entries if entry.is_file())
    else:
        yield from (
            entry.base_name
            for entry in filesystem.get_file_info(FileSelector(path))
            if entry.is_file
        )

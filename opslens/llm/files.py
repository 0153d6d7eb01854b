"""Files that tasks write and read themselves, in any store that Arrow reaches by its URI."""

from __future__ import annotations

import uuid


#: What Spark's names of stores are to Arrow. A ``dbfs`` store is mounted as a folder on every machine.
_SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/"}


def arrow_uri(uri: str) -> str:
    """The same place as Arrow names it."""
    for name, arrow in _SCHEMES.items():
        if uri.startswith(name):
            return arrow + uri[len(name):].lstrip("/")
    if uri.startswith("file:") and not uri.startswith("file://"):
        return "file://" + uri[len("file:"):]
    return uri


def _located(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(arrow_uri(uri))


def make_folder(uri: str) -> None:
    store, path = _located(uri)
    store.create_dir(path, recursive=True)


def create(folder: str, suffix: str):
    """A new file in ``folder`` to write to, and its URI.

    Each attempt of a task writes under a name of its own.  The table that
    lists the files has those of the attempt that succeeded, so what a lost
    executor left behind is never read.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = _located(uri)
    return store.open_output_stream(path, compression=None), uri


def open_for_reading(uri: str):
    store, path = _located(uri)
    return store.open_input_file(path)

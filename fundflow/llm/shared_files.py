"""Binary files in the shared work folder, written and read by tasks."""

from __future__ import annotations

import re
import sys
import uuid

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local paths as file:/x, which Arrow wants as file:///x.
    path = re.sub(r"^file:/+", "file:///", path)
    return (fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path))


def new_file(folder: str, suffix: str):
    """Open a new file for writing; returns its path and the stream.

    The name is unique, so a repeated or speculative attempt of a task writes a
    file of its own.  Readers go by the table of files that the job returns,
    which holds those of successful attempts only.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, inner = _locate(path)
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return path, store.open_output_stream(inner, compression=None)


def open_file(path: str):
    """Open a file for random reads."""
    store, inner = _locate(path)
    return store.open_input_file(inner)

"""Binary files in the shared work folder, written and read by tasks on any executor."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyarrow import fs
from pyspark import TaskContext


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a folder that Spark names by path or URI."""
    if not re.match(r"\w+:", uri):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def write_file(folder: str, name: str, write: Callable) -> int:
    """Write a file under a name of this task attempt, then move it into place; returns its size.

    A task that runs again after a lost executor replaces the file with equal bytes.
    """
    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    context = TaskContext.get()
    draft = f"{root}/.{name}.{context.taskAttemptId() if context else 0}"
    with store.open_output_stream(draft) as out:
        write(out)
    size = store.get_file_info(draft).size
    store.move(draft, f"{root}/{name}")
    return size

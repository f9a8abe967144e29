"""Binary files in a folder that all executors share, reached by its URI."""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def make_folder(uri: str) -> str:
    store, path = locate(uri)
    store.create_dir(path, recursive=True)
    return uri


def attempt_name(prefix: str, part: int, suffix: str) -> str:
    """A name of its own for each attempt of a task, so that a repeated task never writes into another's file."""
    return f"{prefix}-{part:06d}-{uuid.uuid4().hex[:12]}{suffix}"

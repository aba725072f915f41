"""Publish files to streaming and batch readers exactly once and in order, without relying on a folder rename.

Spark writes to a hidden staging folder, which is then marked complete. Files are moved one at a time, and a second
marker records that all are published. An interrupted publish resumes with the same files, so none is lost or duplicated.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from pathlib import PurePosixPath

from faultlens.sources.files import Folder

_STAGED = "_staged"
_FILES = "_files.json"
_WRITTEN = "_written"
_RELEASED = "_released"


def publish_files(
    target: Folder, label: str, write_fn: Callable[[str], None], flatten: bool = True
) -> bool:
    """Stage files with ``write_fn``, unless ``label`` is already staged, and move them into ``target``.

    Return whether ``write_fn`` was called. Files are published in path order with increasing modification times,
    so streams read them in that order. With ``flatten``, they are named by label and sequence number.
    """
    staging_folder = target / _STAGED / label
    is_new = _find_completed_attempt(staging_folder) is None
    if is_new:
        attempt = staging_folder / uuid.uuid4().hex
        write_fn(attempt.path)
        attempt.write_text(_FILES, json.dumps(list(_list_output_files(attempt))))
        attempt.touch(_WRITTEN)
    _move_files(target, label, flatten)
    return is_new


def publish_pending_files(target: Folder, flatten: bool = True) -> None:
    """Finish publishing every fully staged write to ``target``, regardless of label."""
    for label in (target / _STAGED).names():
        _move_files(target, label, flatten)


def _find_completed_attempt(folder: Folder) -> Folder | None:
    return next(
        (
            folder / name
            for name in folder.names()
            if (folder / name / _WRITTEN).exists()
        ),
        None,
    )


def _move_files(target: Folder, label: str, flatten: bool) -> None:
    attempt = _find_completed_attempt(target / _STAGED / label)
    if attempt is None or (attempt / _RELEASED).exists():
        return
    mtime_ms = 0
    for file_no, path in enumerate(json.loads(attempt.read_text(_FILES))):
        destination = target / (
            f"{label}-{file_no:08}{PurePosixPath(path).suffix}" if flatten else path
        )
        if not destination.exists():
            # File systems preserve this mtime on a move. Object stores ignore it and use the time of the copy.
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            attempt.set_modified(path, mtime_ms)
            (attempt / path).move_to(destination)
    attempt.touch(_RELEASED)


def _list_output_files(folder: Folder) -> Iterator[str]:
    """Yield the relative paths of Spark's output files in order."""
    for name in folder.names():
        if "=" in name:
            yield from (f"{name}/{path}" for path in _list_output_files(folder / name))
        else:
            yield name

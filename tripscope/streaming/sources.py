"""Streaming file sources."""

from __future__ import annotations

_GLOB_CHARS = "*?[{"


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for a single file as well as a
    folder of files.

    The source lists a folder but rejects a plain file path; written as the
    one-name pattern ``parent/{name}`` both are matched, and files added to a
    matched folder later are picked up by later micro-batches.
    """
    trimmed = path.rstrip("/")
    if any(c in trimmed for c in _GLOB_CHARS) or "/" not in trimmed:
        return trimmed
    parent, name = trimmed.rsplit("/", 1)
    return f"{parent}/{{{name}}}"

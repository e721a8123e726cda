"""Small helpers for opening files from Python tasks on any filesystem pyarrow supports."""

from __future__ import annotations

from urllib.parse import quote


def to_uri(path: str) -> str:
    """A path as Spark lists it, as a URI: 'file:/x' becomes 'file:///x', and characters that
    have a meaning in URIs (spaces, accents, %) are escaped."""
    path = quote(path, safe="/:@=+,;!$&'()*~")
    if path.startswith("file:/") and not path.startswith("file:///"):
        return "file:///" + path[len("file:/"):].lstrip("/")
    if "://" not in path and path.startswith("/"):
        return "file://" + path
    return path


def open_filesystem(path: str):
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(to_uri(path))

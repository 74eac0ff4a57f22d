"""File access from Python tasks, for layouts that Spark's built-in readers and writers do not support."""

from __future__ import annotations

from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI on a shared disk, HDFS, S3 or GCS.

    ``uri`` must be an absolute Hadoop-style URI without percent-encoding, as returned by :meth:`Folder.resolve`.
    """
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, _, location = uri.partition("://")
    authority, _, path = location.partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}".rstrip("/")

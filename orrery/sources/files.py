"""Single files, such as images, on any storage: local folders, object stores and HDFS."""

from __future__ import annotations

from pyarrow.fs import FileSystem, LocalFileSystem


def storage_of(address: str) -> tuple[FileSystem, str]:
    """The file system of an address such as ``s3://bucket/maps`` and the path there; without a scheme it is local.

    Spark also writes local addresses as ``file:/folder``.
    """
    if "://" in address and not address.startswith("file:"):
        return FileSystem.from_uri(address)
    return LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/") if address.startswith("file:") else address


def write_file(folder: str, name: str, content: bytes) -> None:
    """Write ``content`` to ``name`` under ``folder``, replacing a file that is there; folders are made as needed."""
    system, path = storage_of(folder)
    path = f"{path.rstrip('/')}/{name}"
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path) as out:
        out.write(content)

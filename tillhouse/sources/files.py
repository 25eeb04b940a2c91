"""Helpers for directories and small marker files on any Hadoop-compatible file system."""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class TemporaryFolder:
    """A new, randomly named directory. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self.location = f"{parent_dir}/tillhouse-{uuid.uuid4().hex}"
        self._system, self._path = _get_fs_and_path(spark, self.location)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(path) or [])


class FolderListing(NamedTuple):
    """A directory's subdirectory names, and its file names mapped to sizes in bytes."""

    folders: list[str]
    files: dict[str, int]


def list_folder(spark: SparkSession, location: str) -> FolderListing:
    """List a directory's immediate children."""
    fs, path = _get_fs_and_path(spark, location)
    entries = {entry.getPath().getName(): entry for entry in fs.listStatus(path)}
    file_sizes = {
        name: entry.getLen() for name, entry in entries.items() if entry.isFile()
    }
    return FolderListing(
        [name for name in entries if name not in file_sizes], file_sizes
    )


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Create or overwrite a small text marker file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str:
    """Return a marker file's text, or an empty string if it is missing or partially written."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return ""
    stream = fs.open(path)
    try:
        text = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    return text[:-1] if text.endswith("\n") else ""


def read_state(spark: SparkSession, location: str) -> dict:
    """Return the state from the last completed `update_state`, or an empty dict if none."""
    payloads = filter(
        None, (read_marker(spark, f"{location}.{slot}") for slot in range(2))
    )
    return max(map(json.loads, payloads), key=lambda state: state["serial"], default={})


def update_state(spark: SparkSession, location: str, **changes) -> dict:
    """Merge `changes` into the stored state and return the result.

    Writes alternate between two files, so an interrupted write leaves the previous state intact.
    """
    state = read_state(spark, location) | changes
    state["serial"] = state.get("serial", 0) + 1
    write_marker(spark, f"{location}.{state['serial'] % 2}", json.dumps(state))
    return state


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

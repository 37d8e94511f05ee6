"""Lightweight metadata operations on Hadoop-compatible file systems. Does not handle table data."""

import uuid

from pyspark.sql import SparkSession

# Matches the files Spark writes to an output directory, including checksum files.
OUTPUT_FILE_GLOB = "{part-*,_*,.*.crc}"


class Location:
    """A file system path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def count_entries(self, pattern: str | None = None) -> int:
        """Count directory entries, optionally filtered by a glob. A file counts as one entry.

        Unlike :meth:`names`, this remains cheap for directories with thousands of files.
        """
        if pattern:
            return len(self._fs.globStatus(self._path.suffix(f"/{pattern}")) or [])
        return len(self._fs.listStatus(self._path)) if self.exists() else 0

    def extent(self) -> str:
        """Return a human-readable summary of the file count and total bytes under this path."""
        if not self.exists():
            return "nothing"
        summary = self._fs.getContentSummary(self._path)
        return f"{summary.getFileCount()} files of {summary.getLength()} bytes"

    def matches(self) -> list[str]:
        """Return the fully qualified existing paths that match this path or glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        ]

    def read_note(self) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_note(self, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        temp_file.write_note(text)
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")


class ManagedDirectory(Location):
    """A newly created, uniquely named directory. The library only ever deletes these."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex[:16]}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def validate_no_path_overlap(
    spark: SparkSession, sources: list[str], outputs: list[str | None]
) -> None:
    """Raise if a source and an output path overlap, since overwriting could destroy source data."""
    targets = [f"{Location(spark, output)}/" for output in outputs if output]
    for source in sources:
        for source_path in Location(spark, source).matches():
            for target in targets:
                if f"{source_path}/".startswith(target) or target.startswith(
                    f"{source_path}/"
                ):
                    raise ValueError(
                        f"source {source_path} overlaps {target}, which this job replaces"
                    )


def validate_overwrite_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is missing, empty or contains only prior job output; otherwise raise.

    Spark's overwrite mode clears the target directory, so a mistyped path could cause data loss.
    """
    directory = Location(spark, path)
    entry_count = directory.count_entries()
    if entry_count and entry_count > directory.count_entries(OUTPUT_FILE_GLOB):
        raise FileExistsError(
            f"{path} holds files that no job wrote; it is left as it is"
        )
    return path

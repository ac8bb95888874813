"""Small-file operations on the session's configured storage: HDFS, object stores or local disk."""

from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_same(self, other: "Location") -> bool:
        """Return whether both locations resolve to the same fully qualified path."""
        (fs, path), (other_fs, other_path) = self._resolve(), other._resolve()
        return fs.makeQualified(path).equals(other_fs.makeQualified(other_path))

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.getFileStatus(path).isFile()

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes of this file or directory, including subdirectories."""
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this directory that match a glob pattern."""
        fs, path = (self / pattern)._resolve()
        return [status.getPath().getName() for status in fs.globStatus(path) or []]

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Overwrite this file by writing a temporary file and renaming it, so readers never see a partial write."""
        fs, path = self._resolve()
        tmp_path = path.suffix(f".{uuid4().hex}.draft")
        if fs.getUri().getScheme() == "file":
            # On local disk, Hadoop's rename is not atomic: it moves the file and its checksum separately.
            local_tmp_path, local_path = (
                Path(fs.makeQualified(p).toUri().getPath()) for p in (tmp_path, path)
            )
            local_tmp_path.parent.mkdir(parents=True, exist_ok=True)
            local_tmp_path.write_text(text, encoding="utf-8")
            local_tmp_path.replace(local_path)
            return
        stream = fs.create(tmp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        sc = self._spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        options = sc._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            tmp_path, path, options
        )

    def _resolve(self):
        sc = self._spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class ManagedDirectory(Location):
    """A directory with a unique random name. This is the only type of location that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

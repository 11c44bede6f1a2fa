"""File utilities for any file system accessible to the Spark session."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, explode, lit, split


class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def is_mounted(self) -> bool:
        """Return whether the path is on the local file system, not HDFS or an object store."""
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def summary(self) -> dict[str, int]:
        """Return the number of `files` at or under this path and their total size in `bytes`."""
        content_summary = self._fs.getContentSummary(self._path)
        return {
            "files": content_summary.getFileCount(),
            "bytes": content_summary.getLength(),
        }

    def file_names(self) -> list[str]:
        """List the names in a directory, excluding hidden entries that Spark's readers skip."""
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if name[0] not in "._")

    def set_time(self, epoch: int) -> None:
        self._fs.setTimes(self._path, epoch * 1_000, -1)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete the directory immediately, but only if `make_temporary_folder` created it."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    def move_to(self, target: "Location") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(
                f"Cannot move {self._path.toString()} to {target._path.toString()}"
            )

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_input_paths(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of a DataFrame, including empty files."""
    paths = array_remove(split(lit(" ".join(df.inputFiles())), " "), "")
    return df.sparkSession.range(1).select(explode(paths).alias("path"))

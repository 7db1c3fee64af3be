"""Basic file and directory operations for jobs, on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """A wrapper for the Hadoop FileSystem API. It uses the session's configuration, so paths resolve as in Spark."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def children(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def rename(self, source: str, target: str) -> None:
        fs, hadoop_path = self._resolve(source)
        if self.exists(target):
            raise FileExistsError(target)
        if not fs.rename(hadoop_path, self._path_class(target)):
            raise OSError(f"could not rename {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._resolve(folder)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str, name: str) -> str:
        """Create a folder that is deleted when the application exits, failing if it already exists."""
        folder = f"{parent}/{name}"
        fs, hadoop_path = self._resolve(folder)
        if fs.exists(hadoop_path):
            raise FileExistsError(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder

    def remove_temporary_folder(self, folder: str) -> None:
        """Delete a folder before exit, but only if this application created it with `make_temporary_folder`."""
        fs, hadoop_path = self._resolve(folder)
        if fs.cancelDeleteOnExit(hadoop_path):
            fs.delete(hadoop_path, True)


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())


def hash_input_files(df: DataFrame) -> int:
    """Hash a DataFrame's input file list to detect added or removed files, without transferring paths from the JVM."""
    return df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).hashCode()

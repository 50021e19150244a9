"""Small-file I/O through the Hadoop FileSystem API, which supports any path Spark can read."""

import uuid

from pyspark.sql import SparkSession


class Files:
    """Lists directories, and reads and atomically writes small text files (commits, models)."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the files and directories that match a glob pattern, sorted by path."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last path in `glob(pattern)`, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().toString() if matches else None

    def _matches(self, pattern: str):
        fs, hadoop_path = self._locate(pattern)
        return fs.globStatus(hadoop_path) or []

    def new_temporary_folder(self, parent: str) -> str:
        """Create a randomly named subdirectory. Hadoop deletes it on exit but leaves `parent`."""
        path = f"{parent}/threatloom-{uuid.uuid4().hex}"
        fs, temp_dir = self._locate(path)
        fs.mkdirs(temp_dir)
        fs.deleteOnExit(temp_dir)
        return path

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        fs, hadoop_path = self._locate(path)
        target = self._path_class(new_path)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(hadoop_path, target):
            raise FileExistsError(f"cannot rename {path} to {new_path}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a text file. Fails if the file already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(
            hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"{path} exists already")

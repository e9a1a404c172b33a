"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically in every session."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        if not self.exists():
            self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes when files at this path are added, removed or replaced."""
        summary = self._files.getContentSummary(self._path)
        modification_time = self._files.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()}:{summary.getLength()}:{modification_time}"

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. The file must not already exist."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


class ScratchFolder(SharedPath):
    """A uniquely named temporary directory. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.location = f"{parent_dir}/scratch-{uuid4().hex}"
        super().__init__(spark, self.location)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

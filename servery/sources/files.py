"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path_class(path)
        self._files = self._folder.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same way on every node."""
        return self._files.makeQualified(self._folder).toString()

    def create(self) -> None:
        self._files.mkdirs(self._folder)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._files.exists(self._folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._folder)
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path_class(self._folder, name))

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._folder).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_class(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises `FileExistsError` if the target exists or the rename fails."""
        source = self._path_class(self._folder, name)
        target = self._path_class(self._folder, new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(f"{self.path}/{new_name}")

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._path_class(self._folder, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


class TemporaryFolder(Folder):
    """A uniquely named folder under `parent` that is deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._folder, True)

"""Lightweight metadata operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def size_and_time(self) -> tuple[int, int]:
        """Return the file's size in bytes and its modification time."""
        status = self._files.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def parquet_columns(self) -> list[str]:
        """Read the column names from the Parquet footer. For a directory, use the first data file under it."""
        if self._files.isDirectory(self._path):
            visible = (
                name for name in self.children() if not name.startswith(("_", "."))
            )
            child_columns = (
                SharedPath(self._spark, f"{self.location}/{name}").parquet_columns()
                for name in visible
            )
            return next(filter(None, child_columns), [])
        reader = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        schema = (
            reader.readFooter(self._files.getConf(), self._path)
            .getFileMetaData()
            .getSchema()
        )
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]

    def move_to(self, destination: str) -> None:
        """Rename this file or directory. The destination must not exist."""
        target = SharedPath(self._spark, destination)
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(destination)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.location)


class TemporaryFolder(SharedPath):
    """A uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self.create_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

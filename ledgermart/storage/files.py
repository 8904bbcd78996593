"""Access to small metadata files on any Spark-supported file system: HDFS, object store or local."""

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory, addressed by the same path or URI that Spark's readers accept."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop("Path")(path)
        self._fs = self._path.getFileSystem(self._settings)

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _child(self, name: str):
        return self._hadoop("Path")(self._path, name)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._fs.exists(self._path):
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read the file ``name`` as UTF-8 text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename the entry ``name`` to ``new_name``, which must not already exist."""
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"can't rename {self._child(name).toString()} to {new_name}")

    def create_text(self, name: str, text: str) -> None:
        """Create the file ``name`` atomically; raise FileExistsError if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        try:
            renamed = not self._fs.exists(target_path) and self._fs.rename(
                temp_path, target_path
            )
        except Py4JJavaError:
            if not self._fs.exists(target_path):
                raise
            renamed = False
        if not renamed:
            raise FileExistsError(target_path.toString())


class TemporaryFolder(Folder):
    """A temporary directory under ``parent``, deleted on JVM exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/temporary-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

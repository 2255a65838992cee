"""File listing and rename helpers for the file system Spark is configured with. Table data never passes through here."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop_path = self._hadoop_class("Path")
        self._fs = self._at("").getFileSystem(self._conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _hadoop_class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves the same way on every node."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString().rstrip("/")

    @property
    def location(self) -> str:
        """Like ``uri``, but unescaped, which is the form Spark expects for paths."""
        return self._fs.makeQualified(self._at("")).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names in this directory or ``subdir``; return an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        entries = self._fs.listStatus(self._at(subdir))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def create(self, name: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Atomically create or overwrite a small file."""
        with self.staging() as staging_dir:
            self.create(f"{staging_dir}/file", content)
            self.put_in_place(f"{staging_dir}/file", name)

    def read(self, name: str) -> bytes:
        """Read the contents of a small file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def put_in_place(self, staged_name: str, name: str) -> None:
        """Rename a staged file to its final name, so that readers never see a partial file."""
        source = self._at(staged_name)
        target = self._at(name)
        if not self._fs.exists(target):
            if not self._fs.rename(source, target):
                raise OSError(f"could not rename {self / staged_name} to {self / name}")
            return
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop_class("FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        file_context.rename(source, target, options)

    def _new_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        return name

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a uniquely named staging subdirectory, yield its name and delete it on exit."""
        name = self._new_subfolder("_staging")
        try:
            yield name
        finally:
            self._fs.delete(self._at(name), True)

    def new_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits, and return its path."""
        name = self._new_subfolder(prefix)
        self._fs.deleteOnExit(self._at(name))
        return self / name

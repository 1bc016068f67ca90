"""Basic file operations for any file system that Spark supports. None of them deletes data."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, so that other libraries resolve the path to the same location as Spark."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def has_content(self, path: str) -> bool:
        """Return whether the path is a file or a non-empty directory."""
        return (
            self.exists(path)
            and self._system.listStatusIterator(self._path(path)).hasNext()
        )

    def entries(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, excluding hidden files such as checksums."""
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith("."))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to a path that does not exist yet."""
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str | None:
        """Read a file written by `write_text`, or return None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        text = stream.readUTF()
        stream.close()
        return text

    def write_text(self, path: str, text: str) -> None:
        """Atomically write a short string to a new file."""
        temp_path = f"{path}-{uuid4().hex}"
        stream = self._system.create(self._path(temp_path))
        stream.writeUTF(text)
        stream.close()
        self.move(temp_path, path)

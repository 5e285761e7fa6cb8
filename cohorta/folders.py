"""Directory and file operations on any file system that Spark is configured for."""

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._to_location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_location(path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._location)

    def holds(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._files.exists(self._to_location(self._location, name))

    def names(self) -> list[str]:
        """List the names of the directory's entries, or return an empty list if it doesn't exist."""
        if not self._files.exists(self._location):
            return []
        # Fetch all paths as a single string, since every JVM call is a Py4J round trip.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\n") if path]

    def write(self, name: str, text: str = "") -> None:
        """Write a small text file at the relative path ``name``. Fails if the file already exists."""
        with closing(
            self._files.create(self._to_location(self._location, name), False)
        ) as stream:
            stream.write(text.encode())

    def read(self, name: str) -> str:
        """Read a small text file at the relative path ``name``."""
        with closing(
            self._files.open(self._to_location(self._location, name))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on application exit. Fails if it already exists."""
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on directories created by the current job."""
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)

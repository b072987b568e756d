"""File listing and small-file I/O through the Hadoop file systems Spark is configured with."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# A delimiter that cannot occur in a path.
_SEPARATOR = "\0\0"


class FileInfo(NamedTuple):
    """File metadata. `name` is the path relative to the listed folder."""

    name: str
    size: int
    modified_millis: int


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def arrow_uri(path: str) -> str:
    """Convert a fully qualified path to an Arrow file system URI, for use in Python tasks."""
    scheme, _, rest = path.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


class Folder:
    """A folder on any Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def path_of(self, name: str) -> str:
        """Return the full path of an entry in this folder."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._fs.exists(self._at(name))

    def list_names(self, subfolder: str) -> list[str]:
        """Return the sorted names directly inside a subfolder, or an empty list if it is missing."""
        if not self.exists(subfolder):
            return []
        return sorted(name for (name,) in self._entries(subfolder))

    def walk(self, prefix: str = "") -> Iterator[FileInfo]:
        """Recursively yield every file, including the empty and hidden ones that Spark skips."""
        entries = self._entries(prefix, "isDirectory", "getLen", "getModificationTime")
        for name, is_directory, size, modified_millis in entries:
            if is_directory == "true":
                yield from self.walk(f"{prefix}{name}/")
            else:
                yield FileInfo(prefix + name, int(size), int(modified_millis))

    def can_open(self, name: str) -> bool:
        """Return whether a file exists and an initial read succeeds."""
        try:
            with closing(self._fs.open(self._at(name))) as stream:
                stream.read()
        except Py4JJavaError:
            return False
        return True

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a small file atomically. See `move_in` for what happens if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move_in(self.path_of(temp_name), name)

    def move_in(self, source: str, name: str) -> None:
        """Move a newly written file to its final name. Raise FileExistsError if that is taken."""
        target = self._at(name)
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._path_class(source), target
        ):
            raise FileExistsError(self.path_of(name))

    def make_temporary(self, name: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        if self.exists(name):
            raise FileExistsError(self.path_of(name))
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return self.path_of(name)

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Like `make_temporary`, but delete the subfolder as soon as the context exits."""
        path = self.make_temporary(name)
        try:
            yield path
        finally:
            self._fs.delete(self._at(name), True)
            self._fs.cancelDeleteOnExit(self._at(name))

    def _entries(self, subfolder: str, *getters: str) -> Iterator[tuple[str, ...]]:
        """Return each entry's name and the results of the given FileStatus getters, as strings.

        The JVM maps and joins the values, so the number of Py4J calls is independent of file count.
        """
        iterator_utils, transformer_utils, string_utils = (
            getattr(self._jvm, f"org.apache.commons.{name}Utils")
            for name in (
                "collections4.Iterator",
                "collections4.Transformer",
                "lang3.String",
            )
        )
        statuses = self._fs.listStatus(self._at(subfolder))

        def get_values(getter: str) -> list[str]:
            invoker = transformer_utils.invokerTransformer(getter)
            values = iterator_utils.transformedIterator(
                iterator_utils.getIterator(statuses), invoker
            )
            joined = string_utils.join(values, _SEPARATOR)
            return joined.split(_SEPARATOR) if joined else []

        names = (path.rpartition("/")[2] for path in get_values("getPath"))
        return zip(names, *map(get_values, getters), strict=True)

    def _at(self, name: str):
        return self._path_class(self.path_of(name))

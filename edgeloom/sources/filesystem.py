"""Directory listing and small-file I/O through the same Hadoop file systems that Spark's readers and writers use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame, SparkSession

# Writer option that disables the _SUCCESS marker, for outputs whose completion is tracked elsewhere.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_FOLDERS_AT_ONCE = 1_000
_COLLECTIONS = "org.apache.commons.collections4"
_java_class = cache(getattr)


@cache
def _status_method(jvm, name: str, interface: str):
    """Wrap a method of Hadoop's ``FileStatus`` in a Java functional interface."""
    method = jvm.org.apache.hadoop.fs.FileStatus._java_lang_class.getMethod(name, None)
    handle = jvm.java.lang.invoke.MethodHandles.publicLookup().unreflect(method)
    function_type = _java_class(jvm, f"{_COLLECTIONS}.{interface}")._java_lang_class
    return jvm.java.lang.invoke.MethodHandleProxies.asInterfaceInstance(
        function_type, handle
    )


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files from Spark's cached listings, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    sources = (scan.relation() for scan in scans)
    return sum(
        source.sizeInBytes()
        for source in sources
        if source.getClass().getSimpleName() == "HadoopFsRelation"
    )


class Folder:
    """A folder on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = _java_class(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def location(self) -> tuple[str, str, str]:
        """Return the scheme, authority and absolute path, resolved against the session's defaults."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def uri(self) -> str:
        """Return the fully qualified path in the form that Spark's readers accept."""
        return self._files.makeQualified(self._path).toString().rstrip("/")

    def exists(self) -> bool:
        """Check whether the folder exists."""
        return self._files.exists(self._path)

    def create(self, subfolder: str = "") -> None:
        """Create the folder, or a subfolder, if it does not exist."""
        self._files.mkdirs(self._child(subfolder))

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted names of the direct children of the folder or a subfolder; empty if it does not exist."""
        if not self.has(subfolder):
            return []
        paths = self._texts(
            self._each(self._entries(self._child(subfolder)), "getPath")
        )
        return sorted(path.rpartition("/")[2] for path in paths)

    def walk(self) -> Iterator[list[list]]:
        """List files recursively, yielding batches of three lists: relative paths, sizes, modification times (ms)."""
        pending = [self._path]
        prefix_len = len(self.uri()) + 1
        while pending:
            statuses = self._entries(pending.pop())
            folders = self._each(self._where(statuses, "isDirectory"), "getPath")
            batches = self._commons("ListUtils").partition(folders, _FOLDERS_AT_ONCE)
            for batch in map(batches.get, range(batches.size())):
                pending.append(
                    self._commons("IteratorUtils").toArray(
                        batch.iterator(), self._path.getClass()
                    )
                )
            files, getters = self._where(statuses, "isFile"), (
                "getPath",
                "getLen",
                "getModificationTime",
            )
            paths, sizes, mtimes = (
                self._texts(self._each(files, getter)) for getter in getters
            )
            yield [
                [path[prefix_len:] for path in paths],
                list(map(int, sizes)),
                list(map(int, mtimes)),
            ]

    # The helpers below process Java lists in bulk. Several Py4J calls per file would be much slower.

    def _entries(self, folders):
        iterator_utils = self._commons("IteratorUtils")
        return iterator_utils.toList(
            iterator_utils.getIterator(self._files.listStatus(folders))
        )

    def _where(self, statuses, predicate: str):
        return self._commons("ListUtils").select(
            statuses, _status_method(self._jvm, predicate, "Predicate")
        )

    def _each(self, statuses, getter: str):
        return self._commons("CollectionUtils").collect(
            statuses, _status_method(self._jvm, getter, "Transformer")
        )

    def _texts(self, java_objects) -> list[str]:
        joined = _java_class(self._jvm, "org.apache.hadoop.util.StringUtils").join(
            "\0", java_objects
        )
        return joined.split("\0") if joined else []

    def _commons(self, name: str):
        return _java_class(self._jvm, f"{_COLLECTIONS}.{name}")

    def has(self, name: str) -> bool:
        """Check whether the folder contains a file or subfolder with this name."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read the full contents of a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_bytes(self, name: str, offset: int, length: int) -> bytes:
        """Read ``length`` bytes starting at ``offset``. Returns fewer only at end of file."""
        stream = self._files.open(self._child(name))
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The destination must not exist, but its parent must."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"{name} could not be moved to {new_name} in {self.uri()}")

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer created {target_path.toString()} first"
            )

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch folders created by the current job."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)

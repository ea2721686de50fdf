"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work with any URI that Spark can read.
"""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

CONCURRENT_LISTINGS = 16


@dataclass(frozen=True)
class Entry:
    """Metadata for a file or directory."""

    path: str
    is_folder: bool
    size: int
    modified: int

    @property
    def version(self) -> str:
        """A tag built from size and modification time. It changes on rewrite, even if the content is identical."""
        return f"{self.size}@{self.modified}"

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class Storage:
    """File system client that uses a Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = self._hadoop("fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def find(self, path: str) -> Entry | None:
        """Return the entry at ``path``, or None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        return (
            _entry_from_status(fs.getFileStatus(hadoop_path))
            if fs.exists(hadoop_path)
            else None
        )

    def children(self, directory: str) -> list[Entry]:
        """List a directory's entries sorted by name, skipping hidden ones as Spark does."""
        return sorted(self._visible(directory), key=lambda entry: entry.name)

    def walk(self, root: str, is_leaf: Callable[[str], object]) -> dict[str, Entry]:
        """List files recursively, keyed by their path relative to ``root``.

        A directory whose name satisfies ``is_leaf`` is treated as a file. Directories at the same depth
        are listed concurrently because remote storage has high latency.
        """
        files, pending_dirs = {}, {"": root}
        with ThreadPoolExecutor(CONCURRENT_LISTINGS) as pool:
            while pending_dirs:
                listings, pending_dirs = (
                    zip(pending_dirs, pool.map(self.children, pending_dirs.values())),
                    {},
                )
                for prefix, entries in listings:
                    for entry in entries:
                        if entry.is_folder and not is_leaf(entry.name):
                            pending_dirs[f"{prefix}{entry.name}/"] = entry.path
                        else:
                            files[prefix + entry.name] = entry
        return dict(sorted(files.items()))

    def any_file(self, directory: str) -> Entry | None:
        """Return any non-empty file in a directory, or None. Stops at the first match."""
        return next(
            (
                entry
                for entry in self._visible(directory)
                if entry.size and not entry.is_folder
            ),
            None,
        )

    def first_line(self, path: str) -> str | None:
        """Read the first line of a plain or compressed text file. Return None if the file is empty."""
        fs, hadoop_path = self._locate(path)
        codec = self._hadoop("io.compress.CompressionCodecFactory")(
            self._conf
        ).getCodec(hadoop_path)
        with closing(fs.open(hadoop_path)) as stream:
            line = self._hadoop("io.Text")()
            reader = self._hadoop("util.LineReader")(
                codec.createInputStream(stream) if codec else stream
            )
            return (
                line.toString().removeprefix("\N{BYTE ORDER MARK}")
                if reader.readLine(line)
                else None
            )

    def create(self, path: str, text: str) -> None:
        """Create a small text file, failing if it exists."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def full_path(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return :meth:`full_path` as a percent-encoded URI."""
        return self._path(self.full_path(path)).toUri().toString()

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    def _visible(self, directory: str) -> Iterator[Entry]:
        fs, hadoop_path = self._locate(directory)
        entries = (
            map(_entry_from_status, fs.listStatus(hadoop_path))
            if fs.exists(hadoop_path)
            else ()
        )
        return (entry for entry in entries if not entry.name.startswith(("_", ".")))

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _entry_from_status(status: JavaObject) -> Entry:
    return Entry(
        status.getPath().toString(),
        status.isDirectory(),
        status.getLen(),
        status.getModificationTime(),
    )

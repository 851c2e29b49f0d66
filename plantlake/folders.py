"""File system operations using the Hadoop API, to support any URI that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession


class FileSystems:
    """Wrapper around the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._made: set[str] = set()

    def _locate(self, location: str) -> tuple[JavaObject, JavaObject]:
        path = self._path(location)
        return path.getFileSystem(self._configuration), path

    def uri(self, location: str) -> str:
        """Return the fully qualified URI of a location, as Spark would resolve it."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toUri().toString()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at the location."""
        fs, path = self._locate(location)
        return fs.exists(path)

    def is_folder(self, location: str) -> bool:
        """Return whether the location is a directory."""
        fs, path = self._locate(location)
        return fs.isDirectory(path)

    def matches_any(self, pattern: str) -> bool:
        """Return whether any file or directory matches the glob pattern."""
        fs, path = self._locate(pattern)
        return bool(fs.globStatus(path))

    def files(self, directory: str) -> Iterator[str]:
        """Recursively yield the relative paths of all files in a directory."""
        fs, path = self._locate(directory)
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory():
                yield from (
                    f"{name}/{file}" for file in self.files(f"{directory}/{name}")
                )
            else:
                yield name

    def read_text(self, location: str) -> str:
        """Read a file as UTF-8 text."""
        fs, path = self._locate(location)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, location: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        fs, path = self._locate(location)
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def make_temporary(self, parent: str, prefix: str) -> str:
        """Create a unique temporary directory, deleted on application exit unless published."""
        location = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        fs, path = self._locate(location)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        self._made.add(location)
        return location

    def discard(self, temp_dir: str) -> None:
        """Delete a temporary directory immediately. It must have been created by this instance."""
        self._made.remove(temp_dir)
        fs, path = self._locate(temp_dir)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def publish(self, temp_dir: str, destination: str) -> bool:
        """Atomically rename a directory. Return False and move nothing if the target exists."""
        fs, path = self._locate(temp_dir)
        try:
            self._rename(fs, path, self._path(destination))
        except (Py4JJavaError, OSError):
            if not self.exists(destination):
                raise
            return False
        self._made.remove(temp_dir)
        fs.cancelDeleteOnExit(path)
        return True

    def _rename(self, fs: JavaObject, source: JavaObject, target: JavaObject) -> None:
        # Only FileContext rejects an existing target atomically, but some connectors lack it.
        uri = fs.getUri()
        if self._configuration.get(f"fs.AbstractFileSystem.{uri.getScheme()}.impl"):
            context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
            rename_option_cls = getattr(
                self._jvm, "org.apache.hadoop.fs.Options$Rename"
            )
            no_overwrite = SparkContext._gateway.new_array(rename_option_cls, 0)
            context_cls.getFileContext(uri, self._configuration).rename(
                source, target, no_overwrite
            )
        elif fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"Could not rename {source} to {target}.")

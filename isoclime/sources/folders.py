"""Folder operations on any Hadoop-compatible file system.

A folder is *finished* (committed) once it contains Spark's `_SUCCESS` marker. Jobs rely on that
marker alone to decide which outputs to reuse after a restart. This module never deletes data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession

from isoclime.session import shared_folder

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._inside(name))

    def finished(self) -> bool:
        return self.holds(SUCCESS_MARKER)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def read_file(self, name: str) -> str:
        stream = self._files.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_file(self, name: str, text: str) -> None:
        """Atomically create a small file, such as a model or settings file."""
        temp_path = self._inside(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, self._inside(name))

    def claim(self, name: str, provenance: str) -> None:
        """Record the folder's provenance in the file `name`, raising if it differs from an existing record."""
        if not self.holds(name):
            self.write_file(name, provenance)
        elif (recorded := self.read_file(name)) != provenance:
            raise FileExistsError(
                f"{self.path} was made from {recorded}, not from {provenance}"
            )

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def mark_finished(self) -> None:
        self._files.createNewFile(self._inside(SUCCESS_MARKER))

    def move_to(self, target: Folder) -> None:
        self._files.mkdirs(target._location.getParent())
        self._rename(self._location, target._location)

    def ensure(self, write_fn: Callable[[str], object]) -> str:
        """Call `write_fn(path)` to write a job stage's output, unless an earlier run committed it.

        Partial output from an interrupted run is moved to a hidden sibling folder that Spark's
        readers ignore.
        """
        if not self.finished():
            if self.exists():
                self.move_to(self._hidden_sibling("unfinished"))
            write_fn(self.path)
            self.mark_finished()
        return self.path

    def publish(self, write_fn: Callable[[str], object]) -> str:
        """Like `ensure`, but write to a staging folder and rename it, for readers that ignore `_SUCCESS`.

        This never leaves partial output at the target, so an uncommitted folder there belongs to another writer.
        """
        if not self.finished():
            if self.exists():
                raise FileExistsError(self.path)
            staging_folder = self._hidden_sibling("draft")
            staging_folder.ensure(write_fn)
            staging_folder.move_to(self)
        return self.path

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _inside(self, name: str):
        return self._location.suffix(f"/{name}")

    def _hidden_sibling(self, prefix: str) -> Folder:
        parent, _, _ = self.address().rpartition("/")
        return Folder(self.spark, parent) / f"_{prefix}-{uuid.uuid4().hex}"

    def _rename(self, source, target) -> None:
        if self._files.exists(target):
            raise FileExistsError(target.toString())
        if not self._files.rename(source, target):
            raise OSError(
                f"could not rename {source.toString()} to {target.toString()}"
            )


def new_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique working folder under the shared folder, for a run without an output path."""
    return Folder(spark, shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"

"""Helpers for Hadoop file system paths and the shared scratch directory."""

import json
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property, wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Stack of active scratch scopes, outermost first. Each lists the directories to delete on exit.
_scratch_scopes: ContextVar[tuple[list["Location"], ...]] = ContextVar(
    "scratch_scopes", default=()
)


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __fspath__(self) -> str:
        return self.path

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_vacant(self) -> bool:
        """Return whether the path is missing or is an empty directory."""
        return (
            not self.exists()
            or not self._files.listStatusIterator(self._path).hasNext()
        )

    def names(self, pattern: str) -> list[str]:
        """List the paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus((self / pattern)._path) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Create a small JSON file. Fails if the file exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()


class Draft:
    """A hidden staging directory that is published atomically with a single rename.

    Use it as a context manager. Unpublished data is deleted on exit.
    """

    def __init__(self, parent: Location):
        self.folder = parent / f"_draft-{uuid.uuid4().hex}"

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.folder._files.delete(self.folder._path, True)

    def publish(self, target: Location, subdir: Location | None = None) -> None:
        """Rename the staging directory, or one of its subdirectories, to ``target``.

        Raises ``FileExistsError`` if a concurrent writer has already created ``target``.
        """
        staged_dir = subdir or self.folder
        if target.exists():
            raise FileExistsError(
                f"{target} was written by another job in the meantime"
            )
        if not staged_dir._files.rename(staged_dir._path, target._path):
            raise OSError(f"could not rename {staged_dir} to {target}")
        # If the target was created concurrently, the rename nests the staged directory inside it.
        nested_dir = target / staged_dir.name
        if nested_dir.exists():
            nested_dir._files.delete(nested_dir._path, True)
            raise FileExistsError(
                f"{target} was written by another job in the meantime"
            )


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellferry-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique path under the shared directory."""
    return get_shared_folder(spark) / f"cellferry/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *, is_result: bool = False) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so it can be reused without recomputation.

    Unlike a cache, the files survive executor loss. They are deleted when the enclosing
    :func:`scratch_scope` exits, or at application shutdown if there is none. Set ``is_result`` if the
    DataFrame is that scope's return value, to defer cleanup to the parent scope.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_folder(spark, "scratch")
    df.write.parquet(scratch_dir.path)
    if scopes := _scratch_scopes.get()[: -1 if is_result else None]:
        scopes[-1].append(scratch_dir)
    else:
        scratch_dir._files.deleteOnExit(scratch_dir._path)
    return spark.read.schema(df.schema).parquet(scratch_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the files written by :func:`materialize` when the block or decorated function exits.

    DataFrames backed by those files must not be used outside the scope.
    """
    scratch_dirs: list[Location] = []
    token = _scratch_scopes.set((*_scratch_scopes.get(), scratch_dirs))
    try:
        yield
    finally:
        _scratch_scopes.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir._files.delete(scratch_dir._path, True)


def stored_result[**P](func: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and delete its much larger intermediate tables."""

    @wraps(func)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope():
            return materialize(func(*args, **kwargs), is_result=True)

    return wrapper

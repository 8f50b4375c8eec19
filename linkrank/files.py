"""Files on whatever storage Spark reads: what exists, what has changed, and folders that hold one valid run."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _located(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop objects."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop-supported scheme)."""
    place, files = _located(spark, path)
    return bool(files.exists(place))


def input_version(data: DataFrame) -> str | None:
    """A name for the content of the files that a DataFrame reads; None if it reads none.

    It covers every file's path, length and modification time, so a file replaced under its old
    name counts as another input. Spark lists the files; their content isn't read.
    """
    paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(path)) for path in data.inputFiles()]
    if not paths:
        return None
    files = data.sparkSession.read.format("binaryFile").load(paths)
    return "-".join(map(str, files.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()))


class OutputFolder:
    """A folder in which the latest published run is valid and earlier ones are not.

    Every run writes to a folder of its own inside. Publishing it adds one small numbered pointer,
    and readers follow the highest, so they see the earlier run or the new one, never a mixture, and
    a run that stops half-way changes nothing. Replaced runs stay until ``remove_replaced``, which
    takes away those that this object has written; it never touches other files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._own: dict[str, int | None] = {}

    def begin(self) -> str:
        """A fresh folder for a run."""
        run = f"run-{uuid.uuid4().hex}"
        self._own[run] = None
        return f"{self.path}/{run}"

    def publish(self, run_path: str) -> None:
        """Make a run that ``begin`` gave out the valid one; fails if another one was published meanwhile."""
        run = run_path.rpartition("/")[2]
        number = max(self._pointers(), default=0) + 1
        self.spark.createDataFrame([(run,)], "value string").coalesce(1).write.text(f"{self.path}/valid/{number:09d}")
        self._own[run] = number

    def current(self) -> str | None:
        """The folder of the valid run."""
        if not (numbers := self._pointers()):
            return None
        return f"{self.path}/{self.spark.read.text(f'{self.path}/valid/{max(numbers):09d}').first()['value']}"

    def remove_replaced(self) -> None:
        """Remove the runs of this object that are not valid, and their pointers."""
        valid = (self.current() or "").rpartition("/")[2]
        for run, number in list(self._own.items()):
            if run != valid:
                for path in (f"{self.path}/{run}", *([f"{self.path}/valid/{number:09d}"] if number else [])):
                    place, files = _located(self.spark, path)
                    files.delete(place, True)
                del self._own[run]

    def _pointers(self) -> list[int]:
        place, files = _located(self.spark, f"{self.path}/valid/*/_SUCCESS")
        return [int(status.getPath().getParent().getName()) for status in files.globStatus(place) or []]

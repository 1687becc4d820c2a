"""A Parquet table with one folder for each month and a lasting list of the current ones.

Months are written whole, into a new folder for each write, and then listed.
So replacing a month leaves the files of all others as they were, a failed
write is never seen, and a query that still reads an earlier version can
finish.  The list lies in the table's own folder, so a later process that
opens the table finds the same months and settings.

Only folders that this object wrote are ever deleted.  Those that earlier
processes left behind are named by ``unlisted`` for their owner to clear.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LISTS = "_months"


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, sorted; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []


class MonthTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, month: str, defaults: dict | None = None):
        """``month`` names the column 'YYYY-MM' of ``schema``; ``defaults`` are settings of a new table."""
        self.spark, self.root, self.schema, self.month = spark, root.rstrip("/"), schema, month
        self._jvm = spark.sparkContext._jvm
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._own: set[str] = set()
        if not self._versions():
            self._list({"settings": defaults or {}, "months": {}})

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def _versions(self) -> list[str]:
        return [n for n in names(self.spark, f"{self.root}/{_LISTS}") if n.endswith(".json")]

    def _state(self) -> dict:
        stream = self._files.open(self._path(f"{self.root}/{_LISTS}/{self._versions()[-1]}"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _list(self, state: dict) -> None:
        """Write the next list; fails if another process has just written it."""
        known = self._versions()
        number = int(known[-1].split(".")[0]) + 1 if known else 0
        whole = self._path(f"{self.root}/{_LISTS}/{number:09d}.json")
        part = self._path(f"{self.root}/{_LISTS}/.{uuid.uuid4().hex}")
        stream = self._files.create(part, False)
        stream.write(bytearray(json.dumps(state, sort_keys=True).encode()))
        stream.close()
        if self._files.exists(whole) or not self._files.rename(part, whole):
            raise RuntimeError(f"{self.root} was changed by another process; try again")

    @property
    def settings(self) -> dict:
        return self._state()["settings"]

    def set(self, **settings) -> None:
        self._list({**(state := self._state()), "settings": {**state["settings"], **settings}})

    def months(self) -> list[str]:
        """Months that hold rows, oldest first."""
        return sorted(self._state()["months"])

    def folders(self) -> dict[str, str]:
        """The current folder of each month."""
        return {m: f"{self.root}/load={load}/{self.month}={m}" for m, load in self._state()["months"].items()}

    def unlisted(self) -> list[str]:
        """Folders of months that were replaced or removed and still lie on disk."""
        held = set(self.folders().values())
        loads = [f"{self.root}/{n}" for n in names(self.spark, self.root) if n.startswith("load=")]
        return [f"{load}/{n}" for load in loads for n in names(self.spark, load) if "=" in n and f"{load}/{n}" not in held]

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """The rows of some months, or of all; other months' files are not opened."""
        folders = self.folders()
        paths = [folders[m] for m in sorted(folders if months is None else set(months) & set(folders))]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths)
                .select(*self.schema.fieldNames()))

    def replace(self, rows: DataFrame, months: Iterable[str] | None, *order: str) -> list[str]:
        """Put ``rows`` in the place of the given months, or of those that they have; returns the months written.

        Given months without rows become empty.  Rows of other months are left
        out, and so are rows without one.  ``order`` names the columns that rows are sorted by.
        """
        if months is not None:
            months = sorted(set(months))
            rows = rows.where(F.col(self.month).isin(months))
        load = uuid.uuid4().hex
        (rows.where(F.col(self.month).isNotNull()).select(*self.schema.fieldNames())
         .repartitionByRange(self.month, *order).sortWithinPartitions(self.month, *order)
         .write.partitionBy(self.month).parquet(f"{self.root}/load={load}"))
        written = [n.split("=", 1)[1] for n in names(self.spark, f"{self.root}/load={load}") if "=" in n]
        state = self._state()
        for m in months or written:
            state["months"].pop(m, None)
        state["months"].update(dict.fromkeys(written, load))
        self._list(state)
        self._own.update(f"{self.root}/load={load}/{self.month}={m}" for m in written)
        return written

    def remove(self, months: Iterable[str]) -> None:
        """Take months out of the table; their files go too if this object wrote them."""
        folders, state = self.folders(), self._state()
        for m in months:
            state["months"].pop(m, None)
        self._list(state)
        for folder in {folders[m] for m in months if m in folders} & self._own:
            self._files.delete(self._path(folder), True)
            self._own.discard(folder)

"""A stored table whose versions share the files that did not change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.warehouse import Warehouse


class FileTable:
    """A list of Parquet files per version; the last complete list is the table.

    Replacing rows writes new files and a new list.  Files of earlier versions stay, so
    readers of those are not disturbed and a replacement that crashed changes nothing.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name

    def _version(self) -> int:
        """Number of the last complete version; 0 before the first."""
        number = 0
        while self.warehouse.complete(f"{self.name}_files/version-{number + 1:06d}"):
            number += 1
        return number

    def files(self) -> list[str]:
        listed = self.warehouse.read(f"{self.name}_files/version-{self._version():06d}")
        return [r.file for r in listed.orderBy("file").collect()]

    def read(self, files: list[str] | None = None) -> DataFrame:
        """The table, or only the rows in some of its files."""
        files = self.files() if files is None else files
        if not files:
            return self.warehouse.read(f"{self.name}_data/version-000001").where("false")
        return self.warehouse.spark.read.parquet(*files)

    def create(self, rows: DataFrame) -> None:
        self._add([], rows)

    def replace(self, files: list[str], rows: DataFrame) -> None:
        """Put ``rows`` in the place of some files' rows."""
        self._add([f for f in self.files() if f not in set(files)], rows)

    def _add(self, kept: list[str], rows: DataFrame) -> None:
        number = self._version() + 1
        data = f"{self.name}_data/version-{number:06d}"
        self.warehouse.write(rows, data)
        new = self.warehouse.read(data).select(F.col("_metadata.file_path").alias("file")).distinct()
        old = self.warehouse.spark.createDataFrame([(f,) for f in kept], "file string")
        self.warehouse.write(new.union(old).coalesce(1), f"{self.name}_files/version-{number:06d}")

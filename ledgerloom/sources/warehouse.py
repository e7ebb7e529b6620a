"""A folder of tables that jobs write and read back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.workspace import list_folders, path_exists, run_folder


@dataclass
class Warehouse:
    """Tables stored as Parquet folders below ``root``.

    Staging, dimensions, cursors and appended raw batches all live here.
    Writers report how many rows they wrote, observed during the write
    itself rather than counted afterwards.
    """

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Warehouse":
        """A new, empty warehouse in the shared folder for one run of ``job``."""
        return cls(spark, run_folder(spark, job))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def complete(self, name: str) -> bool:
        """Whether a write of ``name`` has finished; a crashed one leaves a folder without the mark."""
        return path_exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def read(self, name: str, merge_schema: bool = False) -> DataFrame:
        reader = self.spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        return reader.parquet(self.path(name))

    def folders(self, name: str) -> list[str]:
        return list_folders(self.spark, self.path(name))

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> int:
        """Write ``df`` as table ``name`` and return the number of rows written."""
        obs = Observation(f"rows_{name.replace('/', '_').replace('=', '_')}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return int(obs.get.get("rows", 0))

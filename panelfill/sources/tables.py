"""The landed tables of one survey, read from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = ("indicator_codebook", "entity_pages", "kpi_values", "kpi_requests",
          "manual_overrides", "post_results", "run_logs", "publish_replies")


@dataclass(frozen=True)
class LandedTables:
    """Lazy handles on the landed tables; nothing is read until an action runs."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def codebook(self) -> DataFrame:
        return self.table("indicator_codebook")

    @property
    def entity_pages(self) -> DataFrame:
        return self.table("entity_pages")

    @property
    def kpi_values(self) -> DataFrame:
        return self.table("kpi_values")

    @property
    def kpi_requests(self) -> DataFrame:
        return self.table("kpi_requests")

    @property
    def manual_overrides(self) -> DataFrame:
        return self.table("manual_overrides")

    @property
    def post_results(self) -> DataFrame:
        return self.table("post_results")

    @property
    def run_logs(self) -> DataFrame:
        return self.table("run_logs")

    @property
    def publish_replies(self) -> DataFrame:
        return self.table("publish_replies")


def landed_tables(spark: SparkSession, folder: str) -> LandedTables:
    return LandedTables(spark, folder.rstrip("/"))

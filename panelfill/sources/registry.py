"""The entity registry from landed, paged registry responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_SCHEMA = "struct<KPI_DON_code:string,NSO_DON_name:string,NSO_ZON_name:string,iso_3:string>"


def valid_page(status: str = "status", body: str = "body"):
    """A usable page: HTTP 200 and a body that is a JSON array ('[]' included)."""
    return (F.col(status) == 200) & F.json_array_length(F.col(body)).isNotNull()


def registry_records(entity_pages: DataFrame) -> DataFrame:
    """Every entity record of every usable page, with its page and position.

    Elements are first read as raw JSON text and then as records, so a stray
    non-object element is skipped instead of voiding its whole page.
    """
    elements = (entity_pages.where(valid_page())
                .select("page_id", "fetched_at",
                        F.posexplode(F.from_json("body", "array<string>")).alias("pos", "element")))
    rec = F.from_json("element", RECORD_SCHEMA)
    return (elements.select("page_id", "fetched_at", "pos", rec.alias("r"))
            .where(F.col("r.KPI_DON_code").isNotNull())
            .select("page_id", "fetched_at", "pos",
                    F.col("r.KPI_DON_code").alias("entity_id"),
                    F.col("r.NSO_DON_name").alias("entity_name"),
                    F.col("r.NSO_ZON_name").alias("zone"),
                    F.col("r.iso_3").alias("country")))


def scan_entities(entity_pages: DataFrame) -> DataFrame:
    """One current row per entity code: the record of the latest fetch.

    Ties on fetch time go to the larger page id, then the later position.
    """
    latest = F.struct("fetched_at", "page_id", "pos")
    return (registry_records(entity_pages)
            .groupBy("entity_id")
            .agg(F.max_by(F.struct("entity_name", "zone", "country"), latest).alias("r"))
            .select("entity_id", "r.entity_name", "r.zone", "r.country"))

"""Scans of landed survey data: registry pages, value records, envelopes, logs."""

from panelfill.sources.tables import LandedTables, landed_tables
from panelfill.sources.codebook import IndicatorClasses, classify_indicators, indicator_classes
from panelfill.sources.registry import registry_records, scan_entities
from panelfill.sources.observations import scan_observations, value_cells

__all__ = [
    "IndicatorClasses",
    "LandedTables",
    "classify_indicators",
    "indicator_classes",
    "landed_tables",
    "registry_records",
    "scan_entities",
    "scan_observations",
    "value_cells",
]

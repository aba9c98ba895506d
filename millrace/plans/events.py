"""Event jobs: each reads ``events`` under ``base_dir`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import properties
from millrace.sources.tables import event_properties


def event_property_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Types and ranges of the values of every event property."""
    return properties.property_report(event_properties(spark, base_dir))


def event_property_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """``event_id, event_type, props`` of the events that the report sets aside."""
    return properties.broken_properties(event_properties(spark, base_dir))

"""Streaming ingestion of CSV exports and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.operators.cleaning import stage_events
from cohortflow.operators.constraints import is_complete
from cohortflow.operators.csv_records import mark_records, parse_file_lines
from cohortflow.operators.dimensions import FACT_COLUMNS, FACT_SCHEMA
from cohortflow.schemas import DELIVERY_ORDER, RAW_COLUMNS, RAW_EVENTS, RAW_KEY
from cohortflow.sources.csv_files import CsvInbox
from cohortflow.sources.tables import Table
from cohortflow.streaming.deliveries import deduplicate_stream
from cohortflow.streaming.job import StreamJob
from cohortflow.streaming.order import OrderedJob


class CsvLanding(StreamJob):
    """Appends valid ``inbox`` records to the landing table and quarantines the rest as raw text."""

    stateful = False

    def __init__(self, spark: SparkSession, target: str, inbox: CsvInbox) -> None:
        super().__init__(spark, target)
        self.inbox = inbox
        landing_schema = StructType(list(RAW_EVENTS)).add("file_name", "string")
        self.landing = Table(spark, f"{target}/landed_events", landing_schema)
        self.quarantine = Table(
            spark, f"{target}/quarantined_lines", "file_name string, line_text string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def write_batch(self, batch: DataFrame, label: str) -> None:
        parsed_lines = parse_file_lines(batch).persist()
        try:
            records = self.inbox.with_export_names(
                mark_records(parsed_lines).filter("is_record")
            )
            self.landing.append(
                records.filter("sound").select(*RAW_COLUMNS, "file_name"), label
            )
            invalid_records = records.filter(~F.col("sound")).select(
                "file_name", "line_text"
            )
            self.quarantine.append(invalid_records, label)
        finally:
            parsed_lines.unpersist()

    def result(self) -> DataFrame:
        """Return each file's loaded and quarantined counts and the time range of loaded events."""
        records = self.landing.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return records.groupBy("file_name").agg(
            F.count(RAW_KEY).alias("loaded"),
            F.count("line_text").alias("quarantined"),
            F.min("event_timestamp").alias("first_event_at"),
            F.max("event_timestamp").alias("last_event_at"),
        )


class LiveFacts(OrderedJob):
    """Loads cleaned deliveries into a fact table, keeping the first delivery of each event ID.

    Duplicates can arrive at any time, so the deduplication state has no watermark. It stores only
    event IDs, and batches never need to read the fact table.
    """

    output_mode = "update"
    ties_matter = True

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.facts = Table(spark, f"{target}/fact_events", FACT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = stage_events(stream.filter(is_complete()))
        return events.unionByName(
            deduplicate_stream(events, [RAW_KEY]), allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        is_delivery = F.col("is_new").isNull()
        arrival_order = F.when(is_delivery, F.struct(*DELIVERY_ORDER))
        first_deliveries = batch.groupBy(RAW_KEY).agg(
            F.min_by(F.struct(*FACT_COLUMNS), arrival_order).alias("event"),
            F.bool_or("is_new").alias("is_new"),
        )
        self.facts.append(first_deliveries.filter("is_new").select("event.*"), label)

    def result(self) -> DataFrame:
        return self.facts.read()

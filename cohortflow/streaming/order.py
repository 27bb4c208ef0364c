"""Base class for streaming jobs that require deliveries in ``received_at`` order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.times import time_literal
from cohortflow.schemas import DELIVERY_ORDER
from cohortflow.sources.tables import Table
from cohortflow.streaming.job import StreamJob


class DeliveriesOutOfOrder(RuntimeError):
    """Raised when a batch contains a new delivery that precedes one already processed."""


class OrderedJob(StreamJob):
    """Rejects out-of-order batches, which would otherwise silently drop on-time events.

    Files from a parallel write are unordered, so a batch must include all of them or none. The job
    records the ID and receipt time of every delivery. A delivery behind the high-water mark is a
    harmless duplicate if it is already recorded; otherwise the job fails before writing anything.
    """

    # Whether deliveries with the same ``received_at`` must also be ordered by ``delivery_id``.
    ties_matter = False

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.receipts = Table(
            spark,
            f"{target}/receipts/{type(self).__name__}",
            "received_at timestamp_ntz, delivery_id bigint",
        )
        self._last_time = datetime.min
        self._last_id = -(2**63)

    def is_overtaken(self) -> Column:
        """Check whether a delivery is behind the high-water mark of the previous batches."""
        received_at = F.col("received_at")
        high_water_mark = time_literal(self._last_time)
        is_earlier_tie = (received_at == high_water_mark) & (
            F.col("delivery_id") < self._last_id
        )
        return (received_at < high_water_mark) | (is_earlier_tie & self.ties_matter)

    def _plan(self, stream: DataFrame) -> DataFrame:
        receipts = stream.select(F.struct(*DELIVERY_ORDER).alias("receipt"))
        return self.prepare(stream).unionByName(receipts, allowMissingColumns=True)

    def _apply(self, batch: DataFrame, label: str) -> None:
        if self.receipts.exists():
            latest_receipts = self.receipts.read_newest().orderBy(
                *map(F.desc, DELIVERY_ORDER)
            )
            self._last_time, self._last_id = latest_receipts.first()
        receipts = batch.filter(F.col("receipt").isNotNull()).select("receipt.*")
        is_out_of_order = self.is_overtaken()
        new_count, min_received_at = receipts.agg(
            F.count_if(~is_out_of_order),
            F.min(F.when(is_out_of_order, F.col("received_at"))),
        ).first()
        if min_received_at is not None:
            self._require_repeats(receipts.filter(is_out_of_order), min_received_at)
        self.write_batch(batch.filter(F.col("receipt").isNull()).drop("receipt"), label)
        if new_count:
            self.receipts.append(receipts.filter(~is_out_of_order), label)

    def _require_repeats(
        self, out_of_order: DataFrame, min_received_at: datetime
    ) -> None:
        existing = self.receipts.read().filter(
            F.col("received_at") >= time_literal(min_received_at)
        )
        if unmatched := out_of_order.join(existing, "delivery_id", "left_anti").first():
            raise DeliveriesOutOfOrder(
                f"delivery {unmatched.delivery_id} of {unmatched.received_at} came after one of "
                f"{self._last_time}. Land each write as a whole and do not cut batches by file "
                "count; then run the job into a new target, which reads the inbox as one batch."
            )

"""Streaming jobs that consume the change feed of new and updated customer records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_start
from holdfast.functions.scores import Scorer, flagged, segment
from holdfast.operators.changes import (
    FEED_ORDER,
    snapshot_to_feed_records,
    drop_null_keys,
)
from holdfast.operators.cleaning import clean
from holdfast.schema import FEED_SCHEMA, KEY, SUBSCRIBER_COLUMNS, SUBSCRIBER_SCHEMA
from holdfast.sources.stored_tables import AppendTable, KeyedTable
from holdfast.streaming.batches import StreamJob


class _FeedJob(StreamJob):
    @property
    def quarantine(self) -> KeyedTable:
        """Records with a null customer ID, deduplicated by ``update_id``."""
        return KeyedTable(
            self.spark, f"{self.store}/quarantine", FEED_SCHEMA, ["update_id"]
        )

    def _set_aside_unidentified(self, batch_df: DataFrame) -> DataFrame:
        self.quarantine.upsert(batch_df.filter(F.col(KEY).isNull()).distinct())
        return drop_null_keys(batch_df)


class CustomerTable(_FeedJob):
    """Maintain a table of the latest record for each customer, regardless of arrival order."""

    @property
    def table(self) -> KeyedTable:
        schema = f"{SUBSCRIBER_SCHEMA}, update_id bigint, changed_at timestamp"
        return KeyedTable(
            self.spark, f"{self.store}/customers", schema, [KEY], newer_by=FEED_ORDER
        )

    def start_from(self, snapshot_df: DataFrame) -> None:
        self.table.start_from(snapshot_to_feed_records(snapshot_df))

    def process(self, batch_df: DataFrame) -> None:
        self.table.upsert(
            self._set_aside_unidentified(batch_df).select(
                *SUBSCRIBER_COLUMNS, *FEED_ORDER
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class FeedScores(_FeedJob):
    """Score each feed record and store the result exactly once, even if the record is redelivered."""

    scorer: Scorer

    @property
    def table(self) -> AppendTable:
        schema = f"update_id bigint, {KEY} string, changed_at timestamp, score double, flagged int, segment string"
        return AppendTable(
            self.spark,
            f"{self.store}/scores",
            f"{schema}, month date",
            partition_by="month",
        )

    def process(self, batch_df: DataFrame) -> None:
        valid_df = self._set_aside_unidentified(batch_df).withColumn(
            "month", month_start("changed_at")
        )
        # Duplicates of a record share its month, so only the batch's month partitions need to be checked.
        new_df = self.table.unseen(
            valid_df, "update_id", self.table.partitions_of(valid_df)
        )
        # Duplicates are rare, so scoring them and deduplicating the narrow results is cheaper than shuffling full rows.
        scored_df = self.scorer(clean(new_df))
        deduplicated_df = scored_df.groupBy(
            "update_id", KEY, "changed_at", "month"
        ).agg(F.max("score").alias("score"))
        self.table.append(
            deduplicated_df.withColumns({"flagged": flagged(), "segment": segment()})
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("month")

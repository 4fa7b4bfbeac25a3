"""Streaming jobs that maintain the current risk, weekly segment and critical alert tables from the score log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_start, week_start
from holdfast.functions.scores import CRITICAL, segment
from holdfast.operators.joins import lookup_join
from holdfast.operators.monitoring import deduplicate_scores, weekly_segments
from holdfast.operators.ordering import latest_per_key, with_lag
from holdfast.operators.segments import SCORE_ORDER, filter_valid_scores
from holdfast.runtime import truncate_lineage
from holdfast.schema import KEY
from holdfast.sources.stored_tables import AppendTable, KeyedTable
from holdfast.streaming.batches import StreamJob


class CurrentRisk(StreamJob):
    """Maintain each customer's latest score and segment. A late-arriving score never overwrites a newer one."""

    @property
    def table(self) -> KeyedTable:
        schema = f"{KEY} string, score_id bigint, model_name string, score double, scored_at timestamp, segment string"
        return KeyedTable(
            self.spark,
            f"{self.store}/current_risk",
            schema,
            [KEY],
            newer_by=SCORE_ORDER,
        )

    def process(self, batch_df: DataFrame) -> None:
        self.table.upsert(
            filter_valid_scores(batch_df)
            .drop("logged_at")
            .withColumn("segment", segment())
        )

    def result(self) -> DataFrame:
        return self.table.read()


class WeeklySegments(StreamJob):
    """Aggregate scores by model, week and segment.

    A batch's new score IDs and their subtotals are committed atomically to prevent double counting. The weeks in
    the batch are then re-aggregated from the subtotals, so late-arriving scores update earlier weeks.
    """

    _WEEKLY = "model_name string, week_start date, segment string, n_scores bigint, mean_score double, n_late bigint"
    _SUBTOTALS = "subtotals"

    @property
    def ledger(self) -> AppendTable:
        """Score IDs partitioned by arrival week, which duplicates share, plus a separate partition for subtotals."""
        schema = f"score_id bigint, {self._WEEKLY}, shelf string"
        return AppendTable(
            self.spark, f"{self.store}/ledger", schema, partition_by="shelf"
        )

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.store}/weekly",
            self._WEEKLY,
            ["model_name", "week_start", "segment"],
        )

    def process(self, batch_df: DataFrame) -> None:
        log_week = week_start("logged_at").cast("string")
        scores_df = deduplicate_scores(batch_df, "scored_at", "logged_at").withColumn(
            "shelf", log_week
        )
        new_df = self.ledger.unseen(
            scores_df,
            "score_id",
            self.ledger.partitions_of(batch_df.select(log_week.alias("shelf"))),
        )
        subtotals_df = weekly_segments(new_df).withColumn(
            "shelf", F.lit(self._SUBTOTALS)
        )
        self.ledger.append(
            new_df.select("score_id", "shelf").unionByName(
                subtotals_df, allowMissingColumns=True
            )
        )

        weeks_df = batch_df.select(
            week_start("scored_at").alias("week_start")
        ).distinct()
        affected_subtotals_df = self.ledger.read([self._SUBTOTALS]).join(
            weeks_df, "week_start", "semi"
        )
        self.table.upsert(
            affected_subtotals_df.groupBy(*self.table.key).agg(
                F.expr("sum(n_scores) AS n_scores"),
                F.expr("sum(mean_score * n_scores) / sum(n_scores) AS mean_score"),
                F.expr("sum(n_late) AS n_late"),
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()


class CriticalAlerts(StreamJob):
    """Emit an alert for each score that moves a customer into the Critical segment, in event-time order.

    A late-arriving score can fall between two stored scores and create, update or retract an alert. Each batch
    therefore re-evaluates its customers' scores from their earliest incoming score onwards. It reads the partitions
    from the batch's earliest month onwards; for prior months it needs only each customer's last score per month.
    """

    _SCORE_FIELDS = f"score_id bigint, {KEY} string, scored_at timestamp, score double"

    @property
    def scores(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.store}/scores",
            f"{self._SCORE_FIELDS}, month date",
            "month",
        )

    @property
    def month_ends(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.store}/month_ends",
            self.scores.schema,
            [KEY, "month"],
            SCORE_ORDER,
        )

    @property
    def table(self) -> KeyedTable:
        schema = f"{self._SCORE_FIELDS}, previous_score double, is_alert boolean"
        return KeyedTable(self.spark, f"{self.store}/alerts", schema, ["score_id"])

    def process(self, batch_df: DataFrame) -> None:
        columns = ("score_id", KEY, "scored_at", "score")
        incoming_df = filter_valid_scores(batch_df).select(
            *columns, month_start("scored_at").alias("month")
        )
        months = self.scores.partitions_of(incoming_df)
        has_history = self.scores.exists()
        if months == []:
            return
        self.scores.append(
            self.scores.unseen(incoming_df.distinct(), "score_id", months)
        )
        self.month_ends.upsert(incoming_df)
        if has_history:
            candidates_df = self._around(incoming_df, months)
        else:
            candidates_df = self.scores.read().withColumn("affected", F.lit(True))
        self.table.upsert(
            with_lag(candidates_df, KEY, SCORE_ORDER, "score", "previous_score")
            .filter(F.col("affected") & (F.col("score") >= CRITICAL.score_from))
            .select(*columns, "previous_score")
            .withColumn(
                "is_alert",
                F.coalesce(F.col("previous_score") < CRITICAL.score_from, F.lit(True)),
            )
        )

    def _around(
        self, incoming_df: DataFrame, months: Sequence[date] | None
    ) -> DataFrame:
        """Return the stored scores ``affected`` by a batch, plus each customer's immediately preceding score."""
        history_df = self.scores.read()
        if months:
            prior_month_ends_df = self.month_ends.read_unsettled().filter(
                F.col("month") < min(months)
            )
            history_df = history_df.filter(F.col("month") >= min(months)).unionByName(
                prior_month_ends_df
            )
        earliest_df = incoming_df.groupBy(KEY).agg(F.min("scored_at").alias("since"))
        scores_df = lookup_join(history_df, earliest_df, KEY, "score_id")
        scores_df = truncate_lineage(
            scores_df.selectExpr("* EXCEPT (since)", "scored_at >= since AS affected")
        )
        return scores_df.filter("affected").unionByName(
            latest_per_key(scores_df.filter("NOT affected"), [KEY], SCORE_ORDER)
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("is_alert").drop("is_alert")

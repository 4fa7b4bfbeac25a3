"""Load CSV exports into a typed customer table, ingesting each file exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.schema import SUBSCRIBER_COLUMNS
from holdfast.sources import exports
from holdfast.sources.stored_tables import AppendTable
from holdfast.sources.tables import stream_files
from holdfast.streaming.batches import process_available_batches


@dataclass(frozen=True)
class ExportLoader:
    """Load exports, committing each file's header, accepted records and quarantined lines atomically.

    The stored header row marks a file as loaded, so a file is either fully loaded and skipped in later batches,
    or not loaded at all.
    """

    spark: SparkSession
    store: str

    @property
    def _lines(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.store}/lines",
            exports.PARSED_SCHEMA,
            partition_by="status",
        )

    def records(self) -> DataFrame:
        return self._lines.read([exports.ACCEPTED]).select(
            "file_id", "line_no", *SUBSCRIBER_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        return self._lines.read([exports.QUARANTINED]).select(
            "file_id", "file_name", "line_no", "reason", "line"
        )

    def _not_loaded(self, df: DataFrame) -> DataFrame:
        return self._lines.unseen(df, "file_id", [exports.HEADER])

    def load_bodies(self, exports_df: DataFrame) -> None:
        """Load a batch of exports with one file per row."""
        self._lines.append(
            exports.parse_lines(
                exports.explode_export_lines(self._not_loaded(exports_df))
            )
        )

    def load_stream(self, exports_df: DataFrame) -> None:
        """Load all available exports from a stream with one file per row."""
        process_available_batches(
            exports_df, self.load_bodies, f"{self.store}/from_table"
        )

    def load_folder(self, folder: str, files_per_batch: int | None = None) -> None:
        """Recursively load new ``*.csv`` files of any size from a folder. The extension is case-insensitive."""

        def load_batch(batch_df: DataFrame) -> None:
            self._lines.append(
                exports.parse_lines(
                    self._not_loaded(exports.number_file_lines(batch_df))
                )
            )

        options = {
            "lineSep": "\n",
            "pathGlobFilter": "*.[cC][sS][vV]",
            "recursiveFileLookup": "true",
        }
        text_df = stream_files(
            self.spark,
            folder,
            "value string",
            file_format="text",
            files_per_batch=files_per_batch,
            **options,
        )
        process_available_batches(
            exports.with_file_metadata(text_df), load_batch, f"{self.store}/from_folder"
        )

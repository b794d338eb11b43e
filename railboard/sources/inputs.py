"""Readers for input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from railboard import tables
from railboard.plans.network import Network
from railboard.sources.files import MICRO_BATCH_BYTES
from railboard.sources.splits import read_in_small_splits

_LOADED_AT = {"loaded_at": "timestamp"}

INPUT_COLUMNS = {
    "position_reports": tables.BRONZE_REPORTS.columns,
    "position_responses": tables.RESPONSE_COLUMNS,
    "reference_responses": tables.RESPONSE_COLUMNS,
    "position_messages": tables.MESSAGE_COLUMNS,
    "reference_messages": tables.MESSAGE_COLUMNS,
    "rail_lines": {**tables.LINES.columns, **_LOADED_AT},
    "rail_stations": {**tables.STATIONS.columns, **_LOADED_AT},
    "route_circuits": {**tables.ROUTES.columns, **_LOADED_AT},
    "monitor_samples": {
        "sample_id": "bigint",
        "run_id": "bigint",
        "captured_at": "timestamp",
        "bronze_rows": "bigint",
        "silver_rows": "bigint",
        "line_history_rows": "bigint",
        "feed_history_rows": "bigint",
        "silver_lag_seconds": "int",
        "age_p50_seconds": "int",
        "age_p95_seconds": "int",
    },
}


def stream_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream typed reports from Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(tables.to_ddl(INPUT_COLUMNS["position_reports"]))
    return reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES).parquet(input_dir)


class InputReader:
    """Reads the input tables with explicit schemas to avoid schema inference jobs."""

    def __init__(self, spark: SparkSession, input_dir: str) -> None:
        self._spark = spark
        self._folder = str(input_dir).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        schema = tables.to_ddl(INPUT_COLUMNS[name])
        return read_in_small_splits(
            self._spark, f"{self._folder}/{name}.parquet", schema
        )

    def reports(self) -> DataFrame:
        """Read typed train records as delivered, without validation or deduplication."""
        return self.table("position_reports")

    def position_responses(self) -> DataFrame:
        """Read the landed poll responses of the position feed."""
        return self.table("position_responses")

    def reference_responses(self) -> DataFrame:
        """Read the landed snapshots of lines, stations and routes."""
        return self.table("reference_responses")

    def responses(self) -> DataFrame:
        """Read the landed responses of all feeds."""
        return self.position_responses().unionByName(self.reference_responses())

    def position_messages(self) -> DataFrame:
        """Read the message log of the position topic."""
        return self.table("position_messages")

    def reference_messages(self) -> DataFrame:
        """Read the message logs of the three snapshot topics."""
        return self.table("reference_messages")

    def lines(self) -> DataFrame:
        return self.table("rail_lines")

    def stations(self) -> DataFrame:
        return self.table("rail_stations")

    def routes(self) -> DataFrame:
        return self.table("route_circuits")

    def network(self) -> Network:
        """Read the three dimension tables in their initial state, before the recorded snapshots."""
        return Network(self.lines(), self.stations(), self.routes())

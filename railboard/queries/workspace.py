"""Store helpers and shared dates for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from railboard.jobs.batch import import_network
from railboard.session import new_work_dir
from railboard.sources.inputs import InputReader
from railboard.sources.store import Store
from railboard.tables import Table

# Cutoff timestamp for queries that split the recorded history into "before" and "after".
CUTOVER = "2025-11-01T00:00:00Z"


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared directory."""
    return Store(spark, new_work_dir(spark, "store"))


def store_with_network(spark: SparkSession, inputs: InputReader) -> Store:
    """Create a store seeded with the input lines, stations and routes."""
    store = create_store(spark)
    import_network(store, inputs.network())
    return store


def read_data_columns(store: Store, table: Table) -> DataFrame:
    """Read a stored table without its lineage and partition columns."""
    return store.read(table).select(*table.columns)


def upsert_and_read(table: Table, df: DataFrame) -> DataFrame:
    """Upsert rows into a table in a new store and read the table back."""
    store = create_store(df.sparkSession)
    with store.load(table.name) as load:
        load.upsert(table, df)
    return read_data_columns(store, table)

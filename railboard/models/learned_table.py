"""Base class for models that store their parameters in a DataFrame."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from railboard.operators.broadcasts import broadcast_by_file_size


class TableBackedModel:
    """A model with lazily evaluated parameters. Save and reload it to avoid recomputing them."""

    def __init__(self, parameters: DataFrame) -> None:
        self.parameters = parameters

    def save(self, path: str) -> None:
        """Save the parameters as Parquet to ``path``, which must not already exist."""
        self.parameters.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls(spark.read.parquet(path))

    def _lookup(self, condition: str, *columns: str) -> DataFrame:
        """Build a lookup table from the matching parameters, broadcast if small enough."""
        lookup_df = self.parameters.filter(condition).selectExpr(*columns)
        return broadcast_by_file_size(lookup_df, self.parameters)

"""Read and write the landing directory, where pollers store HTTP responses as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from railboard.sources.files import MICRO_BATCH_BYTES
from railboard.tables import RESPONSE_COLUMNS, to_ddl

# Spark's default format would truncate timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_landed_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append responses to a landing directory as JSON Lines."""
    writer = responses.select(*RESPONSE_COLUMNS).write.mode("append")
    writer.options(timestampFormat=_TIME_FORMAT, timeZone="UTC").json(landing_dir)


def read_landed_responses(
    spark: SparkSession, landing_dir: str, stream: bool = False
) -> DataFrame:
    """Read a landing directory as a batch, or as a file stream if ``stream`` is true.

    A malformed line fails the read. A malformed body does not, since bodies are read as strings.
    """
    reader = spark.read
    if stream:
        reader = spark.readStream.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    reader = reader.schema(to_ddl(RESPONSE_COLUMNS))
    return reader.options(mode="FAILFAST", timeZone="UTC").json(landing_dir)

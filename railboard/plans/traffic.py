"""Topic traffic metrics: throughput, key skew and message ordering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railboard.functions.times import MINUTE, period_start, seconds_between
from railboard.operators.sequences import with_greatest_before
from railboard.plans.envelopes import filter_accepted_messages, parse_position_envelopes

_OFFSETS_PER_BUCKET = 20_000


def compute_partition_throughput(messages: DataFrame) -> DataFrame:
    """Compute throughput and key skew per partition and minute, including invalid and duplicate messages."""
    key_stats = messages.groupBy(
        "partition_num",
        period_start("appended_at", MINUTE).alias("window_start"),
        "message_key",
    ).agg(
        F.count("*").alias("messages"),
        F.sum(F.octet_length("message_value")).alias("bytes"),
    )
    minute_total = F.sum("messages").over(Window.partitionBy("window_start"))
    return (
        key_stats.groupBy("partition_num", "window_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.zeroifnull(F.sum("bytes")).alias("value_bytes"),
            F.count("message_key").alias("distinct_keys"),
            F.expr("max(IF(message_key IS NULL, 0, messages)) AS top_key_messages"),
        )
        .withColumn("topic_share", F.col("messages") / minute_total)
    )


def out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Return position messages that arrived after a newer poll's message with the same partition and key."""
    keyed_messages = filter_accepted_messages(
        parse_position_envelopes(messages.filter("message_key IS NOT NULL"))
    )
    return (
        with_greatest_before(
            keyed_messages.select(
                "partition_num", "message_offset", "message_key", "fetched_at"
            ),
            ["partition_num", "message_key"],
            ["message_offset"],
            {"newest_before": "fetched_at"},
            bucket=F.expr(f"message_offset DIV {_OFFSETS_PER_BUCKET}"),
        )
        .filter("fetched_at < newest_before")
        .select(
            "partition_num",
            "message_offset",
            "message_key",
            "fetched_at",
            "newest_before",
            seconds_between("fetched_at", "newest_before").alias("behind_seconds"),
        )
    )

"""Split each group's cross join of probes and members into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ("probe_block", "member_block")


def block_count(rows: Column, rows_per_block: int) -> Column:
    """Return the number of blocks needed for the given row count, with a minimum of one."""
    return F.greatest(F.ceil(rows / rows_per_block), F.lit(1)).cast("int")


def deal_to_tiles(rows: DataFrame, identity: str) -> DataFrame:
    """Replicate each probe row (flagged by ``is_probe``) and each member row to all of its tiles.

    Rows must include their group's ``probe_blocks`` and ``member_blocks``. Each row is hashed by
    ``identity`` to one block on its own side and replicated across all blocks on the other side.
    """

    def select_by_side(probe_value: Column, member_value: Column) -> Column:
        return F.when(F.col("is_probe"), probe_value).otherwise(member_value)

    probe_blocks = F.col("probe_blocks")
    member_blocks = F.col("member_blocks")
    own_block = F.pmod(F.hash(identity), select_by_side(probe_blocks, member_blocks))
    other_block = F.col("other_block")
    other_block_ids = F.sequence(
        F.lit(0), select_by_side(member_blocks, probe_blocks) - 1
    )
    return (
        rows.withColumn("other_block", F.explode(other_block_ids))
        .withColumns(
            {
                "probe_block": select_by_side(own_block, other_block),
                "member_block": select_by_side(other_block, own_block),
            }
        )
        .drop("probe_blocks", "member_blocks", "other_block")
    )

"""Global row numbers and running totals, without shuffling all data to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from kerbstone.functions.exact import ColumnOrName, total
from kerbstone.toolkit.frames import create_local_dataframe
from kerbstone.toolkit.workspace import materialised


def add_running_totals(
    df: DataFrame, order_cols: Sequence[ColumnOrName], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a global running total for each non-null amount. Use ``lit(1)`` for row numbers.

    ``order_cols`` must define a total ordering. The sort's range boundaries are sampled, so its
    partitions are materialised before use.
    """
    sorted_df = materialised(
        df.orderBy(*order_cols).withColumn("_block", F.spark_partition_id())
    )
    return add_running_totals_by_block(sorted_df, "_block", order_cols, amounts).drop(
        "_block"
    )


def add_running_totals_by_block(
    df: DataFrame,
    block_col: str,
    order_cols: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add running totals ordered by ``block_col`` (a partition or file), then by ``order_cols``.

    Each block is accumulated in its own task and offset by the totals of the preceding blocks.
    Only those totals, one row per block, are collected and broadcast.
    """
    offset_cols = {name: f"_{name}_before" for name in amounts}
    block_sums = [
        total(amount).alias(offset_cols[name]) for name, amount in amounts.items()
    ]
    block_totals = df.groupBy(block_col).agg(*block_sums)
    offsets, prefix_sums = [], [0] * len(amounts)
    for partition_id, (block_id, *sums) in enumerate(sorted(block_totals.collect())):
        offsets.append((partition_id, block_id, *prefix_sums))
        prefix_sums = [
            acc + value for acc, value in zip(prefix_sums, sums, strict=True)
        ]
    schema = StructType([StructField("_number", IntegerType()), *block_totals.schema])

    block_window = Window.partitionBy("_number").orderBy(*order_cols)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.col(offset_cols[name]) + F.sum(amount).over(cumulative_window)
        for name, amount in amounts.items()
    }
    return (
        df.join(
            F.broadcast(create_local_dataframe(df.sparkSession, offsets, schema)),
            block_col,
        )
        .repartitionById(max(len(offsets), 1), "_number")
        .withColumns(running_totals)
        .drop("_number", *offset_cols.values())
    )

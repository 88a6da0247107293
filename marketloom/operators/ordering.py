"""Row numbers, running totals and lag/lead over window partitions too large for one task.

A regular window sends each window partition, or the whole table if unpartitioned, to a single task.
These operators first range-partition the rows into evenly sized blocks. Windows run within each block,
and a summary of one or two rows per block propagates results across block boundaries. The summary's
size is bounded by the number of shuffle partitions, regardless of data volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from marketloom.functions.numeric import coalesce_zero, integer_divide
from marketloom.sources.scratch import checkpoint

BLOCK = "_block"


def assign_sorted_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add a block id, so that each block sorts entirely before the next.

    ``order_by`` should end in a unique column, since tied rows can't be split across blocks.
    """
    # Range boundaries are sampled, so checkpoint to freeze them before anything depends on them.
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add each amount's inclusive running total as ``<name>`` and its grand total as ``<name>_overall``.

    Null amounts count as 0. The running total of the constant 1 gives the row number.
    """
    blocks = assign_sorted_blocks(df, order_by)
    block_window = Window.orderBy(BLOCK)
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summary = (
        blocks.groupBy(BLOCK)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            BLOCK,
            struct(
                *(
                    coalesce_zero(F.sum(name).over(preceding_blocks)).alias(name)
                    for name in amounts
                )
            ).alias("_before"),
            *(
                coalesce_zero(F.sum(name).over(all_blocks)).alias(f"{name}_overall")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy(BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: col(f"_before.{name}") + coalesce_zero(F.sum(amount).over(running_window))
        for name, amount in amounts.items()
    }
    return (
        blocks.join(broadcast(summary), BLOCK)
        .withColumns(totals)
        .drop(BLOCK, "_before")
    )


def tile(position_col: str, row_count_col: str, num_tiles: int) -> Column:
    """Compute SQL ``ntile`` from a row number: ``num_tiles`` consecutive groups of near-equal size, larger ones first."""
    index = col(position_col) - 1
    tile_size = integer_divide(col(row_count_col), lit(num_tiles))
    num_large_tiles = col(row_count_col) % num_tiles
    large_tile_index = integer_divide(index, tile_size + 1)
    small_tile_index = integer_divide(index - num_large_tiles, tile_size)
    return (
        when(large_tile_index < num_large_tiles, large_tile_index).otherwise(
            small_tile_index
        )
        + 1
    ).cast("int")


def with_quantile_buckets(
    df: DataFrame, measures: Mapping[str, Column], num_buckets: int
) -> DataFrame:
    """Add each measure's quantile bucket, 1 to ``num_buckets``, by the fraction of rows with a strictly smaller value.

    Measures must be non-null and of the same type. Bucket boundaries come from a histogram rather
    than from ranking the rows, so heavily tied values add no cost.
    """
    df = checkpoint(df)
    values = df.select(posexplode(array(*measures.values())).alias("measure", "value"))
    histogram = values.groupBy("measure", "value").count()
    cumulative = with_running_totals(
        histogram, ["measure", "value"], {"seen": col("count")}
    )
    # Every measure has a value in every row, so each contributes the same count to the running total.
    row_count = integer_divide(col("seen_overall"), lit(len(measures)))
    smaller_count = col("seen") - col("count") - col("measure") * row_count
    lower_bounds = cumulative.groupBy(
        "measure", integer_divide(smaller_count * num_buckets, row_count) + 1
    ).agg(F.min("value"))

    names = list(measures)
    bucket_cols = dict.fromkeys(names, lit(1))
    for measure_index, bucket, lower_bound in sorted(lower_bounds.collect()):
        name = names[measure_index]
        bucket_cols[name] = when(measures[name] >= lower_bound, bucket).otherwise(
            bucket_cols[name]
        )
    return df.withColumns(bucket_cols)


def with_lag_and_lead(
    blocks: DataFrame, key: str, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and the lag and lead of ``value`` as ``previous`` and ``next``.

    ``blocks`` is the output of ``assign_sorted_blocks`` ordered by the key and then ``order_by``, or any subset
    of its rows. The key must not be null. Only a block's first and last key can span multiple blocks.
    """
    blocks = blocks.withColumn("_value", value)
    boundary_keys = (
        blocks.groupBy(BLOCK)
        .agg(array(F.min(key), F.max(key)).alias("_keys"))
        .select(BLOCK, explode("_keys").alias(key))
    )
    cross_block_window = Window.partitionBy(key).orderBy(BLOCK)
    summary = (
        blocks.join(broadcast(boundary_keys), [BLOCK, key], "left_semi")
        .groupBy(BLOCK, key)
        .agg(
            count("*").alias("_rows"),
            min_by("_value", struct(*order_by)).alias("_first"),
            max_by("_value", struct(*order_by)).alias("_last"),
        )
        .select(
            BLOCK,
            key,
            (F.sum("_rows").over(cross_block_window) - col("_rows")).alias(
                "_rows_before"
            ),
            lag("_last").over(cross_block_window).alias("_value_before"),
            lead("_first").over(cross_block_window).alias("_value_after"),
        )
    )
    in_block_window = Window.partitionBy(BLOCK, key).orderBy(*order_by)
    is_first_row = lag(key).over(in_block_window).isNull()
    is_last_row = lead(key).over(in_block_window).isNull()
    window_cols = {
        "position": coalesce_zero("_rows_before") + row_number().over(in_block_window),
        "previous": when(is_first_row, col("_value_before")).otherwise(
            lag("_value").over(in_block_window)
        ),
        "next": when(is_last_row, col("_value_after")).otherwise(
            lead("_value").over(in_block_window)
        ),
    }
    return (
        blocks.join(broadcast(summary), [BLOCK, key], "left")
        .withColumns(window_cols)
        .drop("_value", "_rows_before", "_value_before", "_value_after")
    )

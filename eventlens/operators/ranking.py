"""Exact ``NTILE`` without shuffling the table into a single partition."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    least,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    when,
)

from eventlens.functions.columns import explode_range
from eventlens.session import materialize


def with_ntiles(
    df: DataFrame,
    orderings: Mapping[str, Column],
    tiles: int,
    tie_break: str = "user_id",
) -> DataFrame:
    """Add one column per entry of ``orderings``, equal to ``NTILE(tiles)`` over that ordering.

    Rows are ranked by ascending value, then by the unique column ``tie_break``; null values are
    not ranked. A single distributed sort finds the tile boundaries for all orderings. Each row
    is then compared with those boundaries, which avoids joining the ranks back.
    ``df`` is read three times and should be materialized.
    """
    if tiles < 1:
        raise ValueError("tiles must be at least 1")
    boundaries = _collect_tile_boundaries(
        df, list(orderings.values()), tiles, tie_break
    )

    def assign_tile(ordering: int, value: Column) -> Column:
        boundary_checks = (
            (value > row.value) | ((value == row.value) & (col(tie_break) >= row.tie))
            for row in boundaries
            if row.ordering == ordering
        )
        return when(
            value.isNotNull(), sum(check.cast("int") for check in boundary_checks)
        ).cast("long")

    return df.withColumns(
        {name: assign_tile(i, orderings[name]) for i, name in enumerate(orderings)}
    )


def _collect_tile_boundaries(
    df: DataFrame, values: list[Column], tiles: int, tie_break: str
) -> list[Row]:
    """Collect the first row of each non-empty tile, at most ``tiles`` rows per ordering."""
    # Range partitioning relies on sampling, so materialize the sorted rows before counting them.
    sorted_df = materialize(
        df.select(
            posexplode(array(*values)).alias("ordering", "value"),
            col(tie_break).alias("tie"),
        )
        .filter(col("value").isNotNull())
        .orderBy("ordering", "value", "tie")
        .withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )

    # Row ids ("place") are consecutive within a partition, so partition sizes map a rank to an id.
    ordering_window = Window.partitionBy("ordering")
    partition_stats = (
        sorted_df.groupBy("ordering", "part")
        .agg(F.min("place").alias("first_place"), count("*").alias("size"))
        .withColumn(
            "before", F.sum("size").over(ordering_window.orderBy("part")) - col("size")
        )
        .withColumn("n", F.sum("size").over(ordering_window))
    )
    tile_index = col("earlier_tiles")
    remainder = col("n") % tiles
    rank = tile_index * expr(f"n div {tiles}") + least(tile_index, remainder)
    partition_offset = rank - col("before")
    boundary_ids = (
        partition_stats.withColumn("earlier_tiles", explode_range(0, tiles - 1))
        .filter((partition_offset >= 0) & (partition_offset < col("size")))
        .select((col("first_place") + partition_offset).alias("place"))
    )
    return sorted_df.join(broadcast(boundary_ids), "place").collect()

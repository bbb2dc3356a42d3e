"""Exact DBSCAN* for multiple radii at once, using equi-joins on a grid (Gan and Tao, 2015).

A core point has at least a minimum total weight within the radius, and core points within the
radius of each other form a group. Each cell's diagonal equals the radius, so a cell that reaches
the minimum weight contains only core points, and all core points in a cell share a group. Most
checks between neighbouring cells are resolved by their bounding boxes; individual points are
compared only when those are inconclusive.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from eventlens.operators.components import connected_components
from eventlens.session import materialize

# A squared distance may exceed the squared radius by this factor and still count as equal to it.
_RADIUS_TOLERANCE_FACTOR = 1 + 1e-12


def cluster_core_points(
    points: DataFrame, dimensions: int, radii: Sequence[float], min_weight: int
) -> DataFrame:
    """Return the core points and their ``group`` for each ``level``, an index into ``radii``.

    ``points`` must have distinct coordinate arrays in ``at``, each with a ``weight``.
    """
    grid = _Grid(dimensions)
    levels = posexplode(lit(list(radii))).alias("level", "radius")
    core_points = materialize(
        grid.cores(grid.place(points.select("at", "weight", levels)), min_weight)
    )
    grouped = core_points.join(
        grid.connect(core_points).toDF("cell", "group"), "cell", "left"
    )
    return grouped.select(
        "level", "at", "weight", coalesce("group", "cell").alias("group")
    )


@dataclass(frozen=True)
class _Grid:
    dimensions: int

    def place(self, points: DataFrame) -> DataFrame:
        """Add each point's ``cell`` and ``block``, a cube of cells at least one radius wide."""
        cells_per_radius = math.sqrt(self.dimensions)
        cell_coords = transform(
            "at", lambda x: floor(x * cells_per_radius / col("radius"))
        )
        block = transform(
            cell_coords, lambda coord: floor(coord / math.ceil(cells_per_radius))
        )
        return points.withColumns(
            {"cell": xxhash64("level", cell_coords), "block": block}
        )

    def cores(self, points: DataFrame, min_weight: int) -> DataFrame:
        cells = self._cells(points)
        point_key = ["cell", "at"]
        sparse_cells = cells.filter(col("box.weight") < min_weight)
        candidates = points.select(*point_key).join(
            self._neighbours(sparse_cells, cells), "cell"
        )
        reachable = materialize(
            candidates.filter(
                self._may_touch("at", "at", "other.low", "other.high")
            ).withColumn("sure", when(self._covers("at", "other"), col("other.weight")))
        )
        lower_bounds = reachable.groupBy(*point_key).agg(F.sum("sure").alias("weight"))
        unresolved = lower_bounds.filter(col("weight") < min_weight)
        other_points = points.select(
            col("cell").alias("to"), col("at").alias("to_at"), "weight"
        )
        point_pairs = (
            reachable.filter(col("sure").isNull())
            .join(unresolved, point_key, "semi")
            .join(other_points, "to")
            .filter(self._near("at", "to_at"))
        )
        totals = (
            unresolved.union(point_pairs.select(*point_key, "weight"))
            .groupBy(*point_key)
            .sum("weight")
        )
        return points.join(
            totals.filter(col("sum(weight)") < min_weight), point_key, "anti"
        )

    def connect(self, core_points: DataFrame) -> DataFrame:
        """Label cells by connected component.

        Cells are first linked using one sample point each. Neighbouring cells that remain in
        different components are then compared point by point.
        """
        cells = self._cells(core_points)
        pairs = self._neighbours(cells, cells).filter(col("cell") < col("to"))
        pairs = materialize(
            pairs.withColumn("is_sure", self._near("box.sample", "other.sample"))
        )
        labels = materialize(
            connected_components(pairs.filter("is_sure").select("cell", "to"))
        )
        unresolved = pairs.filter(~col("is_sure"))
        for cell_column, group_column in (("cell", "a"), ("to", "b")):
            labelled = unresolved.join(
                labels.toDF(cell_column, group_column), cell_column, "left"
            )
            unresolved = labelled.withColumn(
                group_column, coalesce(group_column, cell_column)
            )
        missed_edges = materialize(
            unresolved.filter(col("a") != col("b"))
            .join(core_points.select("cell", "at"), "cell")
            .filter(self._may_touch("at", "at", "other.low", "other.high"))
            .join(core_points.select("cell", "at").toDF("to", "to_at"), "to")
            .filter(self._near("at", "to_at"))
            .select("a", "b")
            .distinct()
        )
        return (
            labels
            if missed_edges.isEmpty()
            else connected_components(labels.union(missed_edges))
        )

    def _cells(self, points: DataFrame) -> DataFrame:
        axes = self._axes("at")
        box = struct(
            F.sum("weight").alias("weight"),
            array(*map(F.min, axes)).alias("low"),
            array(*map(F.max, axes)).alias("high"),
            array(*(min_by(x, xxhash64("at")) for x in axes)).alias("sample"),
        )
        return materialize(
            points.groupBy("cell", "block", "radius").agg(box.alias("box"))
        )

    def _neighbours(self, query_cells: DataFrame, cells: DataFrame) -> DataFrame:
        """Join ``query_cells`` to each cell ``to`` whose box, ``other``, is within the radius."""
        offsets = itertools.product(("-1", "0", "1"), repeat=self.dimensions)
        offsets_sql = ", ".join(f"array({', '.join(offset)})" for offset in offsets)
        probes = query_cells.withColumn(
            "offset", explode(expr(f"array({offsets_sql})"))
        )
        shifted_coords = (
            x + delta for x, delta in zip(self._axes("block"), self._axes("offset"))
        )
        other_cells = cells.withColumnsRenamed({"cell": "to", "box": "other"})
        return (
            probes.withColumn("block", array(*shifted_coords))
            .join(other_cells, ["radius", "block"])
            .filter(self._may_touch("box.low", "box.high", "other.low", "other.high"))
            .select("cell", "to", "radius", "box", "other")
        )

    def _axes(self, name: str) -> list[Column]:
        return [col(name)[axis] for axis in range(self.dimensions)]

    def _near(self, a: str, b: str) -> Column:
        return _within_radius([x - y for x, y in zip(self._axes(a), self._axes(b))])

    def _may_touch(
        self, low: str, high: str, other_low: str, other_high: str
    ) -> Column:
        bounds = zip(*map(self._axes, (low, high, other_low, other_high)))
        return _within_radius(
            [greatest(lo1 - hi2, lo2 - hi1, lit(0.0)) for lo1, hi1, lo2, hi2 in bounds]
        )

    def _covers(self, point: str, box: str) -> Column:
        bounds = zip(*map(self._axes, (point, f"{box}.low", f"{box}.high")))
        return _within_radius([greatest(x - low, high - x) for x, low, high in bounds])


def _within_radius(deltas: Sequence[Column]) -> Column:
    return (
        sum(delta * delta for delta in deltas)
        <= col("radius") * col("radius") * _RADIUS_TOLERANCE_FACTOR
    )

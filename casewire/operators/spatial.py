"""Exact geospatial radius queries that avoid all-pairs comparisons in dense regions.

Points are converted to 3D Cartesian coordinates, which avoids special cases at the poles and the
antimeridian, and binned into a grid of cubes. Neighbouring cubes are compared by the bounding boxes
of their points (the dual-tree method of Gray and Moore, 2000). Pairs entirely within the radius are
resolved in one step regardless of point count, and pairs entirely outside it are pruned. Only pairs
that straddle the radius need more work: sparse pairs are compared point by point, and dense pairs
are subdivided and compared again. For sums, subdivision stops early, once NumPy can compare two
cubes using a small distance matrix.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    shiftright,
    sin,
    sqrt,
    struct,
    when,
)

from casewire.operators.graph import connected_components
from casewire.workspace.scratch import materialize

EARTH_RADIUS_KM = 6371.0
# Maximum number of comparisons for checking a cube pair point by point.
DIRECT_COMPARISONS = 4096
# Maximum number of points per cube for comparing a cube pair with a distance matrix.
TILE_POINTS = 768

_AXES = ("x", "y", "z")
# Distances that differ by less than a micrometre count as equal, which bounds subdivision depth.
_TOLERANCE_KM = 1e-9


class _GridLevel(NamedTuple):
    """The remaining points and classified cube pairs (`a`, `b`) at one grid resolution."""

    points: DataFrame
    pairs: DataFrame
    verdicts: set[str]


def sum_within_radius(
    locations: DataFrame,
    key: str,
    measures: Sequence[str],
    radius_km: float,
    direct_comparisons: int = 256,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Sum the measures within the radius of each location (`lat`, `long_`), including its own."""
    chord_km = _chord_length(radius_km)
    sums = [F.sum(name).alias(name) for name in measures]
    points = _locate(locations, [key, *measures], chord_km)
    partial_sums = []
    for level in _iter_grid_levels(
        points,
        chord_km,
        sums,
        _classify_cube_pair(chord_km, direct_comparisons, tile_points),
    ):
        cube_sums = materialize(
            level.pairs.where("verdict = 'within'")
            .select("a.cube", *(f"b.{name}" for name in measures))
            .groupBy("cube")
            .agg(*sums)
        )
        partial_sums.append(
            level.points.select("cube", key).join(cube_sums, "cube").drop("cube")
        )
        partial_sums.append(
            _find_close_point_pairs(level, chord_km).select(
                f"p.{key}", *(f"q.{m}" for m in measures)
            )
        )
        if "tiled" in level.verdicts:
            partial_sums.append(_tiled_sums(level, chord_km, key, measures))
    return reduce(DataFrame.unionByName, partial_sums).groupBy(key).agg(*sums)


def cluster_within_radius(
    locations: DataFrame, radius_km: float, direct_comparisons: int = DIRECT_COMPARISONS
) -> DataFrame:
    """Add `cluster`, the connected component formed by linking locations within the radius.

    All points in a top-level cube are within the radius of each other, so the graph needs only one
    node per cube and one edge per cube pair.
    """
    chord_km = _chord_length(radius_km)
    points = _locate(locations, locations.columns, chord_km)
    root_cols = ["root_a", "root_b"]

    def filter_unresolved_pairs(pairs: DataFrame) -> DataFrame:
        connected_roots = (
            pairs.where("verdict = 'within'").select(*root_cols).distinct()
        )
        return _filter_crowded_pairs(pairs).join(
            connected_roots, root_cols, "left_anti"
        )

    edge_dfs = []
    for level in _iter_grid_levels(
        points,
        chord_km,
        [],
        _classify_cube_pair(chord_km, direct_comparisons),
        filter_unresolved_pairs,
    ):
        deduped_level = level._replace(pairs=level.pairs.where("root_a < root_b"))
        edge_dfs.append(
            deduped_level.pairs.where("verdict = 'within'").select(*root_cols)
        )
        edge_dfs.append(
            _find_close_point_pairs(deduped_level, chord_km).select(*root_cols)
        )
    components = connected_components(reduce(DataFrame.union, edge_dfs).toDF("a", "b"))
    return (
        points.withColumn("node", _cube_key(col("cube")))
        .join(components, "node", "left")
        .select(*locations.columns, coalesce("component", "node").alias("cluster"))
    )


def _chord_length(radius_km: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    if radius_km <= 0:
        raise ValueError("the radius must be positive")
    return 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)


def _locate(locations: DataFrame, columns: Sequence[str], chord_km: float) -> DataFrame:
    """Materialize the locations with their Cartesian position in kilometres and top-level cube."""
    lat, lon = radians("lat"), radians("long_")
    position = struct(
        (EARTH_RADIUS_KM * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat)).alias("z"),
    )
    points = locations.select(*columns, position.alias("xyz"))
    return materialize(points.withColumn("cube", _cube_coordinates(chord_km / 2)))


def _cube_coordinates(cube_size: float) -> Column:
    return struct(
        *(floor(col(f"xyz.{axis}") / cube_size).alias(axis) for axis in _AXES)
    )


def _cube_key(cube: Column) -> Column:
    return concat_ws(":", *(cube[axis] for axis in _AXES))


def _filter_crowded_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where("verdict = 'crowded'")


def _iter_grid_levels(
    points: DataFrame,
    chord_km: float,
    extra_aggs: Sequence[Column],
    classification: Column,
    select_pairs_to_split: Callable[[DataFrame], DataFrame] = _filter_crowded_pairs,
) -> Iterator[_GridLevel]:
    """Yield classified pairs of neighbouring cubes at successively finer grid levels.

    Pairs returned by `select_pairs_to_split` are subdivided until none remain. Every pair carries
    the keys of its top-level ancestor cubes in `root_a` and `root_b`.
    """
    cube_aggs = [
        count("*").alias("_points"),
        *(F.min(f"xyz.{axis}").alias(f"min_{axis}") for axis in _AXES),
        *(F.max(f"xyz.{axis}").alias(f"max_{axis}") for axis in _AXES),
        *extra_aggs,
    ]
    cube_size = chord_km / 2
    pairs = _pair_neighbouring_cubes(points.groupBy("cube").agg(*cube_aggs))
    while True:
        classified_pairs = pairs.withColumn("verdict", classification).where(
            "verdict <> 'apart'"
        )
        pairs = materialize(classified_pairs)
        verdicts = set(pairs.agg(collect_set("verdict")).first()[0])
        yield _GridLevel(points, pairs, verdicts)
        if "crowded" not in verdicts:
            return

        cube_size /= 2
        pairs = select_pairs_to_split(pairs).select(
            "root_a",
            "root_b",
            col("a.cube").alias("parent_a"),
            col("b.cube").alias("parent_b"),
        )
        parents = pairs.select(
            explode(array("parent_a", "parent_b")).alias("cube")
        ).distinct()
        points = materialize(
            points.join(materialize(parents), "cube", "left_semi").withColumns(
                {"parent": col("cube"), "cube": _cube_coordinates(cube_size)}
            )
        )
        children = points.groupBy("parent", "cube").agg(*cube_aggs)
        children = children.select("parent", struct(*children.columns[1:]))
        pairs = (
            pairs.join(children.toDF("parent_a", "a"), "parent_a")
            .join(children.toDF("parent_b", "b"), "parent_b")
            .select("root_a", "root_b", "a", "b")
        )


def _pair_neighbouring_cubes(cubes: DataFrame) -> DataFrame:
    """Return candidate top-level cube pairs, including all at most two cells apart on each axis.

    A cube's neighbours span two blocks of four cubes per axis. Joining on blocks replicates each
    cube 8 times rather than 125, and each block holds at most 64 cubes.
    """
    index = {axis: col(f"cube.{axis}") for axis in _AXES}
    cubes_by_block = cubes.select(
        struct("*").alias("b"),
        *(shiftright(index[axis], 2).alias(axis) for axis in _AXES),
    )
    replicated = cubes.select(struct("*").alias("a"), "cube")
    for axis in _AXES:
        blocks = array(shiftright(index[axis] - 2, 2), shiftright(index[axis] + 2, 2))
        replicated = replicated.withColumn(axis, explode(blocks))
    return replicated.join(cubes_by_block, list(_AXES)).select(
        _cube_key(col("a.cube")).alias("root_a"),
        _cube_key(col("b.cube")).alias("root_b"),
        "a",
        "b",
    )


def _classify_cube_pair(
    chord_km: float, direct_comparisons: int, tile_points: int = 0
) -> Column:
    """Classify cubes `a` and `b` by bounding-box distance, or by point count if inconclusive."""
    gaps, spans = [], []
    for axis in _AXES:
        a_after_b = col(f"a.min_{axis}") - col(f"b.max_{axis}")
        b_after_a = col(f"b.min_{axis}") - col(f"a.max_{axis}")
        gaps.append(greatest(a_after_b, b_after_a, lit(0.0)))
        spans.append(least(a_after_b, b_after_a))
    min_distance = _euclidean_norm(gaps)
    max_distance = _euclidean_norm(spans)
    comparisons = col("a._points").cast("double") * col("b._points")
    return (
        when(min_distance > chord_km, "apart")
        .when(max_distance <= chord_km + _TOLERANCE_KM, "within")
        .when(comparisons <= direct_comparisons, "sparse")
        .when(greatest("a._points", "b._points") <= tile_points, "tiled")
        .otherwise("crowded")
    )


def _find_close_point_pairs(level: _GridLevel, chord_km: float) -> DataFrame:
    """Return point pairs (`p`, `q`) from sparse cube pairs that are at most `chord_km` apart.

    Spark cannot estimate the fan-out of these joins, so the cube pairs are repartitioned first.
    """
    cube_points = level.points.select("cube", struct("*"))
    return (
        level.pairs.where("verdict = 'sparse'")
        .select("root_a", "root_b", col("a.cube").alias("a"), col("b.cube").alias("b"))
        .repartition(_get_shuffle_partitions(cube_points), "a", "b")
        .join(cube_points.toDF("a", "p"), "a")
        .join(cube_points.toDF("b", "q"), "b")
        .where(
            _euclidean_norm([col(f"p.xyz.{ax}") - col(f"q.xyz.{ax}") for ax in _AXES])
            <= chord_km
        )
    )


def _tiled_sums(
    level: _GridLevel, chord_km: float, key: str, measures: Sequence[str]
) -> DataFrame:
    """Compute partial sums per location from the tiled cube pairs, comparing each pair once."""

    def sum_tile_pair(
        left: pa.StructArray, right: pa.StructArray, same_tile: bool
    ) -> Iterator[pa.Table]:
        p, q = (
            np.column_stack([tile.field(axis) for axis in _AXES])
            for tile in (left, right)
        )
        # Move the origin to a nearby point so |p - q|^2 = |p|^2 + |q|^2 - 2pq stays precise enough.
        p, q = p - p[0], q - p[0]
        partial_sq_dist = (-2 * p) @ q.T
        partial_sq_dist += (q * q).sum(axis=1)
        in_radius = (
            partial_sq_dist <= chord_km * chord_km - (p * p).sum(axis=1, keepdims=True)
        ).astype(float)
        for target, source, mask in [
            (left, right, in_radius),
            (right, left, in_radius.T),
        ][: 2 - same_tile]:
            sums = (
                _masked_sums(mask, source.field(m).fill_null(0).to_numpy())
                for m in measures
            )
            yield pa.table([target.field(key), *sums], [key, *measures])

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = (
                (p.values, q.values, same_tile.as_py())
                for p, q, same_tile in zip(*batch.columns)
            )
            partial_sums = pa.concat_tables(
                table for pair in pairs for table in sum_tile_pair(*pair)
            )
            grouped = partial_sums.group_by(key, use_threads=False)
            summed = grouped.aggregate([(name, "sum") for name in measures])
            yield from summed.rename_columns([key, *measures]).to_batches()

    tiled_pairs = level.pairs.where("verdict = 'tiled' AND a.cube <= b.cube")
    cube_pairs = tiled_pairs.select(col("a.cube").alias("a"), col("b.cube").alias("b"))
    tiled_cubes = cube_pairs.select(explode(array("a", "b")).alias("cube")).distinct()
    cube_points = level.points.join(materialize(tiled_cubes), "cube", "left_semi")
    tiles = cube_points.groupBy("cube").agg(
        collect_list(struct("xyz.*", key, *measures))
    )
    schema = (
        cube_points.groupBy(key)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .schema
    )
    return (
        cube_pairs.join(tiles.toDF("a", "p"), "a")
        .repartition(_get_shuffle_partitions(cube_pairs), "b")
        .join(tiles.toDF("b", "q"), "b")
        .select("p", "q", (col("a") == col("b")).alias("same"))
        .mapInArrow(aggregate_batches, schema)
    )


def _masked_sums(mask: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute `mask @ values` in floats for speed. A high/low split keeps integer sums exact."""
    promoted = values.astype(np.promote_types(values.dtype, np.int64))
    low = np.fmod(promoted, 2**32)
    return (
        (mask @ np.column_stack([promoted - low, low]).astype(float))
        .astype(promoted.dtype)
        .sum(axis=1)
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly stops AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return sqrt(reduce(add, (component * component for component in components)))

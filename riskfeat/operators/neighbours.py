"""Exact nearest neighbours among very many points.

Space is cut into cells of about equally many points. Each cell first finds how
far its own points have to look, and then gets the points of other cells that
lie within this reach. So a point is compared with those around it only, and yet
no neighbour is missed. Points in the same place share one search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from riskfeat.session import new_work_dir

# The cells are cut from a sample of about one point in 250, which the driver
# holds: some 100 MB for a billion points.
ROWS_PER_CELL = 10_000
SAMPLED_PER_CELL = 40
# Most tasks that the cells are dealt to.
MOST_TASKS = 10_000
# Places searched together, and the distances held at once.
PLACES_PER_BLOCK = 16
DISTANCES_AT_ONCE = 1_000_000
# Bounds on distances are widened by this share, so that rounding loses nothing.
ROUNDING = 1e-9

# A cell's number, or (axis, value, cells below the value, cells from it on).
Cells = int | tuple[int, float, "Cells", "Cells"]


def fairest_cut(points: np.ndarray) -> tuple[int, float, int]:
    """(axis, value, points on the smaller side) of the cut along the widest
    axis that leaves a quarter on each side, or else of the most even cut.
    Many points may share a value, as imputed ones do."""
    best = (0, 0.0, 0, 0.0)
    for axis in range(points.shape[1]):
        column = np.sort(points[:, axis])
        middle = column[len(column) // 2]
        for below in (np.searchsorted(column, middle), np.searchsorted(column, middle, "right")):
            smaller = min(below, len(column) - below)
            width = column[-1] - column[0]
            if smaller and (min(smaller, len(column) // 4), width) > (min(best[2], len(column) // 4), best[3]):
                best = (axis, float(column[below]), int(smaller), float(width))
    return best[:3]


def cut_cells(points: np.ndarray, most: int, numbers: Iterator[int] | None = None) -> Cells:
    """Cut space until no cell holds more than ``most`` different points."""
    numbers = numbers or count()
    axis, value, smaller = fairest_cut(points) if len(points) > most else (0, 0.0, 0)
    if not smaller:
        return next(numbers)
    below = points[:, axis] < value
    return axis, value, cut_cells(points[below], most, numbers), cut_cells(points[~below], most, numbers)


def rows_by_cell(cells: Cells, points: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(cell, rows in it) for every cell that holds some of ``rows``."""
    if not len(rows):
        return
    if isinstance(cells, int):
        yield cells, rows
        return
    axis, value, lower, upper = cells
    below = points[rows, axis] < value
    yield from rows_by_cell(lower, points, rows[below])
    yield from rows_by_cell(upper, points, rows[~below])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` to each of ``b``, summed axis by axis."""
    total = np.zeros((len(a), len(b)))
    for axis in range(a.shape[1]):
        apart = a[:, axis, None] - b[None, :, axis]
        total += apart * apart
    return total


def distance_to_nth(centre: np.ndarray, points: np.ndarray, n: int) -> tuple[np.ndarray, float]:
    """Distances of all points to ``centre``, and the n-th smallest of them."""
    away = np.sqrt(squared_distances(centre[None], points)[0])
    return away, float(np.partition(away, n - 1)[n - 1]) if len(away) >= n else float("inf")


def blocks(places: np.ndarray, points: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(places, points, reach) of blocks of places that lie close together: the
    ``n`` nearest points of each of the places are among the points, and within reach.

    Places are halved again and again, and each half looks only at the points left
    to the whole. So places far from all others cost those in their cell nothing.
    """
    waiting = [(np.arange(len(places)), np.arange(len(points)))]
    while waiting:
        rows, near = waiting.pop()
        low, high = places[rows].min(axis=0), places[rows].max(axis=0)
        centre = (low + high) / 2
        radius = float(np.sqrt(squared_distances(centre[None], places[rows]).max()))
        away, nth = distance_to_nth(centre, points[near], n)
        # a place is at most a radius from the centre, and so are its nearest points from nth
        near = near[away <= (nth + 2 * radius) * (1 + ROUNDING)]
        if len(rows) <= PLACES_PER_BLOCK:
            yield rows, near, nth + radius
        else:
            halved = rows[np.argpartition(places[rows, np.argmax(high - low)], len(rows) // 2)]
            waiting += [(half, near) for half in np.split(halved, [len(rows) // 2])]


def find_reach(places: pd.DataFrame, points: pd.DataFrame, axes: list[str], n: int) -> pd.DataFrame:
    """The box around a cell's places, and a distance within which each of them
    has ``n`` points: that of the n-th point from a block's centre, and the way there."""
    at, known = places[axes].to_numpy(float), points[axes].to_numpy(float)
    if not len(at):
        return pd.DataFrame({"cell": [], "low": [], "high": [], "reach": []})
    reach = max(reach for *_, reach in blocks(at, known, n))
    return pd.DataFrame({"cell": places["cell"].iloc[:1], "low": [at.min(axis=0)], "high": [at.max(axis=0)], "reach": reach * (1 + ROUNDING)})


def nearest_in_cell(places: pd.DataFrame, points: pd.DataFrame, axes: list[str], n: int) -> pd.DataFrame:
    """Summary of the ``n`` nearest points of every place; see ``nearest_points``."""
    points = points.sort_values("id")
    at, known = places[axes].to_numpy(float), points[axes].to_numpy(float)
    ids, marked = points["id"].to_numpy(), points["marked"].to_numpy(bool)
    listed = min(n, len(known))
    found = places[axes].assign(listed=listed, n_marked=0, last_id=0, last_marked=False, last_distance=np.nan, distance_before=np.nan)
    if not listed or not len(at):
        return found
    n_marked, last = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    distance, before = np.zeros(len(at)), np.zeros(len(at))
    for rows, near, _ in blocks(at, known, listed):
        step = max(1, DISTANCES_AT_ONCE // len(near))
        for some in (rows[i : i + step] for i in range(0, len(rows), step)):
            squared = squared_distances(at[some], known[near])
            limit = np.partition(squared, listed - 1, axis=1)[:, listed - 1, None]
            closer, level = squared < limit, squared == limit
            # of those as far as the last one, the smallest ids fill the list
            missing = listed - closer.sum(axis=1, keepdims=True)
            order = np.cumsum(level, axis=1)
            chosen = closer | (level & (order <= missing))
            last[some] = near[np.argmax(level & (order == missing), axis=1)]
            n_marked[some] = (chosen & marked[near]).sum(axis=1)
            distance[some] = np.sqrt(limit[:, 0])
            before[some] = np.where(missing[:, 0] > 1, distance[some], np.sqrt(np.where(closer, squared, 0).max(axis=1)))
    return found.assign(n_marked=n_marked, last_id=ids[last], last_marked=marked[last], last_distance=distance, distance_before=before)


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nearest_points(places: DataFrame, points: DataFrame, axes: Sequence[str], n: int, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """The ``n`` nearest of ``points`` (id long, marked boolean, ``axes``) to each
    different place of ``places`` (``axes``), by Euclidean distance and then id.

    One row per place: ``axes``, ``listed`` (points found: ``n``, or all if there are
    fewer), ``n_marked`` (marked ones among them), ``last_id``, ``last_marked`` and
    ``last_distance`` of the last one, and ``distance_before``, that of the last
    but one (0 if there is none). Axes must not be null or NaN.
    """
    axes = list(axes)
    spark = points.sparkSession
    # of points in one place, no list holds more than the first n
    in_place = Window.partitionBy(*axes).orderBy("id")
    kept = _stored(points.select("id", "marked", *axes, F.row_number().over(in_place).alias("nth")).where(F.col("nth") <= n).drop("nth"), "points")
    share = max(1, rows_per_cell // SAMPLED_PER_CELL)
    sample = kept.where(F.pmod(F.xxhash64("id", *axes), F.lit(share)) == 0).select(*axes).toPandas()
    numbers = count()
    cells = spark.sparkContext.broadcast(cut_cells(sample.to_numpy(float), SAMPLED_PER_CELL, numbers))
    # A cell has few bytes but much work, so Spark must not join cells into tasks by their size.
    tasks = min(next(numbers), MOST_TASKS)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell = np.zeros(len(batch), np.int32)
            for number, rows in rows_by_cell(cells.value, batch[axes].to_numpy(float), np.arange(len(batch))):
                cell[rows] = number
            yield batch.assign(cell=cell)

    def in_cells(df: DataFrame, label: str) -> DataFrame:
        dealt = df.mapInPandas(deal, ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in df.schema], "cell int"]))
        return _stored(dealt.repartition("cell").sortWithinPartitions("cell"), label)

    asked = in_cells(places.select(*axes).distinct(), "places")
    kept = in_cells(kept, "points-by-cell")
    boxes = (
        _by_cell(asked, tasks).cogroup(_by_cell(kept, tasks))
        .applyInPandas(partial(_with_axes, find_reach, axes, n), "cell int, low array<double>, high array<double>, reach double")
        .toPandas()  # one row per cell
    )
    held = spark.sparkContext.broadcast(
        (boxes["cell"].to_numpy(), *[np.array(boxes[c].tolist(), float).reshape(-1, len(axes)) for c in ("low", "high")], boxes["reach"].to_numpy(float))
    )

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, low, high, reach = held.value
        for batch in batches:
            for _, home in batch.groupby("cell"):
                at = home[axes].to_numpy(float)
                gap = np.maximum(0, np.maximum(low - at.max(axis=0), at.min(axis=0) - high))
                for i in np.flatnonzero(np.sqrt((gap * gap).sum(axis=1)) <= reach):
                    gap_each = np.maximum(0, np.maximum(low[i] - at, at - high[i]))
                    yield home[np.sqrt((gap_each * gap_each).sum(axis=1)) <= reach[i]].assign(cell=cell[i])

    result = ", ".join(
        [*[f"{a} double" for a in axes], "listed long, n_marked long, last_id long, last_marked boolean, last_distance double, distance_before double"]
    )
    sent = kept.mapInPandas(send, kept.schema)
    return _by_cell(asked, tasks).cogroup(_by_cell(sent, tasks)).applyInPandas(partial(_with_axes, nearest_in_cell, axes, n), result)


def _by_cell(rows: DataFrame, tasks: int) -> GroupedData:
    return rows.repartition(tasks, "cell").groupBy("cell")


def _with_axes(search, axes: list[str], n: int, places: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
    return search(places, points, axes, n)

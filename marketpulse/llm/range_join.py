"""Exact near-duplicates among vectors: a range join in cells around pivots.

On the unit sphere a cosine is a distance, and distances obey the triangle inequality.
Every vector lives in the cell of its nearest pivot and visits the cells that can hold
a vector within the radius; each cell is joined on its own. A cell's core, the vectors
within half the radius of its pivot, needs no comparisons: all of them are linked. So a
large group of copies costs no more than other rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.simhash import roots
from marketpulse.llm.tables import checkpointed, read_table
from marketpulse.operators.components import connected_components

ROWS_A_CELL = 4_096     # rows to a pivot, and rows that one task holds of a cell
MOST_PIVOTS = 2_048     # beyond it cells grow, and are split between tasks
MOST_NUMBERS = 4 << 20  # numbers that all pivots, or the held rows of a cell, have together: 32 MB
TILE = 1_024            # rows of either side that are compared at once
SLACK = 1e-6            # distances are off by less; what lies within it of a bound is compared


def unit_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors have zeros behind."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def few_rows(batches: Iterator[pa.RecordBatch], places: int) -> Iterator[pa.RecordBatch]:
    """The batches in pieces, so that a number for each row and each of ``places`` takes little memory."""
    step = max(1, MOST_NUMBERS // 2 // max(places, 1))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * vectors @ others.T, 0))


def pick_pivots(vectors: np.ndarray, apart: float) -> np.ndarray:
    """``vectors`` without those nearer than ``apart`` to an earlier one, so that a group of copies has one pivot."""
    kept = np.zeros(len(vectors), bool)
    free = np.ones(len(vectors), bool)
    for at in range(len(vectors)):
        if free[at]:
            kept[at] = True
            free &= distances(vectors[at:at + 1], vectors)[0] >= apart
    return vectors[kept]


class Cells:
    """Pivots with what is known of their cells. Block 2c is the core of cell c, block 2c + 1 the rest."""

    def __init__(self, pivots: np.ndarray, radius: float):
        self.pivots, self.radius = pivots, radius
        self.apart = np.maximum(distances(pivots, pivots), SLACK)
        self.low = self.high = np.zeros(0)

    def home(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's block and its distance from the pivot."""
        away = distances(vectors, self.pivots)
        cell = away.argmin(axis=1)
        own = away[np.arange(len(away)), cell]
        return 2 * cell + (own > self.radius / 2 - SLACK), own

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the blocks, other than their own, that may hold a vector within the radius.

        Of two blocks only one is visited by the other's rows: which one, alternates, so that all have about as many visitors.
        """
        away = distances(vectors, self.pivots)
        home, own = self.home(vectors)
        cell = home // 2
        reach = self.radius + SLACK
        # A cell's border with the own one is halfway between the pivots; the distance from that plane is a lower bound.
        border = (away ** 2 - own[:, None] ** 2) / (2 * self.apart[cell])
        border[np.arange(len(cell)), cell] = 0
        near = np.repeat(border <= reach, 2, axis=1)
        away = np.repeat(away, 2, axis=1)
        near &= (away >= self.low - reach) & (away <= self.high + reach)
        block = np.arange(near.shape[1])
        odd = (block + home[:, None]) % 2 == 1
        near &= np.where(odd, block > home[:, None], block < home[:, None])
        return np.nonzero(near)


def tile_links(left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray:
    """Which vectors of the two tiles have at least that cosine. Single precision sorts out all but close calls."""
    product = left.astype(np.float32) @ right.astype(np.float32).T
    near = product >= cosine - 1e-4
    close = np.nonzero(near & (product <= cosine + 1e-4))
    near[close] = np.einsum("ij,ij->i", left[close[0]], right[close[1]]) >= cosine
    return near


def join_block(own: tuple, guests: tuple, core: bool, cosine: float, radius: float) -> tuple[np.ndarray, ...]:
    """Links of a block's rows with each other (not within a core, not if ``own`` meets only guests) and with its guests.

    Both sides are ``row, vector, distance from the pivot``, sorted by distance: tiles whose
    distances differ by more than the radius are passed over. Returns each linked row, its
    number of links and a row of its component: never the pairs themselves.
    """
    rows, vectors, away = (np.concatenate(both) for both in zip(own, guests))
    links = np.zeros(len(rows), np.int64)
    found = [np.zeros((2, 0), np.int64)]
    count = len(own[0])
    sides = [(0, count, True)] if not core else []
    for first, last, same in [*sides, (count, len(rows), False)]:
        for a in range(0, count, TILE):
            left = slice(a, min(a + TILE, count))
            for b in range(a if same else first, last, TILE):
                right = slice(b, min(b + TILE, last))
                if max(away[left][0] - away[right][-1], away[right][0] - away[left][-1]) > radius + SLACK:
                    continue
                near = tile_links(vectors[left], vectors[right], cosine)
                if same and a == b:
                    near = np.triu(near, 1)
                links[left] += near.sum(axis=1)
                links[right] += near.sum(axis=0)
                pair = np.nonzero(near)
                if len(pair[0]):
                    root = roots(near.shape[0] + near.shape[1], pair[0], pair[1] + near.shape[0])
                    place = np.concatenate([np.arange(left.start, left.stop), np.arange(right.start, right.stop)])
                    linked = np.flatnonzero(root != np.arange(len(root)))
                    found.append(np.stack([place[linked], place[root[linked]]]))
    root = roots(len(rows), *np.concatenate(found, axis=1))
    linked = np.flatnonzero(links)
    return rows[linked], links[linked], rows[root[linked]]


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9,
                 rows_a_cell: int = ROWS_A_CELL) -> DataFrame:
    """One row ``key, n_links, component, kept`` for every vector.

    ``n_links`` counts the other vectors with at least that ``cosine``; ``component`` is the
    smallest key reachable over such links, ``kept`` marks one row of each component: that
    with this key. Vectors that are null, empty or zero, or hold a null or a non-finite
    number, are linked with nothing. Rows that repeat a key are vectors of their own; a null
    key names no component, unless all its keys are null. The shorter of two vectors counts as having zeros behind.
    """
    if not 0.5 <= cosine < 1:
        raise ValueError("cosine must be from 0.5 to below 1")
    radius = (2 - 2 * cosine) ** 0.5
    numbers = F.transform(vector, lambda x: x.cast("double"))
    usable = (F.size(numbers) > 0) & F.exists(numbers, lambda x: x != 0) & ~F.exists(
        numbers, lambda x: x.isNull() | x.isNaN() | (F.abs(x) == float("inf")))
    rows = checkpointed(vectors.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"),
                                       F.when(F.coalesce(usable, F.lit(False)), F.col(vector)).alias("vector")))
    members = rows.where("vector IS NOT NULL").select("row", "vector")
    count, width = members.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    room = max(1, min(rows_a_cell, MOST_NUMBERS // width))
    wanted = min(MOST_PIVOTS, max(1, MOST_NUMBERS // width), -(-count // room) + 1)
    sample = members.orderBy(F.xxhash64("row"), "row").limit(wanted).select("vector").toArrow().column("vector").combine_chunks()
    links = members.sparkSession.createDataFrame([], "row long, n_links long, other long")
    if count > 1:
        links = cell_links(members, Cells(pick_pivots(unit_vectors(sample, width), radius / 2), radius), width, cosine, room)
    links = checkpointed(links)
    totals = links.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    component = connected_components(links.select(F.col("row").alias("a"), F.col("other").alias("b")))
    named = rows.drop("vector").join(totals, "row", "left").join(component.withColumnRenamed("node", "row"), "row", "left").select(
        "key", "row", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "row").alias("root"))
    # Written, so that Spark can split the join where one component has very many rows.
    first = checkpointed(named.groupBy("root").agg(F.min(F.struct(F.col("key").isNull().alias("none"), "key", "row")).alias("first")))
    return named.join(first, "root").select("key", "n_links", F.col("first.key").alias("component"),
                                            (F.col("row") == F.col("first.row")).alias("kept"))


def cell_links(members: DataFrame, cells: Cells, width: int, cosine: float, room: int) -> DataFrame:
    """Links ``row, n_links, other`` of the vectors ``row, vector``: in parts, which add up for each row.

    A task holds at most about ``room`` rows of a block, and four times as many guests.
    """
    blocks = 2 * len(cells.pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, blocks):
            block, away = cells.home(unit_vectors(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(block), pa.array(away)], ["row", "block", "away"])

    homes = members.mapInArrow(measure, "row long, block long, away double")
    known = homes.groupBy("block").agg(F.count("*").alias("rows"), F.min("away").alias("low"), F.max("away").alias("high"),
                                       F.min("row").alias("first")).collect()  # a row for each block
    cells.low, cells.high = np.full(blocks, np.inf), np.full(blocks, -np.inf)
    size, first = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
    for one in known:
        cells.low[one.block], cells.high[one.block], size[one.block], first[one.block] = one.low, one.high, one.rows, one.first

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(blocks, np.int64)
        for batch in few_rows(batches, blocks):
            total += np.bincount(cells.visits(unit_vectors(batch.column("vector"), width))[1], minlength=blocks)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(blocks)), pa.array(total)], ["block", "rows"])

    guests = np.zeros(blocks, np.int64)
    for one in members.mapInArrow(count_visits, "block long, rows long").groupBy("block").agg(F.sum("rows").alias("rows")).collect():
        guests[one.block] = one.rows
    # A block's rows are held in parts of limited size, and so are its guests; every two parts meet in one task.
    # Rows outside the core are guests of the later parts of their own block.
    parts = -(-size // room)
    rest = np.arange(blocks) % 2 == 1
    guests += np.where(rest, size * (parts - 1) // 2, 0)
    shares = np.maximum(-(-guests // (4 * room)), 1)
    held = (size > 0) & (rest | (guests > 0))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, parts.sum() + blocks):
            vectors, row = unit_vectors(batch.column("vector"), width), batch.column("row").to_numpy()
            home = cells.home(vectors)[0]
            mixed = row * np.int64(-7046029254386353131) >> np.int64(20) & np.int64((1 << 40) - 1)
            part, out = mixed % np.maximum(parts[home], 1), []

            def send(at, block, to, share, own):
                out.append(np.stack([at, block, to, share, np.full(len(at), own)]))

            def every(at, number):  # ``at`` as often as ``number`` says, with 0, 1, ... beside it
                return np.repeat(at, number), np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)

            at = np.flatnonzero(held[home])
            at, share = every(at, shares[home[at]])
            send(at, home[at], part[at], share, 1)
            visitor, block = cells.visits(vectors)
            place, to = every(np.arange(len(visitor)), parts[block])
            at, block = visitor[place], block[place]
            send(at, block, to, (mixed[at] >> 13) % shares[block], 0)
            at = np.flatnonzero(rest[home])
            at, later = every(at, parts[home[at]] - 1 - part[at])
            send(at, home[at], part[at] + 1 + later, (mixed[at] >> 13) % shares[home[at]], 0)
            at, *where = np.concatenate(out, axis=1)
            for start in range(0, len(at), 10_000):
                some = slice(start, start + 10_000)
                picked = pa.array(at[some])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(column[some]) for column in where), batch.column("row").take(picked), batch.column("vector").take(picked)],
                    ["block", "part", "share", "own", "row", "vector"])

    def join(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, share = key[0].as_py(), key[2].as_py()
        sides = {0: [], 1: []}
        for batch in batches:
            vectors = unit_vectors(batch.column("vector"), width)
            away = distances(vectors, cells.pivots[block // 2][None])[:, 0]
            own = batch.column("own").to_numpy()
            for side, held in sides.items():
                held.append((batch.column("row").to_numpy()[own == side], vectors[own == side], away[own == side]))
        guests, own = (tuple(map(np.concatenate, zip(*sides[side]))) for side in (0, 1))
        guests, own = (tuple(column[np.argsort(side[2], kind="stable")] for column in side) for side in (guests, own))
        # Rows are compared with their own part in its first share only.
        out = join_block(own, guests, block % 2 == 0 or share > 0, cosine, cells.radius)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, out)), ["row", "n_links", "other"])

    kind = members.schema["vector"].dataType.simpleString()
    dealt = members.mapInArrow(deal, f"block long, part long, share long, own long, row long, vector {kind}")
    compared = dealt.groupBy("block", "part", "share").applyInArrow(join, "row long, n_links long, other long")
    cores = members.sparkSession.createDataFrame(
        [(2 * cell, int(size[2 * cell]) - 1, int(first[2 * cell])) for cell in range(blocks // 2) if size[2 * cell] > 1],
        "block long, n_links long, other long")
    return compared.union(homes.join(F.broadcast(cores), "block").select("row", "n_links", "other"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of near-duplicates (cosine of at least 0.9) and the smallest id of its group."""
    return near_vectors(read_table(spark, folder, "embeddings")).select(
        F.col("key").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")

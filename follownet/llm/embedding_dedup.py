"""Near-duplicate embeddings: all pairs of vectors whose cosine reaches a threshold.

Equal vectors are merged and counted first.  The distinct ones live in the
cell of their nearest pivot.  A vector visits another cell only if the plane
between the two pivots is close enough for a neighbour to lie beyond it, which
loses no pair.  Cells and their visitors are cut into tiles of bounded size.

Within a tile, vectors are quantised to 8 bits, and the exact length of each
one's rounding error bounds how far a product of quantised vectors can be from
the true cosine.  Only pairs whose bounds enclose the threshold are computed
again in double precision.  Tiles return link counts and a spanning forest,
never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from follownet.llm.batches import map_batches, ship_package
from follownet.llm.links import Forest
from follownet.operators.components import weakly_connected_components
from follownet.session import new_run_folder, partition_count, write_and_reload

TILE_BYTES = 64_000_000  # of one side of a tile, in double precision
LEAST_TILE = 2048  # vectors on one side of a tile
MAX_PIVOTS = 2048
BLOCK = 1024
SLACK = 1e-5  # more than the rounding of single-precision products


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, not zero, and all components finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(column: pa.Array) -> np.ndarray:
    """The vectors of an array column as rows of length one, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(1, keepdims=True)  # else squares of very small or large components are lost
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def quantise(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components, the step of each vector, and the length of its rounding error."""
    step = np.abs(rows).max(1) / 127
    small = np.rint(rows / step[:, None]).astype(np.int8)
    return small, step, np.sqrt(((rows - small * step[:, None]) ** 2).sum(1))


def linked(a: np.ndarray, b: np.ndarray, qa: tuple, qb: tuple, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``threshold``."""
    # Products of integers this small are exact in single precision up to 1040 components.
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    about = (qa[0].astype(exact) @ qb[0].astype(exact).T) * qa[1].astype(exact)[:, None] * qb[1].astype(exact)
    error = (qa[2][:, None] + qb[2] * (1 + qa[2][:, None])).astype(exact) + exact(SLACK)
    sure = about - error >= threshold
    left, right = np.nonzero((about + error >= threshold) & ~sure)
    for i in range(0, len(left), 65_536):
        x, y = left[i : i + 65_536], right[i : i + 65_536]
        sure[x, y] = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
    return sure


def link_tile(rows: np.ndarray, copies: np.ndarray, own: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Weighted links and component of each row.

    With guests in the tile, own rows are compared with guests only;
    otherwise they are compared with each other.
    """
    forest, links = Forest(len(rows)), np.zeros(len(rows), np.int64)
    packed = quantise(rows)
    first, second = np.flatnonzero(own), np.flatnonzero(~own)
    alone = not len(second)
    second = first if alone else second
    for i in range(0, len(first), BLOCK):
        for j in range(i if alone else 0, len(second), BLOCK):
            a, b = first[i : i + BLOCK], second[j : j + BLOCK]
            found = linked(rows[a], rows[b], tuple(p[a] for p in packed), tuple(p[b] for p in packed), threshold)
            if alone and i == j:
                found = np.triu(found, 1)
            left, right = np.nonzero(found)
            if len(left):
                np.add.at(links, a[left], copies[b[right]])
                np.add.at(links, b[right], copies[a[left]])
                forest.link(a[left], b[right])
    return links, forest.root


def cells(rows: np.ndarray, pivots: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each vector, and whether it visits each cell.

    For a unit vector x at home with pivot p and a neighbour y with pivot q:
    y (q - p) >= 0, so x (p - q) <= |x - y| |p - q|.  The pair meets in the
    cell with the lower number.
    """
    near = rows @ pivots.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    visits = near[np.arange(len(rows)), home][:, None] - near <= reach * apart[home] + 1e-9
    return home, visits & (np.arange(len(pivots)) < home[:, None])


def tile_rows(vectors: int, length: int, partitions: int) -> int:
    """Vectors on one side of a tile: as many as fit, but few enough to give every partition a tile.

    Each vector is sent to as many tiles as there are sides, so large tiles save shuffling.
    """
    return min(max(1, TILE_BYTES // (8 * length)), max(LEAST_TILE, math.ceil(vectors / math.sqrt(2 * partitions))))


def pivots_by_length(sample: pa.Table, lengths: list[int]) -> dict[int, tuple[int, np.ndarray]]:
    """For each vector length, the number of its first cell and its pivots; any direction serves where the sample has none."""
    found, cell = {}, 0
    sizes = np.array([len(v) for v in sample.column(0).to_pylist()], int)
    for n in lengths:
        rows = sample.column(0).filter(pa.array(sizes == n))
        found[n] = cell, directions(rows) if len(rows) else np.eye(1, n)
        cell += len(found[n][1])
    return found


def near_duplicates(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors without a direction (null, zero, or with null or non-finite
    components) link with nothing, and vectors link only with others of their
    length.  Components may be of any numeric type.  Repeated rows are vectors
    of their own.
    """
    spark = embeddings.sparkSession
    folder = new_run_folder(spark, "embeddings")
    kind = "array<float>" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "array<double>"
    keyed = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("embedding")).select(
        "*", usable(F.col("embedding")).alias("usable"), F.xxhash64("embedding").alias("key"), F.hash("embedding").alias("check")
    )
    groups = keyed.where("usable and vec_id is not null").groupBy("key", "check")
    vectors, count = write_and_reload(
        groups.agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")), f"{folder}/vectors"
    )
    if not count:
        return keyed.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    lengths = sorted(r.n for r in vectors.select(F.size("embedding").alias("n")).distinct().collect())
    tile = tile_rows(count, lengths[-1], partition_count(spark))
    sample = vectors.orderBy("key", "check").limit(min(MAX_PIVOTS, math.ceil(count / tile))).select("embedding").toArrow()
    pivots = pivots_by_length(sample, lengths)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mixed in batches:
            sizes = pc.list_value_length(mixed.column("embedding"))
            for n in pc.unique(sizes).to_pylist():
                batch, (cell, own_pivots) = mixed.filter(pc.equal(sizes, n)), pivots[n]
                home, visits = cells(directions(batch.column("embedding")), own_pivots, threshold)
                guests, guest_cells = np.nonzero(visits)
                taken = batch.take(pa.array(np.concatenate([np.arange(len(home)), guests])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell + np.concatenate([home, guest_cells])), pa.array(np.arange(len(taken)) < len(home)), *taken.columns],
                    ["cell", "own", *taken.schema.names],
                )

    placed = map_batches(
        vectors.select("first", "copies", "embedding"), place, f"cell long, own boolean, first long, copies long, embedding {kind}"
    )
    parts = {(r.cell, r.own): math.ceil(r["count"] / tile) for r in placed.groupBy("cell", "own").count().collect()}  # two rows a pivot at most
    sizes = spark.createDataFrame(
        [(cell, parts.get((cell, True), 0), parts.get((cell, False), 0)) for cell in range(sum(len(p) for _, p in pivots.values()))], "cell long, owns int, guests int"
    )
    part = F.pmod(F.xxhash64("first"), F.when(F.col("own"), F.col("owns")).otherwise(F.col("guests"))).cast("int")
    others = F.sequence(F.lit(0), F.col("owns") - 1)
    tiles = F.when(
        F.col("own"),
        F.concat(
            F.transform(F.sequence(F.lit(0), F.col("owns") + F.col("guests") - 1), lambda t: F.struct(F.col("part").alias("a"), t.alias("b"), F.lit(True).alias("own"))),
            F.transform(others, lambda s: F.struct(s.alias("a"), F.col("part").alias("b"), F.lit(False).alias("own"))),
        ),
    ).otherwise(F.transform(others, lambda s: F.struct(s.alias("a"), (F.col("owns") + F.col("part")).alias("b"), F.lit(False).alias("own"))))
    dealt = (
        placed.join(F.broadcast(sizes), "cell")  # one row a pivot
        .where("owns > 0")
        .withColumn("part", part)
        .select("cell", "first", "copies", "embedding", F.explode(F.filter(tiles, lambda t: (t["a"] < t["b"]) | ((t["a"] == t["b"]) & t["own"]))).alias("tile"))
        .select("cell", "tile.*", "first", "copies", "embedding")
    )

    def link(key: tuple, tile: pa.Table) -> pa.Table:
        first, own = tile.column("first").to_numpy(), tile.column("own").to_numpy()
        order = np.argsort(first)
        if own.all() and key[1].as_py() != key[2].as_py():  # this tile's other side is empty
            order = order[:0]
        first = first[order]
        links, root = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(order):
            rows = directions(tile.column("embedding"))[order]
            links, root = link_tile(rows, tile.column("copies").to_numpy()[order], own[order], threshold)
        some = links > 0
        return pa.table({"src": first[some], "dst": first[root[some]], "links": links[some]})

    ship_package(spark)
    found, _ = write_and_reload(dealt.groupBy("cell", "a", "b").applyInArrow(link, "src long, dst long, links long"), f"{folder}/links")
    totals = found.groupBy(F.col("src").alias("first")).agg(F.sum("links").alias("links"))
    merged = weakly_connected_components(found.where("src != dst")).select(F.col("vertex").alias("first"), "component")
    named, _ = write_and_reload(
        vectors.select("first", "copies", "key", "check").join(totals, "first", "left").join(merged, "first", "left").select(
            "key", "check", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id")
        ),
        f"{folder}/components",
    )
    keys = keyed.select("vec_id", F.when(F.col("usable"), F.col("key")).alias("key"), "check")
    component = F.coalesce("component_id", "vec_id")
    return keys.join(named, ["key", "check"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )

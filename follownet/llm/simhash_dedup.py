"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Equal fingerprints are merged first.  The distinct ones are partitioned by
their Hamming distance to vantage points: those up to the median distance go
to one side, the others to the other.  Two fingerprints within r bits differ
by at most r in their distance to any point, so a branch can be skipped beyond
that band, and only fingerprints inside it visit shards that are not their
own.  Each shard is then searched by a tree of the same kind down to small
blocks, whose pairs are compared.  No pair within r bits is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from follownet.llm.batches import by_text_size, map_batches, ship_package, with_array
from follownet.llm.line_dedup import text_print
from follownet.llm.links import Forest
from follownet.operators.components import weakly_connected_components
from follownet.session import new_run_folder, write_and_reload

SEED = 42
SHARD = 16_384  # distinct fingerprints a shard is meant to hold
SAMPLE = 65_536  # fingerprints from which the vantage points and medians of the top tree are taken, at most
LEAF = 256


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over the XXH64 of all word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes).tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def distance(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point).astype(np.int64)


@dataclass(frozen=True)
class Node:
    point: np.uint64
    median: int
    near: Node | int  # a shard's number where the tree ends
    far: Node | int


def plan_shards(sample: np.ndarray, shards: int, first: int = 0) -> tuple[Node | int, int]:
    """A tree over ``sample`` with about ``shards`` leaves, and the number after its last leaf."""
    if shards <= 1 or len(sample) < 2:
        return first, first + 1
    point = sample[len(sample) // 2]
    away = distance(sample, point)
    median = min(int(np.median(away)), int(away.max()) - 1)
    near, following = plan_shards(sample[away <= median], shards // 2, first)
    far, following = plan_shards(sample[away > median], shards - shards // 2, following)
    return Node(point, median, near, far), following


def route(tree: Node | int, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """``shard, indices, home``: where each point lives and which shards it must also visit.

    Of two neighbours in different shards, the one on the far side of the
    node that parts them visits the other.
    """
    waiting = [(tree, np.arange(len(points)), True)]
    while waiting:
        node, rows, home = waiting.pop()
        if not len(rows):
            continue
        if not isinstance(node, Node):
            yield node, rows, home
            continue
        away = distance(points[rows], node.point)
        if home:
            waiting += [(node.near, rows[away <= node.median], True), (node.far, rows[away > node.median], True)]
            waiting.append((node.near, rows[(away > node.median) & (away <= node.median + radius)], False))
        else:
            waiting.append((node.near, rows[away <= node.median + radius], False))
            waiting.append((node.far, rows[away > node.median - radius], False))


def link_shard(points: np.ndarray, home: np.ndarray, radius: int) -> np.ndarray:
    """The component of each point, given the pairs within ``radius`` bits of which one at least lives here."""
    forest = Forest(len(points))
    waiting = [(np.flatnonzero(home), np.flatnonzero(~home))]
    while waiting:
        own, guests = waiting.pop()
        if len(own) > LEAF:
            point = points[own[len(own) // 2]]
            away, guests_away = distance(points[own], point), distance(points[guests], point)
            median = min(int(np.median(away)), int(away.max()) - 1)
            band = own[(away > median) & (away <= median + radius)]
            near = own[away <= median], np.concatenate([band, guests[guests_away <= median + radius]])
            far = own[away > median], guests[guests_away > median - radius]
            if max(len(near[0]) + len(near[1]), len(far[0]) + len(far[1])) < 0.9 * (len(own) + len(guests)):
                waiting += [near, far]
                continue
        both = np.concatenate([own, guests])
        for i in range(0, len(own), LEAF):
            for j in range(i, len(both), 16 * LEAF):
                a, b = own[i : i + LEAF], both[j : j + 16 * LEAF]
                left, right = np.nonzero(np.bitwise_count(points[a][:, None] ^ points[b][None, :]) <= radius)
                forest.link(a[left], b[right])
    return forest.root


def grouped(documents: DataFrame, shingle: int, max_bits: int, name: Column) -> DataFrame:
    """``doc_id, text_print, fingerprint, component_id`` for every document, with the fingerprint as a signed integer.

    ``name`` aggregates the rows of a fingerprint to the number that stands for
    it in links; fingerprints with the same number count as linked, and those
    with none link with nothing.  A component has its smallest number.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield with_array(batch.select(["doc_id", "text_print"]), "fingerprint", pa.array(found.view(np.int64)))

    spark = documents.sparkSession
    folder = new_run_folder(spark, "simhash")
    texts = documents.select(F.col("doc_id").cast("long"), text_print(F.col("text")).alias("text_print"), "text")
    printed = map_batches(texts, prints, "doc_id long, text_print long, fingerprint long")
    printed, _ = write_and_reload(printed, f"{folder}/fingerprints")
    distinct, count = write_and_reload(printed.groupBy("fingerprint").agg(name.alias("first")), f"{folder}/distinct")
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).select("fingerprint").toArrow()
    tree, _ = plan_shards(sample.column(0).to_numpy().view(np.uint64), math.ceil(count / SHARD))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, rows, home in route(tree, batch.column("fingerprint").to_numpy().view(np.uint64), max_bits):
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), shard)), pa.array(np.full(len(rows), home)), *part.columns], ["shard", "home", "fingerprint", "first"]
                )

    def link(shard: pa.Table) -> pa.Table:
        first = shard.column("first").to_numpy()
        order = np.argsort(first)
        points = shard.column("fingerprint").to_numpy()[order].view(np.uint64)
        root = link_shard(points, shard.column("home").to_numpy()[order], max_bits)
        linked = root != np.arange(len(root))
        return pa.table({"src": first[order][linked], "dst": first[order][root[linked]]})

    ship_package(spark)
    dealt = map_batches(distinct.where("first is not null"), deal, "shard long, home boolean, fingerprint long, first long")
    links, _ = write_and_reload(dealt.groupBy("shard").applyInArrow(link, "src long, dst long"), f"{folder}/links")
    merged = weakly_connected_components(links).select(F.col("vertex").alias("first"), "component")
    named, _ = write_and_reload(
        distinct.join(merged, "first", "left").select("fingerprint", F.coalesce("component", "first").alias("component_id")), f"{folder}/components"
    )
    return printed.join(named, "fingerprint")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest id that can be reached over links, its
    own included.  Null texts count as empty; texts without words share the
    fingerprint 0 and are linked like others.  A row without an id still gets
    a fingerprint and the component of equal ones; this is null only if no row
    with its fingerprint has an id.
    """
    return grouped(documents, shingle, max_bits, F.min("doc_id")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group of near-duplicate texts: of those with the smallest id, any one.

    Only texts decide: rows that share an id but not a group all stay.  Rows
    without an id all stay.
    """
    named = F.when(F.count("doc_id") > 0, F.first("fingerprint"))  # ids may be shared by texts that are not alike
    found = grouped(documents, shingle, max_bits, named).where("doc_id is not null")
    key = ["doc_id", "text_print"]
    first = found.groupBy("component_id").agg(F.min(F.struct(*key)).alias("first")).select("first.*", F.lit(True).alias("kept"))
    # Texts that go, and those of which one row out of several stays; all others are left alone.
    changed, _ = write_and_reload(
        found.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).join(first, key, "left").where("rows > 1 or kept is null"),
        f"{new_run_folder(documents.sparkSession, 'simhash')}/changed",
    )
    changed = changed.select(F.col("doc_id").alias("__id"), F.col("text_print").alias("__print"), "kept")
    same = (F.col("doc_id") == F.col("__id")) & (text_print(F.col("text")) == F.col("__print"))
    single = documents.join(changed, same, "left_anti").select(documents.columns)
    rows = documents.join(changed.where("kept").drop("kept"), same)
    row = F.first(F.struct(*[F.col(c) for c in documents.columns])).alias("row")
    return single.unionByName(rows.groupBy("__id", "__print").agg(row).select("row.*"))

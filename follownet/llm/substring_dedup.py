"""Removal of long word passages that an earlier document already has.

Texts are compressed by rounds of naming: runs of equal symbols, then pairs of
a left and a right symbol, get a new name that depends on their content alone.
Equal passages therefore get equal symbols, except near their ends.  For each
symbol it is known which words decided it; if these lie inside a window of the
text, every copy of the window has the symbol too.  Each window is represented
by one such symbol, and neighbouring windows mostly share it.

Documents are held in pages.  A page sends the symbols it has, once each, and
learns which of them other pages share.  Of the windows around those symbols it
sends a hash with the first document that has it, which verifies the repeat,
and learns which an earlier document of another page has.  Repeats inside a
page need no messages.  A passage found everywhere costs one row per page.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet.llm.batches import estimated_bytes, ship_package

PAGE_BYTES = 2_000_000  # stored size of the documents in a page
U = np.uint64
ODD = (U(0x9E3779B97F4A7C15), U(0xC2B2AE3D27D4EB4F))  # multipliers of the two passage hashes


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


class Passages:
    """Hashes of any run of words, from running sums."""

    def __init__(self, names: np.ndarray, odd: np.uint64):
        inverse = U(pow(int(odd), -1, 1 << 64))
        powers = np.multiply.accumulate(np.concatenate([[U(1)], np.full(len(names), odd)]))
        self.back = np.multiply.accumulate(np.concatenate([[U(1)], np.full(len(names), inverse)]))
        self.sums = np.concatenate([[U(0)], np.add.accumulate(names * powers[:-1])])

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.back[start] + (stop - start).astype(U))


def compressed(names: np.ndarray, low: np.ndarray, high: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: runs, then pairs.  ``low`` and ``high`` bound the words that decided each symbol."""
    before, after = np.concatenate([[-1], low[:-1]]), np.concatenate([high[1:], [high[-1] + 1]])
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    last = np.concatenate([first[1:], [len(names)]]) - 1
    length = (last - first + 1).astype(U)
    names, low, high = np.where(length > 1, mixed(names[first] + mixed(length)), names[first]), before[first], after[last]

    right = (mixed(names + U(salt)) >> U(63)).astype(bool)
    opens = np.concatenate([~right[:-1] & right[1:], [False]])  # a left symbol before a right one
    closes = np.concatenate([[False], opens[:-1]])
    following = np.concatenate([np.arange(1, len(names)), [len(names) - 1]])
    paired = np.where(opens, mixed(names * ODD[0] + names[following]), names)
    high = np.where(right, high, np.concatenate([high[1:], [high[-1] + 1]]))
    low = np.where(right, np.concatenate([[-1], low[:-1]]), low)
    return paired[~closes], low[~closes], high[~closes]


def representatives(names: np.ndarray, window: int, passages: Passages) -> np.ndarray:
    """For each window of words, the hash of the words around its smallest symbol.

    Symbols of the last round are taken if one lies inside the window,
    else those of the round before.  All copies of a window agree on it.
    """
    starts = np.arange(len(names) - window + 1)
    low, high = np.arange(len(names)), np.arange(1, len(names) + 1)
    chosen_low, chosen_high = starts.copy(), starts + 1
    symbols = names
    for salt in range(1 + max(1, int(math.log2(window / 6)))):
        if salt:
            symbols, low, high = compressed(symbols, low, high, salt)
        begin, end = np.searchsorted(low, starts), np.searchsorted(high, starts + window, "right")
        best, at = np.full(len(starts), U(0xFFFFFFFFFFFFFFFF)), np.full(len(starts), -1)
        order = mixed(symbols + U(1))
        for k in range(window):
            inside = np.flatnonzero(begin + k < end)
            if not len(inside):
                break
            found = begin[inside] + k
            better = (order[found] < best[inside]) | (at[inside] < 0)
            best[inside[better]], at[inside[better]] = order[found[better]], found[better]
        some = at >= 0
        chosen_low[some], chosen_high[some] = low[at[some]], high[at[some]]
    return passages.hash(chosen_low, chosen_high)


class Page:
    """The documents of one page in order of their id, as one row of words with a mark after each text."""

    def __init__(self, table: pa.Table, window: int):
        self.table = table.take(pc.sort_indices(table.column("doc_id")))  # nulls come last
        self.ids = self.table.column("doc_id").to_pylist()
        self.words = [(t or "").encode().split() for t in self.table.column("text").to_pylist()]
        sizes = np.array([len(w) for w in self.words], np.int64)
        self.ends = np.cumsum(sizes + 1)  # position after the mark
        digest = xxhash.xxh3_64_intdigest
        names = np.zeros(int(self.ends[-1]) if len(sizes) else 0, U)
        for words, end in zip(self.words, self.ends.tolist()):
            names[end - 1 - len(words) : end - 1] = np.fromiter(map(digest, words), U, len(words))
        self.window = window
        owner = np.repeat(np.arange(len(sizes)), sizes + 1)
        left = np.repeat(self.ends - 1, sizes + 1) - np.arange(len(owner))  # words from here to the end of the text
        known = np.array([i is not None for i in self.ids], bool)
        self.starts = np.flatnonzero((left >= window) & known[owner])
        self.owner = owner[self.starts]
        self.names = names
        self.owner_ids = np.array([i or 0 for i in self.ids], np.int64)[self.owner]

    def symbols(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.int64)
        return representatives(self.names, self.window, Passages(self.names, ODD[0]))[self.starts].view(np.int64)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit name of each chosen window and an independent 32-bit check."""
        starts = self.starts[chosen]
        name, check = (Passages(self.names, odd).hash(starts, starts + self.window) for odd in ODD)
        return name.view(np.int64), (check >> U(32)).astype(np.uint32).view(np.int32)


def first_of_each(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first entry with each name, and for every entry which of these it belongs to."""
    _, first, group = np.unique(names, return_index=True, return_inverse=True)
    return first, group


def found_in(names: np.ndarray, answer: pa.Table) -> np.ndarray:
    return np.isin(names, answer.column("name").to_numpy()) if len(answer) else np.zeros(len(names), bool)


def drop_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """Documents without the words that lie in a repeated window, with ``n_words`` and ``n_removed`` added.

    A window of ``window`` words is repeated if a document with a smaller
    ``doc_id`` has the same words in a row; all windows are judged on the
    input.  Words are what white space parts; those that stay are joined by
    one space.  Null texts have none.  Rows without an id are neither searched
    nor changed in their words, and rows that share an id don't affect each
    other.  All other columns are kept.
    """
    spark = documents.sparkSession
    ship_package(spark)
    pages = max(1, math.ceil(estimated_bytes(documents) / PAGE_BYTES))
    kept = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    # Rows that share an id, or have none, don't affect each other and can be in different pages.
    paged = documents.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(pages)).alias("__page"), *kept)
    schema = T.StructType([*documents.select(kept).schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    sent = pa.schema([("name", pa.int64()), ("check", pa.int32()), ("first", pa.int64()), ("page", pa.int64())])

    def send_symbols(key: tuple, table: pa.Table) -> pa.Table:
        symbols = np.unique(Page(table, window).symbols())
        return pa.table({"name": symbols, "page": np.full(len(symbols), key[0].as_py(), np.int64)})

    def send_windows(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        page = Page(table, window)
        chosen = found_in(page.symbols(), shared)
        name, check = page.windows(chosen)
        first, _ = first_of_each(name)  # documents are in order of their id
        columns = name[first], check[first], page.owner_ids[chosen][first], np.full(len(first), key[0].as_py(), np.int64)
        return pa.table(list(map(pa.array, columns)), schema=sent)

    def remove(_: tuple, table: pa.Table, repeats: pa.Table) -> pa.Table:
        page = Page(table, window)
        gone = np.zeros(len(page.names) + 1, np.int64)
        if len(page.starts):
            name, _ = page.windows(np.ones(len(page.starts), bool))
            first, group = first_of_each(name)
            hit = found_in(name, repeats) | (page.owner_ids[first][group] < page.owner_ids)
            np.add.at(gone, page.starts[hit], 1)
            np.add.at(gone, page.starts[hit] + window, -1)
        stays = np.cumsum(gone) == 0
        texts, removed = [], []
        for words, end in zip(page.words, page.ends.tolist()):
            own = stays[end - 1 - len(words) : end - 1]
            texts.append(b" ".join(compress(words, own.tolist())).decode())
            removed.append(len(words) - int(own.sum()))
        columns = {c: page.table.column(c) for c in kept} | {"text": pa.array(texts, pa.string())}
        return pa.table(columns | {"n_words": pa.array([len(w) for w in page.words], pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    by_page = paged.groupBy("__page")
    same = Window.partitionBy("name")
    symbols = by_page.applyInArrow(send_symbols, "name long, page long")
    shared = symbols.withColumns({"least": F.min("page").over(same), "most": F.max("page").over(same)}).where("least < most")
    windows = by_page.cogroup(shared.select("page", "name").groupBy("page")).applyInArrow(send_windows, "name long, check int, first long, page long")
    repeats = windows.withColumn("earliest", F.min("first").over(Window.partitionBy("name", "check"))).where("earliest < first")
    return by_page.cogroup(repeats.select("page", "name").groupBy("page")).applyInArrow(remove, schema)


def passage_report(documents: DataFrame) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and a digest of the rest."""
    return drop_repeats(documents.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )

"""Benchmark passages inside documents, found by a prefix-filtered join.

A benchmark item is cut into windows of consecutive words.  All words of a
window must occur, so its rarest word alone is a sufficient prefix: documents
are matched with windows only where that word stands.  Rarity is the number of
times the whole corpus has the word.  The offset of the rare word fixes where
the window would lie, which rules out places too near to the ends of the text,
and the remaining places are compared word by word.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.llm.batches import by_text_size, map_batches, with_array
from follownet.session import cut_lineage

#: Every ASCII character but letters and digits parts words; A-Z count as a-z.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if b > 127 or chr(b) in string.ascii_letters + string.digits else 32 for b in range(128)
) + bytes(range(128, 256))
ITEMS_AT_ONCE = 20_000  # benchmark items that are sent to the workers together


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def word_counts(documents: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each of the ``wanted`` words occurs in all documents."""
    asked = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in by_text_size(batches, "text"):
            for text in batch.column("text").to_pylist():
                found.update(filter(asked.value.__contains__, words_of(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counts = map_batches(documents.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(word): n for word, n in counts.collect()}  # at most one row for each wanted word


#: rarest word -> (its offset, window length) -> window -> items that have it
Index = dict[bytes, dict[tuple[int, int], dict[tuple[bytes, ...], set[str]]]]


def build_index(items: list[tuple[str, list[bytes]]], counts: dict[bytes, int], size: int) -> Index:
    index: Index = {}
    for item, words in items:
        length = min(size, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            window = tuple(words[i : i + length])
            offset = min(range(length), key=lambda k: (counts.get(window[k], 0), window[k], k))
            index.setdefault(window[offset], {}).setdefault((offset, length), {}).setdefault(window, set()).add(item)
    return index


def matches(words: list[bytes], index: Index) -> tuple[list[tuple[int, int]], set[str]]:
    """Spans of ``words`` that equal a window, and the items these windows belong to."""
    spans, items = [], set()
    for at in [i for i, word in enumerate(words) if word in index]:
        for (offset, length), windows in index[words[at]].items():
            start = at - offset
            if start >= 0 and start + length <= len(words):
                found = windows.get(tuple(words[start : start + length]))
                if found:
                    spans.append((start, start + length))
                    items |= found
    return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


REPORT = "n_words long, spans array<struct<start:int,stop:int>>, item_ids array<string>"


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add ``n_words``, the word ``spans`` taken from benchmark items, and the ``item_ids`` of these.

    An item shorter than ``window`` words must occur as a whole; one without
    words, or without an id, never does.  A null text has no words.  Benchmarks
    of any size work: their items are handled in blocks of ``ITEMS_AT_ONCE``,
    with the matches so far kept beside each document.
    """
    size = window
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), "text")
    blocks = -(-items.count() // ITEMS_AT_ONCE) or 1
    kept = [c for c in documents.columns if c not in ("n_words", "spans", "item_ids")]
    result = documents.select(*kept, *(F.expr(f"cast(null as {kind})").alias(name) for name, kind in (f.split(" ", 1) for f in REPORT.split(", "))))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(r.item_id, words_of(r.text)) for r in part.collect()]
        counts = word_counts(documents, {w for _, words in rows for w in words}) if rows else {}
        index = documents.sparkSession.sparkContext.broadcast(build_index(rows, counts, size))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in by_text_size(batches, "text"):
                out = []
                for text, spans, ids in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "item_ids"))):
                    words = words_of(text)
                    found, names = matches(words, index.value)
                    found += [(s["start"], s["stop"]) for s in spans or ()]
                    out.append((len(words), merged(found), sorted(names.union(ids or ()))))
                kinds = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
                batch = with_array(batch, "n_words", pa.array([o[0] for o in out], pa.int64()))
                batch = with_array(batch, "spans", pa.array([[{"start": a, "stop": b} for a, b in o[1]] for o in out], kinds))
                yield with_array(batch, "item_ids", pa.array([o[2] for o in out], pa.list_(pa.string())))

        result = map_batches(result, run, result.schema)
        if block < blocks - 1:
            result = cut_lineage(result)
    return result


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which items they come from."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return find_passages(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without benchmark passages, with their own columns."""
    return find_passages(documents, benchmark, window).where(F.size("spans") == 0).select(documents.columns)

"""License notices inside documents.

A license is found by its name, where a text says that something is under it,
or by a passage of its full text.  For the passages, texts are read in overlapping windows, each twice as long as the notices
looked for and moved on by half its length, so every notice lies whole in some
window.  A window is compared with the notices by MinHash: each band is the
smallest value of one hash function over the window's word shingles.  A window
that holds four fifths of a notice's shingles agrees with it in a band with a
probability of a fifth or more; over 64 bands about one in a million is missed.
Windows that agree in any band are then compared exactly:
the share of the notice's shingles that they contain decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet.llm.batches import by_text_size, map_batches, with_array, with_field
from follownet.llm.contamination import words_of
from follownet.llm.license_names import named_licenses
from follownet.llm.license_texts import BORROWED, NOTICES

SHINGLE = 5
BANDS = 64
U = np.uint64


def shingles(words: list[bytes]) -> np.ndarray:
    """A hash of every run of five words; a shorter text is one run."""
    size = min(SHINGLE, len(words))
    if not size:
        return np.zeros(0, U)
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, words), U, len(words))
    out = np.zeros(len(words) - size + 1, U)
    for i in range(size):
        out = out * U(0x9E3779B97F4A7C15) + names[i : i + len(out)]
    return out ^ (out >> U(29))


class Templates:
    """The notices by length class, with their smallest values for each band."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]], containment: float):
        self.containment = containment
        rng = np.random.default_rng(7)
        self.factors = rng.integers(1, 1 << 62, BANDS, np.int64).astype(U) * U(2) + U(1)
        self.offsets = rng.integers(0, 1 << 62, BANDS, np.int64).astype(U)
        self.classes: dict[int, list[tuple[str, np.ndarray, np.ndarray]]] = {}
        for name, texts in notices.items():
            for text in texts:
                own = np.unique(shingles(words_of(text)))
                if len(own):
                    smallest = np.array([self.band(own, k).min() for k in range(BANDS)])
                    self.classes.setdefault(1 << (len(own) - 1).bit_length(), []).append((name, own, smallest))

    def band(self, values: np.ndarray, k: int) -> np.ndarray:
        x = (values + self.offsets[k]) * self.factors[k]
        return x ^ (x >> U(32))

    def find(self, texts: list[np.ndarray]) -> list[set[str]]:
        """For each text, given as its shingles, the licenses of which it contains a notice."""
        found: list[set[str]] = [set() for _ in texts]
        sizes = np.array([len(t) for t in texts], np.int64)
        if not sizes.any():
            return found
        values, ends = np.concatenate(texts), np.cumsum(sizes)
        halves = {}  # by length class: the text and the start of each half window
        for size in self.classes:
            count = -(-sizes // size)
            owner = np.repeat(np.arange(len(texts)), count)
            halves[size] = owner, (ends - sizes)[owner] + size * (np.arange(len(owner)) - (np.cumsum(count) - count)[owner])
        similar = {size: np.zeros((len(templates), len(halves[size][0])), bool) for size, templates in self.classes.items()}
        for k in range(BANDS):
            band = self.band(values, k)
            for size, templates in self.classes.items():
                owner, starts = halves[size]
                least = np.minimum.reduceat(band, starts)
                least[:-1] = np.where(owner[:-1] == owner[1:], np.minimum(least[:-1], least[1:]), least[:-1])
                for t, (_, _, smallest) in enumerate(templates):
                    similar[size][t] |= least == smallest[k]
        for size, templates in self.classes.items():
            owner, starts = halves[size]
            for (name, own, _), hits in zip(templates, similar[size]):
                for w in np.flatnonzero(hits).tolist():
                    text = owner[w]
                    if name not in found[text]:
                        window = values[starts[w] : min(starts[w] + 2 * size, ends[text])]
                        if np.isin(own, window).mean() >= self.containment:
                            found[text].add(name)
        return found


def without_borrowed(found: set[str]) -> set[str]:
    """Leaves out a license whose passages are explained by a more specific one that was found."""
    return {name for name in found if not found & set(BORROWED.get(name, ()))}


def find_licenses(
    documents: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, containment: float = 0.8, name: str = "licenses"
) -> DataFrame:
    """Add the sorted names of the licenses whose notices a text contains.

    A notice is contained if ``containment`` of its five-word shingles stand
    together in the text, in any letter case and punctuation.  Licenses that
    the text says something is under are added; one named without a version
    counts only if no version of it is found.  A license with passages of a more
    general one is reported alone, unless the text also names the other.  Null
    and empty texts have none.  All other columns are kept; one already called
    ``name`` is replaced.
    """
    templates = documents.sparkSession.sparkContext.broadcast(Templates(notices, containment))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            texts, hashed, named = batch.column("text").to_pylist(), [], []
            for text in texts:
                words = words_of(text)
                hashed.append(shingles(words))
                named.append(named_licenses(text, words))
            found = [without_borrowed(a) | b for a, b in zip(templates.value.find(hashed), named)]
            exact = [sorted(x for x in f if not any(re.match(rf"{x}-\d", y) for y in f)) for f in found]
            yield with_array(batch, name, pa.array(exact, pa.list_(pa.string())))

    return map_batches(documents, run, with_field(documents.schema, name, T.ArrayType(T.StringType())))


def license_report(documents: DataFrame) -> DataFrame:
    """Per document: how many licenses it names, and which."""
    return find_licenses(documents.select("doc_id", "text")).select(
        "doc_id", F.size("licenses").cast("long").alias("n_licenses"), F.array_join("licenses", ",").alias("licenses")
    )

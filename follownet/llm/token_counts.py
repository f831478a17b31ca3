"""Exact token counts of documents of any length.

A huge text is encoded in chunks that overlap.  Within an overlap both chunks
give token boundaries with their offsets; the counts are spliced at one that
both share and that no neighbouring text can move.  Such a boundary lies where
white space follows another character outside a special string: the split
pattern never joins the two, looks only ahead, and so goes on alike from there
in either chunk.  When an overlap holds no such boundary it is widened, at
worst to the whole text.

Runs of very many blanks are cut out first: the pattern would give up on them,
and it is known to take each as one piece.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet.llm.batches import by_text_size, map_batches, with_array, with_field

#: The split pattern of the byte-level pre-tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = b" \t\n\r\x0b\x0c"
#: Long runs of what the pattern takes for white space.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def byte_alphabet() -> dict[str, int]:
    """The characters by which vocabulary files write the 256 bytes: printable ones as they are, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(definition: str) -> tiktoken.Encoding:
    """An encoder for the JSON definition of a byte-level BPE tokenizer.

    Raises ValueError for other kinds of tokenizer, whose splits this module
    makes no claim about.
    """
    spec = json.loads(definition)
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = not (spec.get("normalizer") or split.get("add_prefix_space") or model.get("dropout"))
    if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex", True) or not plain:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
    if any(c.isspace() for s in special for c in s) or any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") for t in spec.get("added_tokens", ())):
        raise ValueError("special tokens that hold or absorb white space are not supported")
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("only vocabularies numbered in the order of their merges are supported")
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Counter:
    """Counts tokens, in overlapping chunks where a text is longer than ``chunk`` characters."""

    def __init__(self, encoding: tiktoken.Encoding, chunk: int = 50_000, overlap: int = 200):
        if not 0 < overlap < chunk:
            raise ValueError("the overlap must be shorter than a chunk")
        self.encoding, self.chunk, self.overlap = encoding, chunk, overlap
        special = {encoding.encode(s, allowed_special="all")[0]: s.encode() for s in encoding.special_tokens_set}
        self.sizes = np.array(
            [len(special[i]) if i in special else len(encoding.decode_single_token_bytes(i)) if i in self._known() else 0 for i in range(encoding.n_vocab)]
        )

    def _known(self) -> set[int]:
        if not hasattr(self, "_ids"):
            self._ids = set(self.encoding._mergeable_ranks.values())
        return self._ids

    def ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())

    def ends(self, text: str) -> np.ndarray:
        """Byte offset at which each token of ``text`` ends."""
        return np.cumsum(self.sizes[self.ids(text)])

    def count(self, text: str) -> int:
        total = start = 0
        for run in LONG_BLANKS.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(tuple(self.encoding.special_tokens_set), end):
                end -= 1  # the last blank goes with what follows
            total += self.count_chunks(text[start : run.start()]) + len(self.encoding._encode_single_piece(text[run.start() : end]))
            start = end
        return total + self.count_chunks(text[start:])

    def count_chunks(self, text: str) -> int:
        if len(text) <= self.chunk:
            return len(self.ids(text))
        # start: where the current chunk begins; skipped: its tokens that an earlier chunk has counted.
        start, stop, total, skipped = 0, self.chunk, 0, 0
        ends = self.ends(text[:stop])
        while stop < len(text):
            overlap = self.overlap
            while True:
                begin = max(start, stop - overlap)
                following = min(len(text), begin + max(self.chunk, 2 * overlap))
                other = self.ends(text[begin:following])
                at = self.splice(text, start, begin, stop, ends, other)
                if at is not None and at[0] >= skipped:
                    total += at[0] - skipped
                    skipped = at[1]
                    break
                if begin == start:  # nothing in common: this longer chunk takes the place of the current one
                    break
                overlap *= 2
            start, stop, ends = begin, following, other
        return total + len(ends) - skipped

    def splice(self, text: str, start: int, begin: int, stop: int, ends: np.ndarray, other: np.ndarray) -> tuple[int, int] | None:
        """How many tokens of either chunk lie before the last boundary that both share and that is stable."""
        shared = text[begin:stop].encode()
        shift = len(text[start:begin].encode())
        common = np.intersect1d(ends[ends > shift] - shift, other[other < len(shared)], assume_unique=True)
        for p in common[::-1].tolist():
            if 0 < p < len(shared) and shared[p] in WHITE and shared[p - 1] < 128 and shared[p - 1] not in WHITE:
                return int(np.searchsorted(ends, p + shift)) + 1, int(np.searchsorted(other, p)) + 1
        return None


_loaded: dict[tuple, Counter] = {}  # kept between the tasks of a worker process


def count_tokens(
    documents: DataFrame, tokenizer_path: str, text: str = "text", count: str = "n_tokens", chunk: int = 50_000, overlap: int = 200
) -> DataFrame:
    """Add the number of tokens of each whole text, without begin or end tokens.

    Special strings inside a text count as one token each.  A null or empty
    text has none.  All other columns are kept; one already called ``count``
    is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    load_encoding(definition.value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = tokenizer_path, chunk, overlap
        if key not in _loaded:
            _loaded[key] = Counter(load_encoding(definition.value), chunk, overlap)
        for batch in by_text_size(batches, text):
            found = [_loaded[key].count(t) if t else 0 for t in batch.column(text).to_pylist()]
            yield with_array(batch, count, pa.array(found, pa.int64()))

    return map_batches(documents, run, with_field(documents.schema, count, T.LongType()))


def document_lengths(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more than ``limit`` tokens."""
    sized = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(sized, tokenizer_path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )

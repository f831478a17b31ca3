"""Byte-level BPE encoding and decoding of whole documents.

The merges are compiled into a finite-state transducer.  A token sequence is
the BPE encoding of its bytes exactly when each neighbouring pair of tokens
encodes to itself, so the last token is all the state that is needed.  The
machine reads ahead to the longest token that matches; this and the state
decide which tokens may come next.  These choices are worked out the first
time they are needed, longest first, and kept (lazy determinisation).  If the
bytes behind a choice allow no token, the next shorter one is taken.  The
table is dropped when it exceeds a bound, so memory stays bounded.

Text is first cut into the pieces of the usual split pattern (contractions,
letters, numbers, other signs, white space).  The cut points follow from the
classes of neighbouring characters, so they are found for whole blocks of
text with array operations.
"""

from __future__ import annotations

import base64
import codecs
import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet.llm.batches import by_text_size, map_batches, with_array, with_field

LETTER, NUMBER, OTHER, SPACE, EDGE = range(5)
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
SEGMENT = 1_000_000  # characters of one text handled at once
CACHED_PIECES = 200_000
MAX_MOVES = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def character_classes() -> np.ndarray:
    """The class of every code point, as the split pattern sees it."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(map(chr, (c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        for found in regex.finditer(pattern, every):
            # Letters, numbers and spaces never span the surrogate gap.
            table[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    return table


def piece_starts(codes: np.ndarray, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Positions at which a piece begins, for texts laid end to end.

    ``codes`` are code points and ``text_starts`` the positions of the first
    character of each (non-empty) text.
    """
    kind = classes[codes]
    before = np.empty_like(kind)
    before[1:] = kind[:-1]
    before[text_starts] = EDGE
    after = np.empty_like(kind)
    after[:-1] = kind[1:]
    after[-1] = EDGE
    after[text_starts[1:] - 1] = EDGE
    after_blank = np.zeros(len(codes), bool)
    after_blank[1:] = codes[:-1] == 32
    after_blank &= before == SPACE
    # A run of white space leaves its last character to the word that follows.
    starts = np.where(kind == SPACE, (before != SPACE) | (after < SPACE), (before != kind) & ~after_blank)
    marks = np.flatnonzero((codes == 39) & starts & (after == LETTER))
    if len(marks):
        second = codes[marks + 1]
        third = np.where(after[marks + 1] == LETTER, codes[np.minimum(marks + 2, len(codes) - 1)], 0)
        length = np.zeros(len(marks), np.int64)
        for ending in CONTRACTIONS:
            fits = second == ord(ending[0])
            if len(ending) == 2:
                fits &= third == ord(ending[1])
            length[fits] = len(ending)
        marks, length = marks[length > 0], length[length > 0]
        starts[marks + 1] = False
        last = marks + length
        starts[last[after[last] == LETTER] + 1] = True
    return np.flatnonzero(starts)


class Transducer:
    """Encodes one piece of text at a time to token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.reach: dict[bytes, int] = {}  # length of the longest token that begins with three given bytes
        for token in ranks:
            if len(token) > 2:
                self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        self.edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}
        self.moves: dict[int, tuple[tuple[int, int], ...]] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """BPE by definition up to the last two parts, for short strings: join the lowest-ranked pair, again and again."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], sys.maxsize), i) for i in range(len(parts) - 1))
            if rank == sys.maxsize:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, token: int, right: bool) -> list[tuple[bytes, int]]:
        """The parts that stood at one end of a token while it was merged, latest first.

        Each comes with the rank of the merge that ended it.  The list is
        empty if merging the token's bytes doesn't give the token.
        """
        found = self.edges.get((token, right))
        if found is None:
            part, ended, found = self.tokens[token], sys.maxsize, []
            while True:
                found.append((part, ended))
                if len(part) == 1:
                    break
                halves = self.merged(part)
                if len(halves) > 2:
                    found = []
                    break
                part, ended = halves[-right], self.ranks[part]
            self.edges[token, right] = found
        return found

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens, side by side, are the encoding of their bytes.

        Merges run in order of rank, so the parts that meet at the border at
        each moment are known.  The tokens stay apart unless a merge across
        the border comes before the merges that end its two parts; of equal
        ranks the left one goes first.
        """
        after = self.edge(right, False)
        if left < 0 or not after:
            return bool(after)
        before = self.edge(left, True)
        i, j = len(before) - 1, len(after) - 1
        while i >= 0 and j >= 0:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            across = self.ranks.get(a + b)
            if across is not None and across < a_ends and across <= b_ends:
                return False
            if a_ends <= b_ends:
                i -= 1
            if b_ends <= a_ends:
                j -= 1
        return True

    def choices(self, last: int, ahead: bytes) -> tuple[tuple[int, int], ...]:
        """Tokens with which ``ahead`` may begin after the token ``last``, and their lengths, longest first."""
        starts = [(self.ranks[ahead[:n]], n) for n in range(len(ahead), 0, -1) if ahead[:n] in self.ranks]
        return tuple((token, n) for token, n in starts if self.may_follow(last, token))

    def encode(self, piece: bytes) -> bytes:
        """Token ids of a piece, as packed 32-bit integers."""
        ranks, reach, moves, length = self.ranks, self.reach, self.moves, len(piece)
        whole = ranks.get(piece)
        if whole is not None:
            return array("i", (whole,)).tobytes()
        if len(moves) > MAX_MOVES:
            moves.clear()
        ids: list[int] = []
        taken: list[tuple] = []  # to return to: position, choices, and how many of them were tried
        dead: set[int] = set()  # the encoding up to a position is unique, so one that led nowhere never will
        at, last = 0, -1
        while at < length:
            end = at + reach.get(piece[at : at + 3], 2)
            while (longest := ranks.get(ahead := piece[at:end])) is None:
                end = at + len(ahead) - 1
            key = (last + 1) << 32 | longest
            choices = moves.get(key)
            if choices is None:
                choices = moves[key] = self.choices(last, ahead)
            tried = 0
            while True:
                while tried < len(choices) and at + choices[tried][1] in dead:
                    tried += 1
                if tried < len(choices):
                    break
                dead.add(at)
                at, choices, tried = taken.pop()
                ids.pop()
            taken.append((at, choices, tried + 1))
            last, size = choices[tried]
            ids.append(last)
            at += size
        return array("i", ids).tobytes()


class Encoder(dict):
    """Encodes texts; as a dict it remembers the ids of the pieces seen so far."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.classes = character_classes()
        self.older: dict[bytes, bytes] = {}  # pieces of the generation before, which come back if they are still in use

    def __missing__(self, piece: bytes) -> bytes:
        ids = self.older.get(piece) or self.transducer.encode(piece)
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        owners, parts = [], []
        for i, text in enumerate(texts):
            for part in segments(text):
                owners.append(i)
                parts.append(part)
        counts = np.zeros(len(texts), np.int64)
        found: list[bytes] = []
        first, size = 0, 0
        for i, part in enumerate(parts):
            size += len(part)
            if size >= SEGMENT or i == len(parts) - 1:
                ids, lengths = self._block(parts[first : i + 1])
                np.add.at(counts, owners[first : i + 1], lengths)
                found.append(ids)
                first, size = i + 1, 0
        return np.frombuffer(b"".join(found), np.int32), counts

    def _block(self, texts: list[str]) -> tuple[bytes, np.ndarray]:
        if len(self) > CACHED_PIECES:
            self.older = dict(self)
            self.clear()
        text = "".join(texts)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        text_starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])[:-1]]).astype(np.int64)
        starts = piece_starts(codes, text_starts, self.classes)
        data = text.encode()
        if len(data) == len(text):
            cuts = starts.tolist()
        else:  # bytes before each character
            widths = 1 + (codes > 0x7F).view(np.uint8) + (codes > 0x7FF).view(np.uint8) + (codes > 0xFFFF).view(np.uint8)
            cuts = (np.cumsum(widths, dtype=np.int64) - widths)[starts].tolist()
        pieces = [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)], strict=True)]
        ids = list(map(self.__getitem__, pieces))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return b"".join(ids), np.add.reduceat(lengths, np.searchsorted(starts, text_starts))


def segments(text: str) -> Iterator[str]:
    """Parts of a long text that can be encoded apart.

    A piece always begins where white space follows another character, and
    the split there depends on nothing before it.
    """
    start = 0
    while len(text) - start > SEGMENT:
        cut = re.compile(r"(?<=\S)\s").search(text, start + SEGMENT)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    if start < len(text):
        yield text[start:] if start else text


class StreamDecoder:
    """Turns ids back into text a block at a time.

    A token may end inside a character; the UTF-8 state machine keeps the
    open bytes until the next block completes them.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], final: bool = False) -> str:
        return self.machine.decode(b"".join(map(self.tokens.__getitem__, ids)), final)


def decode_ids(ids: np.ndarray, tokens: list[bytes], block: int = 65_536) -> str:
    decoder = StreamDecoder(tokens)
    return "".join(decoder.feed(ids[i : i + block].tolist(), i + block >= len(ids)) for i in range(0, len(ids), block))


_loaded: dict[str, Encoder] = {}  # one encoder per worker process and vocabulary, kept between tasks


def encode(documents: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array column, without special tokens.

    A null or empty text has no ids.  All other columns are kept; one that is
    already called ``ids`` is replaced.  The rank file is read here and sent
    to the workers, which need no copy of it.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks_path not in _loaded:
            _loaded[ranks_path] = Encoder(ranks.value)
        encoder = _loaded[ranks_path]
        for batch in by_text_size(batches, text):
            found, counts = encoder.encode([t or "" for t in batch.column(text).to_pylist()])
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield with_array(batch, ids, pa.ListArray.from_arrays(pa.array(offsets), pa.array(found)))

    return map_batches(documents, run, with_field(documents.schema, ids, T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for.  Null ids give an empty text; bytes that are no UTF-8 give U+FFFD."""
    ranks = read_ranks(ranks_path)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    tokens = encoded.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(ids)
            for start in range(0, len(column), 512):
                part = batch.slice(start, 512)
                texts = [
                    decode_ids(row.values.to_numpy(zero_copy_only=False), tokens.value) if row.is_valid else ""
                    for row in part.column(ids)
                ]
                yield with_array(part, text, pa.array(texts, pa.string()))

    return map_batches(encoded, run, with_field(encoded.schema, text, T.StringType()))


def round_trip(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens, digest of its ids and digest of the text decoded from them."""
    encoded = encode(documents.select("doc_id", "text"), ranks_path).drop("text")
    return decode(encoded, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

"""Credentials left in texts: known shapes, and strings that no surrounding text explains.

Three patterns find secrets by their shape.  Other long strings near a word such
as "key" or "credential" are judged by compression.  The text on both sides of the string is compressed with and
without it, with a zstandard dictionary of common identifiers; the bytes that
the string adds are its novelty.  Names, paths and repeated values add a part
of their length, random secrets all of it.

Every text is judged by itself, so the scan needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet.llm.batches import by_text_size, map_batches, with_array, with_field

#: Kind, pattern over lower-cased or original bytes, group whose length counts, least length.
SHAPES = [
    ("assign", True, re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""), 1, 6),
    ("access", False, re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", False, re.compile(rb"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
]
KINDS = ["assign", "access", "hex", "novel"]

#: Words that make a string near them worth a look.
SENSITIVE = re.compile(rb"secret|token|passw|passphrase|credential|private|api.?key|access.?key|auth|bearer|signature|session|cookie|\bkey\b|\bpwd\b")
CANDIDATE = re.compile(rb"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{16,}")
REACH = 60  # bytes before a candidate in which a sensitive word counts
AROUND = 500  # bytes on either side that a candidate is measured against

#: Names that are common in code and configuration.
IDENTIFIERS = """
access account address algorithm android apache application archive argument array async attribute authentication authorization
backup base64 binary boolean browser buffer bucket build cache callback certificate channel charset checksum class client cluster
column command commit component config configuration connection console const container content context controller cookie
counter create credential database datetime debug default delete dependency deploy description development directory document domain
download element email enable encoding endpoint engine environment error example exception execute export extension factory
false feature field file filename filter firebase folder format framework function gateway generate github global google handler
header hostname https image import index initialize input instance integer interface internal javascript kubernetes language
length library license localhost location logger manager master message metadata method middleware migration model module
network number object operation option output package parameter parser password pattern payload permission pipeline platform
plugin policy postgres prefix private process production profile project property protocol provider proxy public python query
queue record redirect register release remote repository request resource response result return route runtime sample schedule
schema script secret security select sequence server service session settings signature socket source staging standard status
storage stream string subscription suffix system table target template terminal test thread timeout timestamp token transaction
update upload username utils validate value variable version webhook widget window worker workspace
0123456789 2019-01-01 2020-01-01 2021-01-01 2022-01-01 2023-01-01 2024-01-01 2025-01-01 2026-01-01 T00:00:00Z
.com .org .net .json .yaml .html .conf .log .txt .py .js http:// https://www. /usr/local/bin/ /var/lib/ /home/user/
""".encode()


PRIMER = zstandard.ZstdCompressionDict(IDENTIFIERS.upper() + IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def novelty(text: bytes, start: int, end: int, compressor: zstandard.ZstdCompressor) -> float:
    """The bytes that a string adds to its compressed surroundings, as a share of its own."""
    around = text[max(0, start - AROUND) : start] + text[end : end + AROUND] + b" "
    return (len(compressor.compress(around + text[start:end])) - len(compressor.compress(around))) / (end - start)


def find_spans(text: str, least_novelty: float = 0.95) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of every secret, ordered, in code points; ``kind`` counts in ``KINDS``."""
    data = text.encode(errors="surrogatepass")
    lower = data.lower()  # ASCII letters only, so offsets stay
    found = []
    for kind, (_, fold, pattern, group, least) in enumerate(SHAPES):
        for m in pattern.finditer(lower if fold else data):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), kind, m.end()))
    if SENSITIVE.search(lower):
        compressor = zstandard.ZstdCompressor(level=9, dict_data=PRIMER, write_content_size=False, write_dict_id=False)
        known = sorted((start, end) for start, _, end in found)
        at = reach = 0  # next known span, and the furthest end of those that begin before the candidate's end
        for m in CANDIDATE.finditer(data):
            while at < len(known) and known[at][0] < m.end():
                reach = max(reach, known[at][1])
                at += 1
            if reach <= m.start() and SENSITIVE.search(lower, max(0, m.start() - REACH), m.start()) and novelty(data, m.start(), m.end(), compressor) >= least_novelty:
                found.append((m.start(), len(SHAPES), m.end()))
    found.sort()
    if len(data) == len(text):
        return found
    points, last, seen = {}, 0, 0  # byte offset -> code points before it
    for offset in sorted({o for start, _, end in found for o in (start, end)}):
        seen += len(data[last:offset].decode(errors="surrogatepass"))
        points[offset], last = seen, offset
    return [(points[start], kind, points[end]) for start, kind, end in found]


def find_secrets(documents: DataFrame, text: str = "text", secrets: str = "secrets", least_novelty: float = 0.95) -> DataFrame:
    """Add an array of ``kind, start, end`` with the secrets of each whole text, in order.

    Offsets count code points; ``end`` is exclusive.  The kinds are ``assign``
    (a value given to a name such as "password"), ``access`` (cloud access
    keys), ``hex`` (long hexadecimal strings) and ``novel`` (found by
    compression, apart from all others).  Spans of different kinds may overlap.
    A null or empty text has none.  All rows and their other columns are kept;
    a column already called ``secrets`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_of = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in by_text_size(batches, text):
            found = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(t, least_novelty)] if t else []
                for t in batch.column(text).to_pylist()
            ]
            yield with_array(batch, secrets, pa.array(found, pa.list_(kind_of)))

    return map_batches(documents, run, with_field(documents.schema, secrets, T._parse_datatype_string("array<struct<kind:string,start:bigint,end:bigint>>")))


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: secrets of each known shape, a digest of their places, and the places of all secrets."""
    found = find_secrets(documents.select("doc_id", "text")).drop("text")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    shaped = F.filter("secrets", lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in ("assign", "access", "hex")),
        F.sha2(F.array_join(F.transform(shaped, place), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", place), ",").alias("spans"),
        count("novel"),
    )

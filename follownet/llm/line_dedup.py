"""Removal of lines that many documents share.

Only hashes, document ids and positions travel, never text.  They are range
partitioned with a secondary sort by document and position, so the copies of
a line stream past in order and are counted, with their first occurrence,
before anything is shuffled by line.  A line found everywhere thus costs one
row per range.  The decisions come back as a sparse bitmap per document: one
64-bit word for each run of 64 lines in which a line goes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from follownet.session import partition_count

BLANKS = " \t\n\r\x0b\x0c"
SPREAD = 16  # parts into which the occurrences of a shared line are dealt when decisions are sent back


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without blanks at its ends, ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def text_print(text: Column) -> Column:
    """Tells rows that share a document id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def drop_bitmaps(documents: DataFrame, min_documents: int = 10, min_length: int = 1, keep_first: bool = False) -> DataFrame:
    """``doc_id, text_print, bits``: which lines of each document go.

    A line goes if its key has ``min_length`` characters or more and is found
    in ``min_documents`` documents or more; with ``keep_first`` its first
    occurrence by document and position stays.  Bit i of the word n stands for
    line 64 n + i.  Documents that lose nothing have no row.
    """
    keyed = documents.select(
        "doc_id", text_print(F.col("text")).alias("text_print"), F.transform(lines_of(F.col("text")), line_key).alias("keys")
    )
    occurrences = (
        keyed.select("doc_id", "text_print", F.posexplode("keys").alias("position", "key"))
        .where(F.char_length("key") >= min_length)
        .select("doc_id", "text_print", "position", F.xxhash64("key").alias("line"), F.hash("key").alias("check"))
    )
    n = partition_count(documents.sparkSession)
    counted = (
        occurrences.select("line", "check", "doc_id", "text_print", "position")
        .repartitionByRange(n, "line", "check", "doc_id", "text_print", "position")
        .sortWithinPartitions("line", "check", "doc_id", "text_print", "position")
        .groupBy("line", "check", "doc_id", "text_print")
        .agg(F.min("position").alias("position"))
        .groupBy("line", "check")
        .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc_id", "text_print", "position")).alias("first"))
        .where(F.col("documents") >= min_documents)
    )
    shared = counted.select("line", "check", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    found = occurrences.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_print"), F.lit(SPREAD)).cast("int")).join(
        shared, ["line", "check", "part"]
    )
    if keep_first:
        found = found.where(~F.struct("doc_id", "text_print", "position").eqNullSafe(F.col("first")))
    return (
        found.groupBy("doc_id", "text_print", F.expr("position div 64").cast("int").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, position % 64))").alias("bits"))
        .groupBy("doc_id", "text_print")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"))
    )


def drop_shared_lines(documents: DataFrame, **rule) -> DataFrame:
    """The documents without shared lines, with ``n_lines`` (before) and ``n_dropped`` added.

    Takes the arguments of :func:`drop_bitmaps`.  All rows and their other
    columns are kept; a null text becomes an empty one.  Columns already
    called ``n_lines`` or ``n_dropped`` are replaced.
    """
    bitmaps = drop_bitmaps(documents.select("doc_id", "text"), **rule).select(
        F.col("doc_id").alias("__id"), F.col("text_print").alias("__print"), F.col("bits").alias("__bits")
    )
    marked = documents.join(
        bitmaps, documents["doc_id"].eqNullSafe(F.col("__id")) & (text_print(documents["text"]) == F.col("__print")), "left"
    )
    lines = lines_of(F.col("text"))

    def stays(_: Column, i: Column) -> Column:
        word = F.coalesce(F.element_at("__bits", F.floor(i / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(word, i % 64) == 0

    kept = F.when(F.col("__bits").isNull(), lines).otherwise(F.filter(lines, stays))
    columns = [F.array_join(F.col("__kept"), "\n").alias(c) if c == "text" else F.col(c) for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return marked.withColumn("__kept", kept).select(
        *columns,
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size("__kept")).cast("long").alias("n_dropped"),
    )


def line_report(documents: DataFrame) -> DataFrame:
    """Per document: its lines, how many of them ten or more documents share, and a digest of the rest."""
    return drop_shared_lines(documents.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )

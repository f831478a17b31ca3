"""How document filters interact: what each one removes, in every order in which they can be applied.

Documents are first counted by the set of filters that they fail.  These few
cells tell all there is to know: each cell folds over the array of all orders,
a constant that Spark broadcasts with its tasks, and gives one weighted struct
per order and step.  The structs are then merged by elementwise sums.
"""

from __future__ import annotations

import string
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from follownet.session import new_run_folder, write_and_reload

BLANKS = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"  # four tests of a text by itself, then the test for copies


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """The conditions under which a text fails a filter that looks at it alone."""
    capitals = F.octet_length(text) - F.octet_length(F.translate(text, string.ascii_uppercase, ""))
    return {
        "A": F.size(words) < 100,  # short
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),  # repetitive
        "C": 100 * capitals.cast("long") > 10 * F.char_length(text),  # shouting
        "D": text.rlike("[#$%&*|]"),  # markup or code
    }


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, documents, good, toxic``: documents of each language by the filters they fail.

    ``failed`` holds the letters of those filters.  A null text counts as an
    empty one, a null language as the empty string.  A copy fails ``E`` if a
    smaller id has the same text, whatever its language; rows without an id
    are neither copies nor originals.  A document with several labels is good
    or toxic if one of them says so.
    """
    text, words = F.coalesce("text", F.lit("")), F.array_remove(F.split("__text", BLANKS), "")
    read = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("__text")).withColumn("__words", words)
    letters = [F.when(fails, letter).otherwise("") for letter, fails in text_failures(F.col("__text"), F.col("__words")).items()]
    marked, _ = write_and_reload(
        read.select("doc_id", "part", F.concat(*letters).alias("failed"), F.unhex(F.sha2("__text", 256)).alias("print")),
        f"{new_run_folder(documents.sparkSession, 'filters')}/marked",
    )
    rows = marked.groupBy("doc_id", "part", "failed", "print").agg(F.count(F.lit(1)).alias("rows"))
    originals = marked.groupBy("print").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copied = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return (
        rows.join(originals, ["print", "doc_id"], "left")
        .join(known, "doc_id", "left")
        .groupBy("part", F.concat("failed", F.when(copied, "E").otherwise("")).alias("failed"))
        .agg(
            F.sum("rows").alias("documents"),
            F.sum(F.when(F.col("good"), F.col("rows")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("rows")).otherwise(0)).alias("toxic"),
        )
    )


def fold_orders(filters: str) -> Column:
    """For one cell, a struct for each order of the filters and each step of it."""
    steps = F.sequence(F.lit(1), F.lit(len(filters)))

    def fails(order: Column, step: Column) -> Column:
        return F.contains(F.col("failed"), F.substr(order, step, F.lit(1)))

    def removal(order: Column) -> Column:
        first = F.aggregate(steps, F.lit(0), lambda at, step: F.when((at == 0) & fails(order, step), step).otherwise(at))
        return F.struct(order.alias("order"), first.alias("at"))

    def outcome(removed: Column, step: Column) -> Column:
        order, at = removed["order"], removed["at"]
        count = lambda condition, weight="documents": F.when(condition, F.col(weight)).otherwise(0)
        return F.struct(
            order.alias("filter_order"),
            step.alias("step"),
            count((at == 0) | (at > step)).alias("kept"),
            count(at == step).alias("removed"),
            count(fails(order, step) & (at < step)).alias("redundant"),
            count(F.col("failed") == F.substr(order, step, F.lit(1))).alias("unique_fails"),
            count(at == step, "good").alias("good_lost"),
            count(at == step, "toxic").alias("toxic_lost"),
        )

    orders = F.lit(["".join(order) for order in permutations(filters)])
    return F.flatten(F.transform(F.transform(orders, removal), lambda removed: F.transform(steps, lambda step: outcome(removed, step))))


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step of that order.

    ``cells`` is as :func:`failed_filters` returns it.  ``kept`` and ``removed``
    count documents after and at the step; ``redundant`` ones fail its filter
    but are gone already; ``unique_fails`` fail no other filter.  ``shapley``
    sums what the step's filter removes over all orders: divided by their
    number, it is the filter's fair share of all removals.
    """
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    merged = (
        cells.select("part", F.inline(fold_orders(filters)))
        .groupBy("part", "filter_order", "step")
        .agg(*(F.sum(c).alias(c) for c in counts))
    )
    own = merged.groupBy("part", F.expr("substr(filter_order, step, 1)").alias("filter")).agg(F.sum("removed").alias("shapley"))
    return (
        merged.withColumn("filter", F.expr("substr(filter_order, step, 1)"))
        .join(own, ["part", "filter"])
        .select("part", "filter_order", "step", *counts, "shapley", "filter")
    )


def filter_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of all five filters for each language.  An empty table gives no rows."""
    return audit_orders(failed_filters(documents, labels))

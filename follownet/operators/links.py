"""Links of a graph, stored once for the many rounds of an iterative operator.

A round joins a few changed vertices to their links.  The links lie hash
partitioned and sorted by source, so only those vertices are shuffled and sorted.  A source with more
links than a partition should hold is dealt over several, and rows that join it
are sent to each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.session import new_run_folder, partition_count, write_and_reload

LARGEST = 1_000_000  # links of one source in one partition
SMALLEST = 100_000  # links that are worth a partition of their own


class StoredLinks:
    """Distinct links of ``edges`` without self-loops, with their other columns dropped."""

    def __init__(self, edges: DataFrame, largest: int | None = None, size: int | None = None):
        """``size``, if known, is the number of edges: few need few partitions."""
        largest = largest or LARGEST
        spark = edges.sparkSession
        n = partition_count(spark)
        if size is not None:
            n = min(n, size // SMALLEST + 1)
        # The repartition and the de-duplication share one shuffle.
        self.table = edges.where("src != dst").select("src", "dst").repartition(n, "src").dropDuplicates(["src", "dst"]).sortWithinPartitions("src").persist()
        parts = F.ceil(F.count(F.lit(1)) / largest).cast("int")
        popular, count = write_and_reload(  # at most one row for ``largest`` links
            self.table.groupBy("src").agg(parts.alias("parts")).where("parts > 1"), f"{new_run_folder(spark, 'links')}/popular"
        )
        self.popular = F.broadcast(popular) if count else None
        if count:
            part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int")
            dealt = self.table.join(self.popular, "src", "left").select("src", part.alias("part"), "dst").repartition(n, "src", "part").sortWithinPartitions("src", "part").persist()
            dealt.count()
            self.table.unpersist()
            self.table = dealt

    def follow(self, rows: DataFrame, wide: bool = False) -> DataFrame:
        """Each row with a ``vertex``, joined to every link ``src, dst`` that starts there.

        ``wide`` rows are never broadcast: sketches may take a hundred times
        the memory that their compressed size suggests.
        """
        if self.popular is None:
            rows = rows.hint("merge") if wide else rows
            return rows.join(self.table, rows["vertex"] == self.table["src"])
        copies = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
        sent = rows.join(self.popular.withColumnRenamed("src", "vertex"), "vertex", "left").withColumn("part", copies).drop("parts")
        sent = sent.hint("merge") if wide else sent
        return sent.join(self.table, (sent["vertex"] == self.table["src"]) & (sent["part"] == self.table["part"])).drop("part")

    def release(self) -> None:
        self.table.unpersist()


def both_ways(edges: DataFrame) -> DataFrame:
    """Every edge and its reverse."""
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))

"""Session construction and the shared folder used to cut lineage.

Iterative algorithms (search rounds, rank rounds, label propagation) cut
their plan every round, either with ``DataFrame.checkpoint`` or by writing a
table.  Both must land in storage that survives losing an executor, so the
folder comes from the session's ``spark.checkpoint.dir`` setting; nothing
here invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Settings applied by build_session; each favours runtime re-planning (AQE),
# skew splitting and partial aggregation over hand-set partition counts.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "follownet",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    On a cluster, leave ``master`` unset and let the launcher decide; the
    cluster's ``spark.checkpoint.dir`` must name shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which must be on shared storage.

    Reads ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``) and never falls back to a local
    temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current is None and configured:
        spark.sparkContext.setCheckpointDir(configured)
        current = spark.sparkContext.getCheckpointDir()
    if current is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
            "to cut lineage. Set it on the cluster or with SparkContext.setCheckpointDir."
        )
    return configured or current


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_folder(spark).rstrip('/')}/follownet-runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Reliable checkpoints survive executor loss, unlike local checkpoints; the
    result keeps the partitioning of ``df``'s physical plan.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_reload(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` as Parquet to ``path`` and return it re-read with its row count.

    One job computes and writes the rows; the count comes from an
    observation on that job.  The re-read table carries real file sizes, so
    later joins are planned from measured, not estimated, statistics.
    """
    observation = Observation()
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = int(observation.get.get("rows", 0))
    return df.sparkSession.read.parquet(path), rows


def partition_count(spark: SparkSession) -> int:
    """The shuffle partition count, used when a table is pre-partitioned once."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

"""A job that learns to predict new follows and tests itself on the follow log."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import prediction
from follownet.operators.edges import vertices
from follownet.operators.history import usable_events
from follownet.session import new_run_folder, write_and_reload
from follownet.sources.tables import load_edges, read_table


def run_follow_prediction(edges: DataFrame, log: DataFrame, out: str) -> DataFrame:
    """Fit on ``edges`` alone, then score the new follows of ``log`` and as many that did not happen.

    Writes the model to ``out/model``, the scored pairs to ``out/scored`` and
    their quality to ``out/quality``; a rerun replaces all three.
    """
    out = out.rstrip("/")
    known, _ = write_and_reload(edges.select("src", "dst").distinct(), f"{out}/known")
    prediction.fit_follow_model(known).write().overwrite().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")  # the stored model, without its training summary, can be sent to tasks

    accounts = vertices(known)
    ends = [accounts.withColumnRenamed("vertex", end) for end in ("src", "dst")]
    follows = usable_events(log).where("follows and src != dst").select("src", "dst").distinct()
    new, _ = write_and_reload(
        follows.join(known, ["src", "dst"], "left_anti").join(ends[0], "src", "left_semi").join(ends[1], "dst", "left_semi"), f"{out}/new"
    )
    others = prediction.other_accounts(new, known.unionByName(log.select("src", "dst")), accounts)
    pairs = new.withColumn("followed", F.lit(True)).unionByName(others.withColumn("followed", F.lit(False)))
    scored, _ = write_and_reload(prediction.predict_follows(model, pairs, known), f"{out}/scored")
    write_and_reload(prediction.ranking_quality(scored), f"{out}/quality")
    return scored


def follow_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    """New follows of the log and random pairs, scored by a model that never saw the log."""
    return run_follow_prediction(load_edges(spark, folder), read_table(spark, folder, "follow_log"), new_run_folder(spark, "follow-prediction"))

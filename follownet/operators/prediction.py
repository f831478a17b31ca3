"""Predicting who will follow whom, learned from the follow graph as it stands.

Known follows are the positive examples; for each of them a random account that
the follower does not follow is the negative one.  The signals of a pair never
count the pair itself, so a known follow looks as it did before it happened.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.operators.edges import vertices
from follownet.operators.numbering import number_rows
from follownet.session import new_run_folder, write_and_reload

TRAINING_PAIRS = 2_000_000  # known follows to learn from: far more than five weights need
SIGNALS = ["followers", "following", "follows_back", "both_popular"]
BLOCK = 10_000


def other_accounts(pairs: DataFrame, taken: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each of the distinct ``pairs`` one more ``src, dst`` with the same ``src`` and a random ``dst``.

    The new pairs are distinct, none lies in ``taken``, and none joins an account
    to itself.  Only where an account has no such partner left are there fewer.
    Each pair draws for itself, again if its draw is no use.  Accounts that
    leave less than half of all others to draw from get theirs from the list
    of those left.
    """
    spark = pairs.sparkSession
    folder = new_run_folder(spark, "other-accounts")
    numbered, n = number_rows(accounts.select("vertex"), f"{folder}/accounts")
    taken, _ = write_and_reload(taken.select("src", "dst").distinct(), f"{folder}/taken")
    wanted = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("wanted"))
    known = taken.groupBy("src").agg(F.count(F.lit(1)).alias("known"))
    crowded = wanted.join(known, "src", "left").where(F.col("wanted") + F.coalesce("known", F.lit(0)) + 1 > n / 2)
    crowded, crowded_count = write_and_reload(crowded.select("src", "wanted"), f"{folder}/crowded")

    chosen = []
    if crowded_count:
        block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit((n - 1) // BLOCK).cast("long"))).alias("block")
        number = F.explode(F.sequence(F.col("block") * BLOCK, (F.col("block") + 1) * BLOCK - 1)).alias("number")
        everyone = crowded.select("src", "wanted", block).select("src", "wanted", number)
        left = everyone.join(numbered, "number").withColumnRenamed("vertex", "dst").where("src != dst").join(taken, ["src", "dst"], "left_anti")
        place = F.row_number().over(Window.partitionBy("src").orderBy(F.xxhash64("src", "dst"), "dst"))
        chosen.append(write_and_reload(left.withColumn("place", place).where("place <= wanted").select("src", "dst"), f"{folder}/left")[0])
    waiting, count = write_and_reload(pairs.select("src", F.col("dst").alias("for")).join(crowded, "src", "left_anti"), f"{folder}/waiting-0")
    attempt = 0
    while count:
        attempt += 1
        draw = F.pmod(F.xxhash64("src", "for", F.lit(attempt)), F.lit(n)).alias("number")
        drawn = waiting.select("src", "for", draw).join(numbered, "number").withColumnRenamed("vertex", "dst").where("src != dst")
        for earlier in (taken, *chosen):
            drawn = drawn.join(earlier.select("src", "dst"), ["src", "dst"], "left_anti")
        found, _ = write_and_reload(drawn.groupBy("src", "dst").agg(F.min("for").alias("for")), f"{folder}/found-{attempt}")
        chosen.append(found)
        waiting, count = write_and_reload(waiting.join(found.select("src", "for"), ["src", "for"], "left_anti"), f"{folder}/waiting-{attempt}")
    result = spark.createDataFrame([], "src long, dst long")
    for part in chosen:
        result = result.unionByName(part.select("src", "dst"))
    return result


def with_signals(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """``pairs`` with what the distinct follows ``known`` say about each, the pair itself left out."""
    followers = known.groupBy("dst").agg(F.count(F.lit(1)).alias("n_followers"))
    following = known.groupBy("src").agg(F.count(F.lit(1)).alias("n_following"))
    size = lambda count: F.log1p(F.coalesce(count, F.lit(0)).cast("double"))
    own = F.col("is_known").isNotNull().cast("long")
    return (
        pairs.join(known.withColumn("is_known", F.lit(True)), ["src", "dst"], "left")
        .join(known.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1.0).alias("back")), ["src", "dst"], "left")
        .join(followers, "dst", "left")
        .join(following.withColumnsRenamed({"src": "dst", "n_following": "dst_following"}), "dst", "left")
        .join(following, "src", "left")
        .withColumns({
            "followers": size(F.col("n_followers") - own),
            "following": size(F.col("dst_following")),
            "follows_back": F.coalesce("back", F.lit(0.0)),
            "both_popular": size(F.col("n_followers") - own) * size(F.col("n_following") - own),
        })
        .select(*pairs.columns, *SIGNALS)
    )


def fit_follow_model(known: DataFrame, training_pairs: int = TRAINING_PAIRS) -> PipelineModel:
    """A model of the distinct follows ``known``; learns from about ``training_pairs`` of them, drawn by hash."""
    folder = new_run_folder(known.sparkSession, "follow-model")
    share = min(1.0, training_pairs / max(1, known.count()))
    sample = known.where("src != dst").where(F.pmod(F.xxhash64("src", "dst", F.lit("train")), F.lit(1_000_000)) < share * 1_000_000)
    sample, _ = write_and_reload(sample, f"{folder}/sample")
    others = other_accounts(sample, known, vertices(known))
    examples = sample.withColumn("label", F.lit(1.0)).unionByName(others.withColumn("label", F.lit(0.0)))
    examples, _ = write_and_reload(with_signals(examples, known), f"{folder}/examples")
    steps = [
        VectorAssembler(inputCols=SIGNALS, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="signals"),
        LogisticRegression(featuresCol="signals", labelCol="label", regParam=1e-4),
    ]
    return Pipeline(stages=steps).fit(examples)


def predict_follows(model: PipelineModel, pairs: DataFrame, known: DataFrame) -> DataFrame:
    """``pairs`` with ``score``, the chance of a follow as the model sees it: 0 to 1."""
    scored = model.transform(with_signals(pairs, known))
    return scored.select(*pairs.columns, vector_to_array("probability")[1].alias("score"))


def ranking_quality(scored: DataFrame) -> DataFrame:
    """One row: how often a random follow that happened outscores a random one that did not, ties counting half."""
    if scored.isEmpty():
        return scored.sparkSession.createDataFrame([(0, None)], "pairs long, quality double")
    labelled = scored.select("score", F.col("followed").cast("double").alias("label"))
    area = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(labelled)
    return scored.agg(F.count(F.lit(1)).alias("pairs")).withColumn("quality", F.lit(float(area)))

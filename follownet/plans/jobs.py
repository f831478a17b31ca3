"""Entry-point jobs: read inputs, write every intermediate table, resume after failure.

Each ``run_*`` function takes its inputs as DataFrames and an output folder
it owns; reruns with the same folder continue from the last complete round
(or add nothing new) instead of starting over.  The ``(spark, folder)``
functions run a job over the stored tables into a fresh folder under the
session's shared checkpoint folder and return its main result.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet import storage
from follownet.operators import clustering, compact_ids, motifs, paths, ranking, reach
from follownet.operators import edges as edge_ops
from follownet.session import new_run_folder
from follownet.sources import adjacency, edge_files, sinks
from follownet.sources.tables import load_centroids, load_edges, read_table


def append_new(df: DataFrame, path: str, key: str) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at ``path``.

    Only stored rows count, not completion markers: a write that was cut off
    is completed, and clusters that write no markers lose nothing.
    """
    spark = df.sparkSession
    if storage.exists(spark, path):
        df = df.join(spark.read.schema(df.schema).parquet(path).select(key), key, "left_anti")
    df.write.mode("append").parquet(path)


# ------------------------------------------------------------ edge file ingest


def run_edge_file_ingest(lines: DataFrame, out: str) -> DataFrame:
    """Load edge-file lines into ``out/edges`` and quarantine the rest in ``out/quarantine``.

    Keyed by line id, so a rerun on the same lines adds no duplicate rows.
    """
    parsed = edge_files.parse_edge_lines(lines).persist()
    try:
        accepted = parsed.where(F.col("reason").isNull()).select("line_id", "file_name", "src", "dst")
        rejected = parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason")
        append_new(accepted, f"{out}/edges", "line_id")
        append_new(rejected, f"{out}/quarantine", "line_id")
    finally:
        parsed.unpersist()
    return lines.sparkSession.read.parquet(f"{out}/edges")


def edge_file_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed edges loaded from the stored edge-file lines, with rejects quarantined."""
    return run_edge_file_ingest(read_table(spark, folder, "edge_lines"), new_run_folder(spark, "edge-ingest"))


# ------------------------------------------------------------ adjacency ingest


@dataclass
class AdjacencyIngestReport:
    edges: int
    rejected_lines: int
    skipped_items: int


def run_adjacency_ingest(lines: DataFrame, out: str) -> tuple[DataFrame, AdjacencyIngestReport]:
    """Edges from adjacency lines into ``out/edges``, unusable lines into ``out/quarantine``.

    The number of skipped list items is counted and written to ``out/report``.
    Each run rewrites its tables, so reruns give the same tables.
    """
    spark = lines.sparkSession
    items = adjacency.adjacency_items(lines, keep=["line_id"]).persist()
    try:
        items.where(F.col("dst").isNotNull()).select("line_id", "src", "dst").write.mode("overwrite").parquet(f"{out}/edges")
        adjacency.adjacency_rejects(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
        skipped = items.where(F.col("dst").isNull()).count()
    finally:
        items.unpersist()
    edges = spark.read.parquet(f"{out}/edges")
    report = AdjacencyIngestReport(edges.count(), spark.read.parquet(f"{out}/quarantine").count(), skipped)
    spark.createDataFrame([(report.edges, report.rejected_lines, report.skipped_items)],
                          "edges long, rejected_lines long, skipped_items long").write.mode("overwrite").json(f"{out}/report")
    return edges, report


def adjacency_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed edges from the stored adjacency lines, with unusable lines quarantined."""
    edges, _ = run_adjacency_ingest(read_table(spark, folder, "adjacency_lines"), new_run_folder(spark, "adjacency-ingest"))
    return edges


# ------------------------------------------------------------ follower k-means

COUNT_SCHEMA = T.StructType([T.StructField("vertex", T.LongType()), T.StructField("followers", T.LongType())])
ROUND_SCHEMA = T.StructType([
    T.StructField("previous", T.LongType()),
    T.StructField("centroid", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("sse", T.DecimalType(38, 0)),
])


@dataclass
class KMeansJobResult:
    centroids: DataFrame  # centroid, size of the last round
    min_followers: int | None
    max_followers: int | None
    result: clustering.KMeansResult


def _round_record(spark: SparkSession, folder: str, iteration: int, previous: list[int]) -> clustering.Round:
    rows = sinks.read_delimited(spark, f"{folder}/round={iteration}", schema=ROUND_SCHEMA).collect()
    moves = {int(r.previous): int(r.centroid) for r in rows}
    sizes = {int(r.centroid): int(r.size) for r in rows}
    errors = {int(r.centroid): int(r.sse) for r in rows}
    moved = sum(1 for p, c in moves.items() if p != c)
    return clustering.Round(iteration, previous, sorted(sizes), moves, sizes, sum(errors.values()), moved, errors)


def run_follower_kmeans(
    lines: DataFrame, centroids: DataFrame, out: str, max_iter: int = 10
) -> KMeansJobResult:
    """Follower counts from edge-file lines, then k-means seeded from the centroid table.

    Writes ``out/counts`` (vertex,followers), ``out/range``, one centroid file
    ``out/centroids/round=i`` (``centroid,0`` lines) and one round record
    ``out/rounds/round=i`` per round.  A rerun resumes after the last round
    whose record is complete.
    """
    spark = lines.sparkSession
    counts_path = f"{out}/counts"
    if not storage.is_complete(spark, counts_path):
        counts = edge_ops.follower_counts(edge_files.edges_from_lines(lines))
        sinks.write_delimited(counts, counts_path, mode="overwrite")
    counts = sinks.read_delimited(spark, counts_path, schema=COUNT_SCHEMA)
    span = edge_ops.follower_count_range(counts).first()
    if not storage.is_complete(spark, f"{out}/range"):
        spark.createDataFrame([tuple(span)], "min_followers long, max_followers long").write.mode("overwrite").json(f"{out}/range")

    seeds = clustering.collect_centroids(centroids)
    resume: list[clustering.Round] = []
    previous = seeds
    for iteration in storage.numbered_children(spark, f"{out}/rounds", "round="):
        if iteration != len(resume) + 1:
            break
        record = _round_record(spark, f"{out}/rounds", iteration, previous)
        resume.append(record)
        previous = record.centroids

    def save(current: clustering.Round) -> None:
        rows = [
            (prev, new, current.sizes[new], Decimal(current.errors[new])) for prev, new in sorted(current.moves.items())
        ]
        sinks.write_single_csv(
            spark.createDataFrame([(c, 0) for c in current.centroids], "centroid long, unused long"),
            f"{out}/centroids/round={current.iteration}",
            mode="overwrite",
        )
        sinks.write_single_csv(spark.createDataFrame(rows, ROUND_SCHEMA), f"{out}/rounds/round={current.iteration}", mode="overwrite")

    histogram = edge_ops.follower_count_histogram(counts)
    result = clustering.kmeans(histogram, seeds, max_iter, resume=resume, on_round=save)
    rows = sorted(result.last.sizes.items()) if result.rounds else []
    final = spark.createDataFrame(rows, "centroid bigint, size bigint")
    return KMeansJobResult(final, span[0], span[1], result)


def follower_kmeans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final clusters of follower counts read from edge-file lines, seeded from the centroid table."""
    job = run_follower_kmeans(
        read_table(spark, folder, "edge_lines"), load_centroids(spark, folder), new_run_folder(spark, "follower-kmeans")
    )
    return job.centroids


# ------------------------------------------------------------ two-hop closure


def run_two_hop_closure(lines: DataFrame, out: str, max_id: int = 100) -> DataFrame:
    """Write all two-hop paths, those with both ends at most ``max_id``, and the closed paths."""
    spark = lines.sparkSession
    edges_path = f"{out}/edges"
    if not storage.is_complete(spark, edges_path):
        edge_files.edges_from_lines(lines).write.mode("overwrite").parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    two_hop = motifs.two_hop_paths(edges)
    two_hop.write.mode("overwrite").parquet(f"{out}/two_hop")
    stored = spark.read.parquet(f"{out}/two_hop")
    edge_ops.filter_max_id(stored, ["src", "dst"], max_id).write.mode("overwrite").parquet(f"{out}/two_hop_capped")
    motifs.closed_paths(edges).write.mode("overwrite").parquet(f"{out}/closed")
    return spark.read.parquet(f"{out}/closed")


def two_hop_closure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed two-hop paths of the edges read from the stored edge-file lines."""
    return run_two_hop_closure(read_table(spark, folder, "edge_lines"), new_run_folder(spark, "two-hop-closure"))


# ------------------------------------------------------------ search jobs


def run_adjacency_shortest_paths(lines: DataFrame, out: str, source: int = 1) -> DataFrame:
    """Edge lines → adjacency text files → round-by-round paths from ``source``.

    The vertices at each distance d go to a folder ``level=d`` under
    ``out/rounds``; a rerun resumes from the last complete round and gives the
    same result.
    """
    spark = lines.sparkSession
    adjacency_path = f"{out}/adjacency"
    if not storage.is_complete(spark, adjacency_path):
        sinks.write_adjacency(edge_ops.adjacency_lists(edge_files.edges_from_lines(lines)), adjacency_path, mode="overwrite")
    edges = adjacency.read_adjacency_files(spark, adjacency_path)
    return paths.shortest_paths(edges, source, folder=f"{out}/rounds")


def adjacency_shortest_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distances and paths from account 1 over adjacency lists built from edge-file lines."""
    return run_adjacency_shortest_paths(read_table(spark, folder, "edge_lines"), new_run_folder(spark, "adjacency-paths"))


def run_shortest_distances(lines: DataFrame, source: int = 1, show: bool = True) -> DataFrame:
    """Distances from ``source`` over edges parsed from lines; prints the 20 nearest vertices."""
    distances = paths.shortest_distances(edge_files.edges_from_lines(lines), source)
    if show:
        edge_ops.preview(distances, [F.col("distance").asc_nulls_last(), F.col("vertex").asc()], 20).show()
    return distances


def shortest_distances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distances from account 1 over the edges in the stored edge-file lines."""
    return run_shortest_distances(read_table(spark, folder, "edge_lines"))


def adjacency_shortest_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distances from account 1 over the graph given by the stored adjacency lines."""
    return paths.shortest_distances(adjacency.adjacency_edges(read_table(spark, folder, "adjacency_lines")), 1)


# ------------------------------------------------------------ PageRank job


def run_pagerank_job(edges: DataFrame, out: str, iterations: int = 10, max_id: int = 100) -> DataFrame:
    """Rank rounds into ``out/rounds``, then all ranks, the capped ranks file and the trace.

    A rerun resumes after the last complete round; the mass trace of every
    round is kept in ``out/trace/round=i``.
    """
    spark = edges.sparkSession
    final, trace = ranking.pagerank_rounds(edges, iterations, f"{out}/rounds")
    totals = dict(trace)
    for iteration in storage.numbered_children(spark, f"{out}/rounds", "round="):
        path = f"{out}/trace/round={iteration}"
        if iteration > iterations or storage.is_complete(spark, path):
            continue
        if iteration not in totals:  # an earlier run ended between this round and its trace
            totals[iteration] = spark.read.parquet(f"{out}/rounds/round={iteration}").agg(F.sum("rank")).first()[0]
        rows = [(iteration, float(totals[iteration]))]
        spark.createDataFrame(rows, "iteration int, total_rank double").write.mode("overwrite").json(path)
    ranks = final.select("vertex", "rank")
    ranks.write.mode("overwrite").parquet(f"{out}/ranks")
    stored = spark.read.parquet(f"{out}/ranks")
    sinks.write_single_csv(edge_ops.filter_max_id(stored, ["vertex"], max_id), f"{out}/ranks_upto_{max_id}", mode="overwrite")
    return stored


def pagerank_trace(spark: SparkSession, out: str) -> DataFrame:
    """The mass trace written by ``run_pagerank_job``."""
    return spark.read.schema("iteration int, total_rank double").json(f"{out}/trace/*")


def follow_graph_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of every account after 10 rounds, with the capped file and trace written."""
    return run_pagerank_job(load_edges(spark, folder), new_run_folder(spark, "pagerank-job"))


# ------------------------------------------------------------ reach and export jobs


def campaign_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty accounts that together reach many followers, with who is reached through whom written."""
    return reach.choose_accounts(load_edges(spark, folder), new_run_folder(spark, "campaign-reach"))


def run_compact_id_export(edges: DataFrame, out: str) -> DataFrame:
    """Number all accounts in ``out/numbering`` and write the edges by number to ``out/edges`` as headerless text.

    A later run in the same folder keeps all numbers, numbers further
    accounts, and writes the edge files anew.
    """
    out = out.rstrip("/")
    numbering = compact_ids.extend_numbering(edges, f"{out}/numbering")
    sinks.write_delimited(compact_ids.renumber_edges(edges, numbering), f"{out}/edges", mode="overwrite")
    return numbering


def compact_id_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of 32 bits for all accounts, with the edge files that use them."""
    return run_compact_id_export(load_edges(spark, folder), new_run_folder(spark, "compact-ids"))


# ------------------------------------------------------------ SQL of the job results


def _over(edges_view_sql: str, sql: str) -> str:
    """Rewrite a query over ``follow_edges`` to read the edges of ``edges_view_sql`` instead."""
    head = "WITH RECURSIVE " if sql.lstrip().startswith("WITH RECURSIVE") else "WITH "
    body = sql.lstrip()[len(head):]
    return f"{head}{edges_view_sql}, {body.replace('FROM follow_edges', 'FROM job_edges')}"


def _sql():
    from follownet.plans import cluster_reports, io_reports, motif_reports, path_reports, rank_reports

    line_edges = f"{io_reports.PARSED_LINES_CTE}, job_edges AS (SELECT src, dst FROM line_ok)"
    adjacency_edges = f"{io_reports.ADJACENCY_CTE}, job_edges AS (SELECT src, dst FROM adj WHERE dst IS NOT NULL)"
    kmeans_from_table = cluster_reports.KMEANS_1D_SQL.replace(
        "SELECT 0, NULL::BIGINT, pow(10, i)::BIGINT, 0::BIGINT, 0::BIGINT, true FROM range(1, 6) t(i)",
        "SELECT DISTINCT 0, NULL::BIGINT, centroid, 0::BIGINT, 0::BIGINT, true FROM initial_centroids",
    )
    return {
        "edge_file_ingest_job": f"WITH {io_reports.PARSED_LINES_CTE} SELECT line_id, file_name, src, dst FROM line_ok",
        "adjacency_ingest_job": f"WITH {io_reports.ADJACENCY_CTE} SELECT line_id, src, dst FROM adj WHERE dst IS NOT NULL",
        "follower_kmeans_job": _over(line_edges, kmeans_from_table),
        "two_hop_closure_job": _over(line_edges, motif_reports.CLOSED_PATHS_SQL),
        "adjacency_shortest_paths_job": _over(line_edges, path_reports.SHORTEST_PATHS_SQL),
        "shortest_distances_job": _over(line_edges, path_reports.SHORTEST_DISTANCES_SQL),
        "adjacency_shortest_distances": _over(adjacency_edges, path_reports.SHORTEST_DISTANCES_SQL),
        "follow_graph_pagerank_job": rank_reports.PAGERANK_SQL,
    }


JOB_SQL = _sql()
EDGE_FILE_INGEST_JOB_SQL = JOB_SQL["edge_file_ingest_job"]
ADJACENCY_INGEST_JOB_SQL = JOB_SQL["adjacency_ingest_job"]
FOLLOWER_KMEANS_JOB_SQL = JOB_SQL["follower_kmeans_job"]
TWO_HOP_CLOSURE_JOB_SQL = JOB_SQL["two_hop_closure_job"]
ADJACENCY_SHORTEST_PATHS_JOB_SQL = JOB_SQL["adjacency_shortest_paths_job"]
SHORTEST_DISTANCES_JOB_SQL = JOB_SQL["shortest_distances_job"]
ADJACENCY_SHORTEST_DISTANCES_SQL = JOB_SQL["adjacency_shortest_distances"]
FOLLOW_GRAPH_PAGERANK_JOB_SQL = JOB_SQL["follow_graph_pagerank_job"]

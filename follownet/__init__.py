"""Spark-native analytics for directed follower graphs stored as edge tables.

Every public function takes and returns DataFrames (or a SparkSession and
paths) and is built from Spark SQL expressions, joins, aggregations and
windows, so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"

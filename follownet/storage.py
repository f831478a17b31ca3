"""Small helpers over the Hadoop file system of the session.

They let jobs find the last complete round or version they wrote, so a rerun
resumes instead of starting over.  Paths may be local, HDFS or object-store
URIs; everything goes through the file system Spark itself uses.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders directly under ``path`` (empty if it is missing)."""
    fs, hadoop_path = _fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hadoop_path) if s.isDirectory())


def numbered_children(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers n of complete sub-folders named ``{prefix}{n}``, ascending."""
    found = []
    for name in child_names(spark, path):
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            if is_complete(spark, f"{path.rstrip('/')}/{name}"):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files (not markers or hidden files) in a folder."""
    fs, hadoop_path = _fs_and_path(spark, path)
    names = [str(s.getPath().getName()) for s in fs.listStatus(hadoop_path) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))

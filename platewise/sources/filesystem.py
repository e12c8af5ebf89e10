"""File operations for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists, to avoid wasted computation."""
    if exists(spark, path):
        raise FileExistsError(f"the output path already exists: {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker, in case the cluster's output committer omits it."""
    fs, marker = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.createNewFile(marker)

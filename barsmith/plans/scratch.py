"""Where jobs keep intermediate data: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set to a folder every executor shares. Only a
    local-mode session without one gets a folder of its own, since there the
    driver and executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "stores and checkpoints are written under it"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barsmith-checkpoints-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str, *folders: str, path: str | None = None, rows_per_file: int = 0) -> DataFrame:
    """``df`` written once as a table of its own under the checkpoint folder, and read back.

    With ``folders``, each value of these columns gets a folder, so a filter on them reads only that.
    ``path`` is a :func:`new_folder` to write to, for callers that remove it when done.
    ``rows_per_file``, if given, is the most rows a file gets. A task then reads few rows even if they compress well.

    Several steps then share one computation, and a lost executor repeats none of it.
    """
    path = path or new_folder(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder this process created under the checkpoint folder.

    Only paths below the checkpoint folder are accepted, so nothing that came
    from a caller's argument or the data can be removed.
    """
    root = checkpoint_root(spark).rstrip("/")
    if not path.startswith(root + "/"):
        raise ValueError(f"refusing to remove {path!r}: not under the checkpoint folder")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)

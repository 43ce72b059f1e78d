"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for.  Adaptive execution sizes shuffle
#: partitions at run time, turns joins against small (measured) sides into
#: broadcast joins and splits skewed join partitions.  Partition overwrite
#: stays static for the session: a job replacing a partitioned output
#: replaces all of it; month reloads ask for dynamic overwrite on their own
#: write.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Bumped when the layout or meaning of saved job outputs changes, so that a
#: new version never reuses outputs saved by an older one.
LAYOUT_VERSION = 3


def build_session(master: str | None = None, app_name: str = "farebox",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate results.

    It is the folder named by ``spark.checkpoint.dir``.  Jobs write saved
    partial results, text outputs and streaming checkpoints below it, so they
    survive the loss of an executor and can be resumed by a new run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor and the driver can reach")
    return root.rstrip("/")


#: Folders that this process has made for saved steps, and those of them that named tables now use.
_made: set[str] = set()
_tables: dict[str, str] = {}


def new_folder(path: str, table: str | None = None) -> str:
    """A folder name next to ``path`` that no other run uses, noted for :func:`remove_saved_steps`.

    With ``table`` the folder will hold that named table and stays until the
    table moves to another one.
    """
    folder = f"{path}-{uuid.uuid4().hex}"
    _made.add(folder)
    if table:
        _tables[table] = folder
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`new_folder` has named in this process; any other path is refused."""
    if folder not in _made:
        raise ValueError(f"not made by this run: {folder}")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _made.remove(folder)


def remove_saved_steps(spark: SparkSession) -> int:
    """Delete what the jobs of this process have saved on the way to their results; return the number of folders.

    Call it when the results have been written or shown: a DataFrame that a
    job returned may read such a folder and can't be used afterwards.  The
    folders of named tables, text outputs, and the steps that a later run
    resumes from stay.
    """
    left = _made - set(_tables.values())
    for folder in left:
        remove_folder(spark, folder)
    return len(left)


def job_folder(spark: SparkSession, job: str, *key_parts: object) -> str:
    """A stable folder for one job and one input, below :func:`shared_root`.

    The folder name carries a digest of ``key_parts`` (typically the input
    folder and the job's parameters), so a rerun over the same input finds
    its earlier outputs and a run over other input does not.
    """
    key = "|".join(map(str, (LAYOUT_VERSION, *key_parts)))
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/farebox/{job}/{digest}"

"""Session helpers: recommended settings and a reliable checkpoint folder.

The library never creates a session on its own inside an operator; callers
pass theirs.  ``recommended_conf`` lists the settings the jobs are designed
for, and ``checkpoint_dir`` resolves where lineage is cut.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE re-plans joins from measured sizes,
# splits skewed join partitions (one customer card holds about a tenth of all
# sale lines) and coalesces small shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.bucketing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings of ``RECOMMENDED_CONF`` on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


@contextmanager
def dealt_by_some_keys(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Let joins use tables that are dealt to ``tasks`` by some of the join's keys, instead of shuffling them again by all.

    Spark also shuffles them again if they have fewer tasks than its shuffles, so those get no more.
    """
    partitions = "spark.sql.shuffle.partitions"
    wanted = {"spark.sql.requireAllClusterKeysForCoPartition": "false", partitions: str(min(tasks, int(spark.conf.get(partitions))))}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def build_session(master: str | None = None, app_name: str = "starmart",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings.

    On a cluster pass no master and let ``spark-submit`` decide; set
    ``spark.checkpoint.dir`` to a shared (HDFS/object store) folder there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``
    from the configuration.  Only a local-mode session without either gets a
    fresh private folder under the system temp directory; a cluster session
    without one is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder "
                "(for example on HDFS or an object store) for this cluster")
        configured = tempfile.mkdtemp(prefix="starmart-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_workspace(spark: SparkSession, label: str = "run") -> str:
    """A new folder name for one job run, under the session's checkpoint folder.

    The checkpoint folder is the shared location the cluster names, so the
    workspace is visible to every executor.  What a run leaves there is removed
    when its Python process ends.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/starmart-runs/{label}-{uuid.uuid4().hex[:12]}"
    atexit.register(_remove, spark.sparkContext._jvm, path)
    return path


def _remove(jvm, path: str) -> None:
    """Delete a folder made by ``fresh_workspace``; a JVM that has ended leaves it to its owner."""
    try:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(folder, True)
    except (Py4JError, OSError):
        pass

"""Session-level helpers: partition counts, lineage cuts and run folders.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``; only a session in local mode without that setting gets a
temporary folder.
"""

from __future__ import annotations

import contextlib
import math
import tempfile
import threading
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


# Setting that fixes the partition count of persisted graph tables.
GRAPH_PARTITIONS_KEY = "spark.linkrank.graphPartitions"
# Pages per partition when the count is derived from the graph size: the
# rank state of one partition (about 16 bytes a page) stays a few MB, and
# its edges stay a few hundred MB at tens of links per page.
PAGES_PER_PARTITION = 200_000
# Link entries per partition: with many links per page the edges, not the
# pages, decide the partition count (about 30 bytes an edge).
ENTRIES_PER_PARTITION = 10_000_000


def partitions_fixed(spark: SparkSession, requested: int | None = None) -> bool:
    """True when the caller or the session fixes the graph partition count."""
    return bool(requested) or bool(spark.conf.get(GRAPH_PARTITIONS_KEY, None))


def partitions_for_entries(entries: int) -> int:
    """Partitions needed so each holds at most ``ENTRIES_PER_PARTITION`` entries."""
    return max(1, math.ceil(entries / ENTRIES_PER_PARTITION))


def partitions(spark: SparkSession, requested: int | None = None, pages: int | None = None) -> int:
    """Partition count for persisted graph tables.

    An explicit ``requested`` count wins, then the session setting
    ``spark.linkrank.graphPartitions``; otherwise, when the page count is
    known, one partition per 200,000 pages but at least one per task slot
    of the application, so the partitions of the rank loop stay bounded in
    size whatever the scale and small graphs still use every core; failing
    all of these, ``spark.sql.shuffle.partitions``.
    """
    if requested:
        return int(requested)
    configured = spark.conf.get(GRAPH_PARTITIONS_KEY, None)
    if configured:
        return int(configured)
    if pages is not None:
        return max(spark.sparkContext.defaultParallelism, math.ceil(pages / PAGES_PER_PARTITION))
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the SparkContext's folder, or ``spark.checkpoint.dir`` from the
    session configuration.  When neither is set, a cluster session raises,
    since a lineage cut in a machine-local folder would not survive the
    loss of an executor; a local-mode session gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # Local mode runs in one process on one machine, so a private
        # temporary folder is shared by all of its tasks.
        configured = tempfile.mkdtemp(prefix="linkrank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint folder for one job's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/linkrank-runs/{job}-{uuid.uuid4().hex[:12]}"


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session for streams with large state: it is kept on disk by RocksDB, not in executor memory.

    An open store takes 4 MB of local disk whatever it holds, so each is closed once its
    task has committed.  Stores don't count their rows, which would take another look-up for
    each row written.  The settings of ``spark`` itself stay as they are.
    """
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions", "200"),
        "spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone"),
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.unloadOnCommit": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


_adaptive_lock = threading.Lock()
_adaptive_before: dict[SparkSession, list] = {}


@contextlib.contextmanager
def _adaptive_off(spark: SparkSession, parts: int | None = None):
    """Adaptive execution off and shuffles into ``parts``; the last of several concurrent users restores both."""
    key, parts_key = "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions"
    with _adaptive_lock:
        users = _adaptive_before.setdefault(spark, [0, spark.conf.get(key, "true"), spark.conf.get(parts_key, "200")])
        users[0] += 1
        spark.conf.set(key, "false")
        spark.conf.set(parts_key, str(parts) if parts else users[2])
    try:
        yield
    finally:
        with _adaptive_lock:
            users[0] -= 1
            if not users[0]:
                spark.conf.set(key, users[1])
                spark.conf.set(parts_key, users[2])
                del _adaptive_before[spark]


def partitioned_checkpoint(df: DataFrame, key: str, parts: int, adaptive_first: bool = True) -> DataFrame:
    """Materialise ``df`` hash-partitioned by ``key`` into ``parts`` parts.

    With ``adaptive_first``, ``df`` itself runs with adaptive execution
    (skew-join splitting, runtime join selection) and is cached; only the
    final repartition and the checkpoint run without it, so the result
    reports its partitioning.  A plan without joins gains nothing from
    that and can skip the extra job with ``adaptive_first=False``.
    """
    if not adaptive_first:
        return cut_lineage(df.repartition(parts, key))
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    staged.count()
    try:
        return cut_lineage(staged.repartition(parts, key))
    finally:
        staged.unpersist()


def materialise(df: DataFrame) -> DataFrame:
    """A reliable checkpoint computed with adaptive execution, which splits hot join keys.

    The result has no known partitioning; where later joins rely on one, use
    :func:`cut_lineage`.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_lineage(df: DataFrame, parts: int | None = None) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and keep its partitioning.

    Adaptive execution hides the output partitioning of the plan being
    checkpointed, so it is switched off while this plan is planned.  The
    checkpoint then reports its hash partitioning, and later joins on the
    same key with the same partition count need no exchange.  Sums made by
    the plan itself are shuffled into ``parts`` parts; give the count of the
    tables they are joined to, or Spark deals those tables anew.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    with _adaptive_off(spark, parts):
        return df.checkpoint(eager=True)

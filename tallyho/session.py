"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings every job in this package is written against. AQE re-plans joins and
# coalesces small shuffle partitions at run time; skew-join splitting handles hot
# keys (one robot user can hold a large share of all game events).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (all-time user totals, team running totals, auction books)
    # grows with the number of keys; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallyho") -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a distributed file system path) by whoever
    launches the session. Only when it is unset, as in local tests, a fresh local
    folder is created and registered, so lineage cuts and stream checkpoints work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="tallyho-ckpt-")
        sc.setCheckpointDir(path)
        return (sc.getCheckpointDir() or path).rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run Python on executors (pandas functions, stateful stream
    functions, external programs) refer to functions of this package. When the
    package is not installed on the workers, a zip of it is distributed with
    ``addPyFile``, as ``--py-files`` would.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tallyho-pyfiles-")
    archive = os.path.join(folder, "tallyho.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("tallyho", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


@contextmanager
def code_travels_whole(module: str) -> Iterator[None]:
    """Within this block, classes and functions of ``module`` are sent with their code.

    Spark plans Python data sources and keyed stream state in processes of their own beside the
    driver, and these do not get the session's Python files.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module])
    try:
        yield
    finally:
        cloudpickle.unregister_pickle_by_value(sys.modules[module])

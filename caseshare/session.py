"""Session settings and the shared folder where jobs write their tables.

Jobs that must leave a table behind (ingest, exports, stream state) write below the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can reach.
A session started without that setting gets a fresh local folder, but only when Spark
runs in local mode; on a cluster a machine-local folder would lose data with its host.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Settings suited to these jobs: adaptive execution re-plans joins and coalesces the
# small aggregated shuffles at run time, and skewed partitions are split. Checkpoints that
# ranking writes to the shared folder are removed by Spark once nothing refers to them,
# so a long session does not accumulate them.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "caseshare",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Get or create a session with the recommended settings and the web UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables, as the session names it.

    Reads ``spark.checkpoint.dir`` (or a checkpoint directory set on the context).
    Only a local-mode session without one gets a new folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc._conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = sc.getCheckpointDir()
        if current:
            folder = current.rsplit("/", 1)[0]
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="caseshare-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused location below the shared folder for one written table."""
    base = shared_folder(spark).rstrip("/")
    return f"{base}/caseshare/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system (local, HDFS, object store)."""
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist."""
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(jpath))
    return sorted(n for n in names if not n.startswith("."))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Publish a small text file whole; FileExistsError if ``path`` exists already.

    The text is written under a hidden temporary name beside ``path`` and then renamed to
    it, so a reader sees either no file or the complete text, and of several writers one wins.
    """
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    jpath, fs = _fs(spark, path)
    target = fs.makeQualified(jpath)
    staging = hadoop.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(staging, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep_existing = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        context.rename(staging, target, keep_existing)
    except Py4JJavaError as error:
        fs.delete(staging, False)
        if "FileAlreadyExistsException" in str(error.java_exception):
            raise FileExistsError(path) from None
        raise


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text`."""
    jvm = spark.sparkContext._jvm
    jpath, fs = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")

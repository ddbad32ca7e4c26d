"""Session construction and shared-folder lookup.

Jobs that write files (chunk files, split pieces, stream checkpoints) need a folder every
executor can reach. The cluster names it in ``spark.checkpoint.dir``; a job reads that
setting and never picks a machine-local folder on a cluster. Only a local-mode session
(one machine by definition) without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "chunkmill",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings these jobs assume (UTC, AQE, Arrow, no UI)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``. A local-mode session without it gets a new
    temporary folder (registered as its checkpoint folder); a cluster session without it
    is an error, since a machine-local folder is not visible to the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    if not configured:
        configured = tempfile.mkdtemp(prefix="chunkmill-")
    spark.sparkContext.setCheckpointDir(configured)
    current = spark.sparkContext.getCheckpointDir() or configured
    return current.removeprefix("file:")


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """Folder ``<shared>/<job>/<run_id>`` for one run of a writing job."""
    run_id = run_id or uuid.uuid4().hex[:12]
    path = os.path.join(shared_dir(spark), "runs", job, run_id)
    return path


def attempt_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for the files of one attempt at a run.

    A rerun with the same ``run_id`` writes a folder of its own, so no file of an earlier
    attempt mixes with it; :func:`publish` then names the attempt that counts.
    """
    return os.path.join(run_dir(spark, job, run_id), f"attempt-{uuid.uuid4().hex}")


def publish(attempt: str) -> None:
    """Make ``attempt`` the current one of its run: ``_current`` beside it holds its name."""
    from chunkmill.operators.writers import filesystem, write_atomic

    fs, path = filesystem(attempt)
    write_atomic(fs, os.path.join(os.path.dirname(path), "_current"), os.path.basename(path).encode())


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Zips the installed package and registers it with ``addPyFile``, the same thing
    ``spark-submit --py-files`` does, so Arrow UDFs defined here resolve on executors.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="chunkmill-pkg-"), "chunkmill.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where one intermediate feeds several branches of a plan: the branches then
    scan the written copy instead of recomputing it, the planner sees its real size,
    and the lineage is cut, so a lost executor costs a re-read, not a re-run of the
    whole upstream plan.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)

"""Where a job keeps its tables, exported files and checkpoints.

A :class:`Workspace` is a catalog database plus a folder for files that are not
tables (JSON-lines exports, partitioned folders, table versions).  Production
deployments name one shared database with the ``spark.touchline.database``
setting so every job reads and writes the same tables.  Without that setting a
session gets a database of its own, named after the Spark application, so a
session over an in-memory catalog never collides with folders left behind by an
earlier session in the same warehouse.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

DATABASE_SETTING = "spark.touchline.database"


def _clean(name: str) -> str:
    return re.sub(r"[^0-9A-Za-z_]", "_", name).lower()


def versioned_folder(base: str) -> str:
    """A new, unique folder under ``base`` for one write; earlier ones are left in place."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/v{stamp}_{uuid.uuid4().hex[:8]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when the session has none (local runs, tests) a folder under the
    warehouse is used, which is shared storage on a cluster as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_checkpoints"


def default_parallelism(spark: SparkSession) -> int | None:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: set the context's folder only if unset.

    Sessions without a local SparkContext (Spark Connect) use the server's setting.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Several uses of the result then compute ``df`` once, read only the columns they need, and
    survive the loss of executors.
    """
    path = versioned_folder(f"{checkpoint_root(df.sparkSession)}/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Workspace:
    spark: SparkSession
    database: str
    location: str

    @classmethod
    def open(cls, spark: SparkSession, scope: str | None = None, source: str | None = None) -> "Workspace":
        """Open (creating if needed) the workspace for a job.

        When no shared database is configured, ``scope`` and ``source`` (the
        landing folder a job reads) separate jobs that must not see each other's
        tables, such as a create-once job next to the regular load, or the same
        job over two landing folders.
        """
        database = spark.conf.get(DATABASE_SETTING, None)
        if not database:
            app = _clean(spark.conf.get("spark.app.id", None) or spark.sparkContext.applicationId)
            database = f"touchline_{app}" + (f"_{_clean(scope)}" if scope else "")
            if source:
                database += "_" + hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        location = spark.catalog.getDatabase(database).locationUri.rstrip("/")
        ensure_checkpoint_dir(spark)
        return cls(spark, database, location)

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def path(self, *parts: str) -> str:
        return "/".join([self.location, *parts])

    def new_version_path(self, name: str) -> str:
        """A fresh folder for the next version of a table's files."""
        return versioned_folder(self.path("_versions", _clean(name)))

    def stream_checkpoint(self, stream: str) -> str:
        """Checkpoint folder of a streaming query; stable across restarts."""
        return f"{checkpoint_root(self.spark)}/touchline/{self.database}/{_clean(stream)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database}`.`{name}`")

"""SparkSession defaults and scratch space in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from faultlens.sources.files import Folder

# Optimize skewed joins even if this adds a shuffle for a downstream aggregation.
_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    _SKEW_JOIN_SETTING: "true",
    # Capturing the Python call site of every expression takes longer than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and restarted streams reuse more generated code than Spark's default 100-entry cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "faultlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _create_temp_subfolder(spark, tempfile.gettempdir(), "faultlens")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder. It is deleted when the application exits."""
    return _create_temp_subfolder(spark, get_shared_folder(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint that survives executor loss.

    All joins on potentially hot keys use materialized inputs, so this also forces skew join optimization for
    sessions not created by ``build_session``, unless the setting is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(_SKEW_JOIN_SETTING, conf.get(_SKEW_JOIN_SETTING, None) or "true")
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _create_temp_subfolder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = Folder(spark, parent) / f"{prefix}-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder.path

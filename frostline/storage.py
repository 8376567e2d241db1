"""Shared storage utilities: scratch tables that survive executor loss, and completion markers for finished steps."""

import itertools
import json
import logging
import posixpath
import re
import tempfile
import time
import uuid
from collections.abc import Buffer, Callable
from contextlib import suppress
from typing import Self
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.types import StructType

from frostline.frames import create_small_df
from frostline.functions import exprs
from frostline.session import defaults

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Once a step's result is materialized, its shuffle files are never read again.
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Writes a DataFrame to shared storage and returns the stored table: :func:`materialize` or :meth:`ScratchSpace.store`.
Materializer = Callable[[DataFrame], DataFrame]

# Matches part files, partition folders and temporary files left by an interrupted write.
_WRITTEN_BY_SPARK = re.compile(r"\.?part-|\w+=|_|\.spark-staging")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="frostline-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared folder."""
    path = (
        f"{get_shared_folder(spark).rstrip('/')}/frostline/{label}-{uuid.uuid4().hex}"
    )
    logger.info("Writing to %s", path)
    return path


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer for ``df`` that overwrites a previous output at ``path``.

    Raises ``FileExistsError`` if ``path`` contains anything else, so that a wrong path cannot delete unrelated files.
    """
    _require_replaceable(df.sparkSession, path)
    return df.write.mode("overwrite")


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Call ``write_fn`` with a staging folder next to ``path``, and rename it to ``path`` only on success.

    Any previous output is archived under ``<path>.superseded``, where it can be expired. Like
    :func:`overwrite_writer`, this rejects a path that contains anything else.
    """
    _require_replaceable(spark, path)
    filesystem, hadoop_path = _get_hadoop_filesystem(spark, path)
    staging_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    archive_path = hadoop_path.suffix(f".superseded/{time.time_ns()}")
    try:
        write_fn(staging_path.toString())
        if filesystem.exists(hadoop_path):
            filesystem.mkdirs(archive_path.getParent())
            _rename(filesystem, hadoop_path, archive_path)
        _rename(filesystem, staging_path, hadoop_path)
    finally:
        filesystem.delete(staging_path, True)


def get_last_published_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` if it exists, otherwise the latest output archived by an interrupted :func:`publish`, if any."""
    filesystem, hadoop_path = _get_hadoop_filesystem(spark, path)
    if filesystem.exists(hadoop_path):
        return path
    archive_dir = hadoop_path.suffix(".superseded")
    entries = (
        filesystem.listStatus(archive_dir) if filesystem.exists(archive_dir) else []
    )
    return max((entry.getPath().toString() for entry in entries), default=None)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path`` and return that table."""
    overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_small_df(spark, [], schema)
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a scratch table that is deleted when the application exits.

    Unlike a cache, the table survives executor loss and gives the planner accurate size statistics.
    For repeated work, or when the final result does not read from the table, use :class:`ScratchSpace`.
    """
    path = new_temp_path(df.sparkSession, label)
    materialized_df = _store_scratch(df, path)
    filesystem, hadoop_path = _get_hadoop_filesystem(df.sparkSession, path)
    filesystem.deleteOnExit(hadoop_path)
    return materialized_df


class ScratchSpace:
    """Context manager that stores intermediate tables in a temporary folder and deletes it on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_temp_path(spark, label)
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        filesystem, hadoop_path = _get_hadoop_filesystem(self._spark, self._folder)
        filesystem.delete(hadoop_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that survives executor loss."""
        return _store_scratch(df, f"{self._folder}/{next(self._numbers)}")


def _store_scratch(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with defaults(spark, _DROP_SHUFFLE_FILES):
        df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitioning and ordering."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def observe_metrics(df: DataFrame, *aggregates: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``aggregates`` during the next write of ``df``, avoiding a second pass."""
    observation = Observation()
    return df.observe(observation, *exprs(*aggregates)), observation


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _get_hadoop_filesystem(spark, path)
    return filesystem.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    filesystem, hadoop_path = _get_hadoop_filesystem(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document, overwriting any existing file at ``path``."""
    filesystem, file_path = get_arrow_filesystem(resolve_path(spark, path))
    filesystem.create_dir(posixpath.dirname(file_path))
    write_atomic(filesystem, file_path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document, or return ``None`` if the file does not exist."""
    filesystem, file_path = get_arrow_filesystem(resolve_path(spark, path))
    with suppress(FileNotFoundError), filesystem.open_input_stream(file_path) as stream:
        return json.load(stream)
    return None


def write_atomic(filesystem: FileSystem, file_path: str, content: Buffer) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial file and retries are idempotent."""
    temp_path = f"{posixpath.dirname(file_path)}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, file_path)


def run_once(
    spark: SparkSession, marker_path: str, step: Callable[[], dict | None]
) -> dict:
    """Run ``step`` and save its result as JSON at ``marker_path``, or return the previously saved result.

    An interrupted step leaves no marker and runs again, as does a step whose marker is corrupt.
    """
    with suppress(json.JSONDecodeError):
        if (result := read_json(spark, marker_path)) is not None:
            return result
    result = step() or {}
    write_json(spark, marker_path, result)
    return result


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` against the session's default file system and working directory."""
    filesystem, hadoop_path = _get_hadoop_filesystem(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_arrow_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a :func:`resolve_path` result. Python workers cannot use the JVM."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _require_replaceable(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _get_hadoop_filesystem(spark, path)
    if filesystem.exists(hadoop_path) and not filesystem.exists(
        hadoop_path.suffix("/_SUCCESS")
    ):
        for entry in filesystem.listStatus(hadoop_path):
            if not _WRITTEN_BY_SPARK.match(name := entry.getPath().getName()):
                raise FileExistsError(
                    f"{path} holds {name}, which is not part of an earlier output"
                )


def _rename(filesystem, source, target) -> None:
    if not filesystem.rename(source, target):
        raise OSError(f"Could not move {source} to {target}")


def _get_hadoop_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""Utilities for the cluster's shared file system and for intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Only directories created by `materialize` are tracked here, and cleanup only deletes tracked directories.
_folder_by_dataframe: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_folders: ContextVar[list[str] | None] = ContextVar(
    "folders_of_step", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`, supporting any URI scheme that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _list_visible_names(spark: SparkSession, path: str, *, folders: bool) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    entries = (
        entry
        for entry in file_system.listStatus(hadoop_path)
        if entry.isDirectory() == folders
    )
    return sorted(
        name
        for entry in entries
        if not (name := entry.getPath().getName()).startswith(("_", "."))
    )


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of directories directly under `path`, excluding those Spark treats as hidden."""
    return _list_visible_names(spark, path, folders=True)


def list_file_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of files directly under `path`, excluding those Spark treats as hidden."""
    return _list_visible_names(spark, path, folders=False)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. `path` must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by someone else.")


def shared_folder(spark: SparkSession) -> str:
    """Return the configured directory for intermediate data. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="civiclake-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/civiclake-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def _delete_temp_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, *, replacing: DataFrame | None = None, **write_options
) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and read them back, so they are computed only once.

    Unlike a cache, this survives executor loss and gives downstream steps column pruning and accurate size
    statistics. The output is deleted when the application exits, or earlier if a later call passes this result as
    `replacing` (as iterative algorithms do) or the enclosing `scratch` block exits.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "intermediate")
    if (folders := _step_folders.get()) is not None:
        folders.append(path)
    rows.write.options(**write_options).parquet(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    if replacing is not None and replacing in _folder_by_dataframe:
        _delete_temp_path(spark, _folder_by_dataframe.pop(replacing))
    result = spark.read.schema(rows.schema).parquet(path)
    _folder_by_dataframe[result] = path
    return result


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory. Intended for narrow DataFrames that are read in full."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def _track_folders(folders: list[str] | None) -> Iterator[None]:
    token = _step_folders.set(folders)
    try:
        yield
    finally:
        _step_folders.reset(token)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Track the results this thread materializes inside the block and delete them on exit."""
    folders: list[str] = []
    try:
        with _track_folders(folders):
            yield
    finally:
        for path in folders:
            _delete_temp_path(spark, path)


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its output and delete its intermediate results."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        caller_folders = _step_folders.get()
        with scratch(rows.sparkSession):
            result = step(rows, *args, **kwargs)
            with _track_folders(caller_folders):
                return materialize(result)

    return wrapper


@contextmanager
def held(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the output when the block exits. Intended for long-running jobs."""
    path = new_temp_path(spark, "held")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        _delete_temp_path(spark, path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow so that later scans need no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run a Spark action for each item concurrently, since a single job's final stages underutilize the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]

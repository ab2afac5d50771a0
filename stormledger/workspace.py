"""Shared scratch storage for intermediate tables and helpers for running jobs concurrently."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormledger.sources import folders

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to the temp directory in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not runs_locally(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    shared_dir = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _scratch_lock:
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = folders.create_temp_folder(spark, shared_dir)
    return f"{_scratch_roots[cache_key]}/{prefix}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``<output_dir>/<name>``, or a temporary scratch path if ``output_dir`` is not set."""
    return f"{output_dir}/{name}" if output_dir else scratch_path(spark, name)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting existing output, and read it back."""
    folders.get_overwrite_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a scratch table that survives executor loss."""
    return store(df, scratch_path(df.sparkSession, prefix))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it needs no Python tasks and has a known size."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark ``action`` on each item concurrently, so stragglers overlap with the next job."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def materialize_all(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently, each at ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    stored_dfs = map_concurrently(
        spark, lambda name: store(tables[name], f"{output_dir}/{name}"), tables
    )
    return dict(zip(tables, stored_dfs))


def register_pickle_by_value(*module_names: str) -> None:
    """Serialize the modules' code with each task, so executors don't need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])

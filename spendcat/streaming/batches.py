"""Idempotent per-batch tables written from ``foreachBatch``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH = "batch"


def write_batch(df: DataFrame, table_root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(f"{table_root}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, table_root: str, schema: StructType | None = None) -> DataFrame:
    """All rows of all committed batches, with the ``batch`` number."""
    try:
        return spark.read.parquet(table_root)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema.add(BATCH, "int"))


def file_stream(spark: SparkSession, landing_dir: str, schema: StructType) -> DataFrame:
    """New Parquet files in ``landing_dir``, at any depth. A delivery can consist of any number of files."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing_dir)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with an available-now trigger has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def drop_batch(df: DataFrame) -> DataFrame:
    return df.drop(BATCH) if BATCH in df.columns else df

"""Parquet tables and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

ARCHIVE = "spend_archive"
DELTAS = "spend_deltas"
INVENTORY = "contract_inventory"
TAXONOMY = "category_taxonomy"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or write intermediate
    tables put them here, so a lost executor never loses state.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and every executor can reach")
    return folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/spendcat/{job}/{uuid.uuid4().hex}"

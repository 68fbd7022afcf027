"""Analytic jobs: estimates, samples, id graphs and near-duplicate texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcat.operators.approx import (
    SAMPLE_COLUMNS,
    approx_distinct_by,
    approx_quantiles_by,
    stratified_sample,
    top_vendors_by_rows,
)
from spendcat.operators.graph import component_sizes, connected_components
from spendcat.operators.neardup import near_duplicate_pairs
from spendcat.operators.prepare import valid_transactions
from spendcat.operators.quality import latest_versions
from spendcat.plans.categorize import categorize_spend
from spendcat.plans.core import categorized_table, load_inputs
from spendcat.schema import AMOUNT, AWARD, DESCRIPTION, KEY, L1, L2, LAST_MODIFIED, PARENT, VENDOR
from spendcat.sources.tables import ARCHIVE, read_table

REVIEW_SAMPLE_SEED = 20190930


def approx_distinct_vendors_by_level2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vendors per level 2 category."""
    return approx_distinct_by(categorized_table(spark, tables_dir), L2, VENDOR)


def approx_obligation_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile obligation per level 1 category."""
    return approx_quantiles_by(categorized_table(spark, tables_dir), L1, AMOUNT)


def stratified_review_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable one-percent sample of categorized rows, even across level 2 groups.

    Rows are told apart by their place in the files of the archive and both
    lookups, so that copies are drawn independently.
    """
    place = F.struct("_metadata.file_name", "_metadata.row_index")
    ids = ["_archive_row", "_inventory_row", "_taxonomy_row"]
    archive, inventory, taxonomy = (df.withColumn(i, place) for df, i in zip(load_inputs(spark, tables_dir), ids, strict=True))
    rows = categorize_spend(archive, inventory, taxonomy, carry=ids[:1])
    return stratified_sample(rows, 0.01, REVIEW_SAMPLE_SEED, SAMPLE_COLUMNS, ids)


def approx_top_vendors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty vendors with the most archive rows."""
    return top_vendors_by_rows(read_table(spark, tables_dir, ARCHIVE), 20)


def contract_families(transactions: DataFrame) -> DataFrame:
    """Award and parent ids grouped into families through parent-child links."""
    parent_ok = F.length(PARENT) >= 3
    awards = transactions.filter(F.col(AWARD).isNotNull()).select(F.col(AWARD).alias("id"))
    parents = transactions.filter(parent_ok).select(F.col(PARENT).alias("id"))
    edges = transactions.filter(F.col(AWARD).isNotNull() & parent_ok).select(
        F.col(AWARD).alias("src"), F.col(PARENT).alias("dst")
    ).distinct()
    labels = connected_components(awards.unionByName(parents).distinct(), edges)
    sized = component_sizes(labels, "family_size")
    return sized.select(F.col("id").alias("piid"), F.col("component").alias("family_id"), "family_size")


def contract_family_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract families over in-scope transactions."""
    return contract_families(valid_transactions(read_table(spark, tables_dir, ARCHIVE)))


def normal_name(col: str):
    """Upper-case (Unicode), trimmed, white-space runs made one space."""
    upper = F.upper(F.col(col))
    return F.regexp_replace(F.regexp_replace(upper, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def vendor_clusters(archive: DataFrame) -> DataFrame:
    """Vendor name variants linked by equal normal form or a shared award id.

    Raw names, normal forms and award ids are nodes of one graph; a raw
    name links to its normal form and to each award id it appears on, so
    two names are in one cluster exactly when a chain of such links joins
    them.
    """
    named = archive.filter(F.col(VENDOR).isNotNull()).select(VENDOR, AWARD, normal_name(VENDOR).alias("_norm"))
    name_node = F.concat(F.lit("R|"), F.col(VENDOR))
    to_norm = named.select(name_node.alias("src"), F.concat(F.lit("N|"), "_norm").alias("dst"))
    to_award = named.filter(F.col(AWARD).isNotNull()).select(
        name_node.alias("src"), F.concat(F.lit("A|"), F.col(AWARD)).alias("dst")
    )
    edges = to_norm.unionByName(to_award).distinct()
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    labels = connected_components(nodes, edges)
    names = named.select(VENDOR, "_norm").distinct()
    with_label = names.join(labels.withColumn(VENDOR, F.expr("substring(id, 3)")).filter(F.col("id").startswith("R|")), VENDOR)
    per_cluster = with_label.groupBy("component").agg(
        F.min("_norm").alias("cluster_id"), F.countDistinct(VENDOR).alias("cluster_size")
    )
    return with_label.join(per_cluster, "component").select(VENDOR, "cluster_id", "cluster_size")


def vendor_name_resolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor clusters over all archive rows with a vendor name."""
    return vendor_clusters(read_table(spark, tables_dir, ARCHIVE))


def description_near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of latest transaction versions whose descriptions are near copies."""
    archive = read_table(spark, tables_dir, ARCHIVE).select(KEY, LAST_MODIFIED, DESCRIPTION)
    return near_duplicate_pairs(latest_versions(archive))


def spend_by_vendor_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorized spend per resolved vendor cluster and level 1, so name variants add up."""
    clusters = vendor_clusters(read_table(spark, tables_dir, ARCHIVE))
    rows = categorized_table(spark, tables_dir).filter(F.col(VENDOR).isNotNull())
    joined = rows.join(clusters, VENDOR, "left")
    return joined.groupBy("cluster_id", L1).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(AMOUNT).alias("total_obligation"),
        F.countDistinct(VENDOR).alias("n_names"),
    )

"""Joining the contract inventory. All contracts are made up."""

from collections import Counter

from pyspark.sql import functions as F

from spendcat.operators.prepare import join_inventory
from spendcat.schema import CONTRACT_ID, INVENTORY_REQUIRED, KEY


def test_transactions_of_a_large_contract_are_joined_by_several_tasks(spark):
    transactions = spark.range(200).select(F.lit("V1").alias(CONTRACT_ID), F.col("id").cast("string").alias(KEY))
    transactions = transactions.union(spark.createDataFrame([("V2", "other"), ("V1", None)], f"{CONTRACT_ID} string, {KEY} string"))
    others = [F.lit("text").alias(c) for c in INVENTORY_REQUIRED if c != CONTRACT_ID]
    inventory = spark.createDataFrame([("V1",), ("V1",), ("V3",)], f"{CONTRACT_ID} string").select(CONTRACT_ID, *others, F.lit(1).alias("found"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = join_inventory(transactions, inventory).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert Counter((r[CONTRACT_ID], r[KEY], r["found"]) for r in rows) == Counter(
        {("V1", str(i), 1): 2 for i in range(200)} | {("V1", None, 1): 2, ("V2", "other", None): 1}
    )
    assert len({r["task"] for r in rows if r[CONTRACT_ID] == "V1"}) > 1

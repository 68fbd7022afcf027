"""Loading new exports into an archive, and comparing two periods. All transactions are made up."""

import datetime as dt
from spendcat.plans.reports import spend_change

INVENTORY = "unique_contract_id string, contract_name string"
TAXONOMY = "psc_code string, v2_level_1_category string, v2_level_2_category string, v2_level_3_category string"


def test_spend_that_began_ended_or_changed(spark):
    schema = "awarding_agency_name string, v2_level_1_category string, federal_action_obligation double"
    earlier = spark.createDataFrame([("A", "IT", 100.0), ("A", "IT", None), (None, None, 0.001), ("B", "IT", 5.0)], schema)
    later = spark.createDataFrame([("A", "IT", 150.0), (None, None, 3.0), ("C", None, None)], schema)
    assert {tuple(r) for r in spend_change(earlier, later).collect()} == {
        ("A", "IT", 2, 1, 100.0, 150.0, 0.5), (None, None, 1, 1, 0.001, 3.0, None), ("B", "IT", 1, 0, 5.0, 0.0, -1.0), ("C", None, 0, 1, 0.0, 0.0, None),
    }
    assert spend_change(earlier.limit(0), later.limit(0)).count() == 0

"""Hand-worked cases of the history and contract reports. All rows are made up."""

from datetime import date, datetime
from spendcat.plans.contracts import spend_outside_contract_period
from spendcat.schema import WORKING_COLUMNS


def test_days_outside_the_nearest_period(spark):
    fixed = {"award_or_idv_flag": "AWARD", "product_or_service_code": "R431"}
    rows = [("in", "X", "2019-01-05"), ("gap", "X", "2019-01-13"), ("gap", "X", "2019-01-13"), ("open", "Y", "2030-01-01"),
            ("before", "Y", "2018-12-30"), ("void", "Z", "2019-01-01"), ("unknown", "Q", "2019-01-01"), ("undated", "X", "01/13/2019")]
    values = [{**fixed, "contract_transaction_unique_key": k, "award_id_piid": c, "action_date": d} for k, c, d in rows]
    archive = spark.createDataFrame([[v.get(n) for n in WORKING_COLUMNS] for v in values], ", ".join(f"{n} string" for n in WORKING_COLUMNS))
    periods = [("X", date(2019, 1, 1), date(2019, 1, 10)), ("X", date(2019, 1, 15), date(2019, 1, 20)),
               ("Y", date(2019, 1, 1), None), ("Z", date(2019, 2, 1), date(2019, 1, 1))]
    inventory = spark.createDataFrame(periods, "unique_contract_id string, period_start date, period_end date")
    found = spend_outside_contract_period(archive, inventory).collect()
    assert sorted((r[0], r.days_outside or 0) for r in found) == [("before", 2), ("gap", 2), ("gap", 2), ("void", 0)]

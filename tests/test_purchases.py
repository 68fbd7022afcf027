"""Hand-worked cases of the buyers' reports. All awards are made up."""

from datetime import date, timedelta

from spendcat.plans.purchases import modification_bursts
from spendcat.schema import ACTION_DATE, AMOUNT, AWARD, FLAG, MODIFICATION, PARENT


def test_modifications_in_quick_succession(spark):
    start = date(2024, 2, 20)  # the runs cross a change to summer time
    rows = []

    def award(name, parent, days, flag="AWARD", first=1):
        rows.extend((flag, name, parent, str(first + i), d if d is None else start + timedelta(d), 10.0) for i, d in enumerate(days))

    award("A", None, [0, 30, 60, 91, 92])  # 31 days apart ends a run
    award("A", "P", [0, 0, 0, None])  # equal days; the same award id under a parent is another award
    award("B", None, [0, 1, 2], first=0)  # the first one is the award itself
    award("C", None, [0, 1, 2], flag="IDV")
    award(None, "P", [0, 1, 2])
    archive = spark.createDataFrame(
        rows, f"{FLAG} string, {AWARD} string, {PARENT} string, {MODIFICATION} string, {ACTION_DATE} date, {AMOUNT} double"
    )
    day = lambda n: start + timedelta(n)
    found = {tuple(r) for r in modification_bursts(archive).collect()}
    assert found == {("A", None, day(0), day(60), 3, 30.0), ("A", "P", day(0), day(0), 3, 30.0)}
    assert modification_bursts(archive.limit(0)).count() == 0

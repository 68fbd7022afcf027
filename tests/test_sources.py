"""File cases: CSV quoting, line breaks, leading zeros, reordered headers, TSV output."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from spendcat.functions.parsing import parse_amount
from spendcat.functions.text import currency
from spendcat.plans.ingest import archive_quarantine, typed_archive

HEADER_A = "award_id_piid,award_description,federal_action_obligation,product_or_service_code\n"
HEADER_B = "product_or_service_code,federal_action_obligation,award_id_piid,award_description\n"
REQUIRED = ["award_id_piid", "award_description", "federal_action_obligation", "product_or_service_code"]


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_currency_cases(spark):
    df = spark.createDataFrame([(1234.5,), (-1234.5,), (0.125,), (2.675,), (None,), (0.0,), (1.5e7,)], "a double")
    got = [r[0] for r in df.select(currency("a")).collect()]
    assert got == ["$1,234.50", "-$1,234.50", "$0.12", "$2.67", None, "$0.00", "$15,000,000.00"]


def test_typed_archive_and_quarantine(spark):
    cols = [
        "contract_transaction_unique_key", "award_or_idv_flag", "parent_award_id_piid", "award_id_piid", "idv_type",
        "modification_number", "product_or_service_code", "naics_code", "award_description",
        "federal_action_obligation", "recipient_name", "action_date", "funding_agency_name",
        "awarding_agency_name", "last_modified_date", "archive_part",
    ]
    base = ["k", "AWARD", None, "007", None, "0", "8465", "1", "d", "1.0", "v", "2019-01-02", None, None]
    rows = [
        base[:9] + ["n/a"] + base[10:11] + ["2019-02-30"] + base[12:],
        base[:9] + [""] + base[10:11] + [None] + base[12:],
        base[:9] + ["1.5E+07"] + base[10:11] + ["11/08/2018"] + base[12:],
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols[:-2])).withColumns(
        {"last_modified_date": F.current_timestamp(), "archive_part": F.lit(1).cast("smallint")}
    )
    typed = typed_archive(df).collect()
    assert [r["federal_action_obligation"] for r in typed] == [None, None, 1.5e7]
    assert all(r["action_date"] is None for r in typed) and typed[0]["award_id_piid"] == "007"
    reasons = sorted(r["reason"] for r in archive_quarantine(df).collect())
    assert reasons == ["unparseable action_date", "unparseable action_date", "unparseable federal_action_obligation"]


def test_only_decimal_text_is_an_amount(spark):
    texts = ["NaN", "inf", "-Infinity", "1e400", "12d", "0x1p3", "", "n/a", None, "1.5E+07", " -3.25 ", ".5", "7."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.select("i", parse_amount("t").alias("a")).orderBy("i").select("a").collect()]
    assert got == [None] * 9 + [1.5e7, -3.25, 0.5, 7.0]


def test_files_in_files_out(spark, scratch_dir):
    from spendcat.plans.categorize import run_categorization

    header = (
        "award_or_idv_flag,parent_award_id_piid,award_id_piid,idv_type,product_or_service_code,naics_code,"
        "award_description,federal_action_obligation,recipient_name,contract_transaction_unique_key,action_date,"
        "funding_agency_name,awarding_agency_name,extra\n"
    )
    part1 = _write(os.path.join(scratch_dir, "p1.csv"), header + 'AWARD,PA1,AW1,,8470,1,"body armor, plate",10,V,K1,2019-01-01,,,x\n')
    reordered = (
        "award_id_piid,award_or_idv_flag,parent_award_id_piid,idv_type,product_or_service_code,naics_code,"
        "award_description,federal_action_obligation,recipient_name,contract_transaction_unique_key,action_date,"
        "funding_agency_name,awarding_agency_name,extra\n"
    )
    part2 = _write(os.path.join(scratch_dir, "p2.csv"), reordered + "AW2,IDV,,IDC,R431,923130,x,n/a,V,K2,bad,,,y\n")
    inv = _write(os.path.join(scratch_dir, "inv.tsv"), "unique_contract_id\tcontract_name\nPA1\tOne\n")
    tax = _write(os.path.join(scratch_dir, "tax.tsv"),
                 "psc_code\tv2_level_1_category\tv2_level_2_category\tv2_level_3_category\n8470\tA\tB\tC\nR431\tD\tE\tF\n")
    out = os.path.join(scratch_dir, "categorized")
    run_categorization(spark, [part1, part2], inv, tax, out)
    with pytest.raises(Exception):
        run_categorization(spark, [part1, part2], inv, tax, out)
    back = spark.read.option("header", True).option("sep", "\t").csv(out)
    rows = {r["contract_transaction_unique_key"]: r for r in back.collect()}
    assert back.columns[0] == "unique_contract_id" and back.columns[-1] == "v2_level_2_category"
    assert rows["K1"]["contract_name"] == "One" and rows["K1"]["v2_level_3_category"] == "Body Armor"
    assert rows["K2"]["v2_level_2_category"] == "Compensation and Benefits"
    assert rows["K2"]["unique_contract_id"] == "AW2" and rows["K2"]["federal_action_obligation"] is None

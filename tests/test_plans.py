"""Physical plans: no Python in the relational jobs, no nested-loop joins, scans pruned and filtered."""

import datetime as dt

import pytest

from frames import parts, sale_lines
from yardlens.operators import baskets, features
from yardlens.plans import basket_reports, inputs, sales_reports, yard_reports

JOBS = {
    "daily_sales": sales_reports.daily_sales,
    "presence_count_year_model": yard_reports.presence_count_year_model,
    "presence_modes": yard_reports.presence_modes,
    "pair_counts": basket_reports.pair_counts,
    "transaction_pair_value": basket_reports.transaction_pair_value,
    "part_totals": basket_reports.part_totals,
    "sales_vs_yard_daily": yard_reports.sales_vs_yard_daily,
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_nested_loop_join(spark, sf_small, name):
    text = plan_text(JOBS[name](spark, sf_small))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert operator not in text, f"{operator} in {name}"


def test_receipt_lines_count_once(spark):
    day = "2022-01-03 10:00:00"
    known = parts(spark, [(1, "A", "Door"), (2, "B", "Hood"), (3, "C", None)])
    rows = [(1, 1, 1, 2, 1, "5", day), (2, 1, 2, None, 1, "5", day), (3, 1, 2, None, 1, "5", day), (4, 2, 3, 1, 1, "5", day), (5, 2, 1, 1, 1, None, day), (6, 2, None, 2, 1, "1", day)]
    lines = sale_lines(spark, rows * 3)
    found = baskets.receipt_lines(lines, known)
    assert sorted(found.collect(), key=str) == sorted(baskets.basket_lines(lines, known).collect(), key=str)
    assert sorted(r.LineItemID for r in found.collect()) == [1, 2, 3, 5]


def test_daily_sales_pushes_the_fee_filter_and_prunes_columns(spark, sf_small):
    text = plan_text(sales_reports.daily_sales(spark, sf_small))
    assert "PushedFilters: [Not(EqualTo(PartRno,285))" in text or "Not(EqualTo(PartRno,285))" in text
    assert "ReadSchema: struct<PartRno:bigint>" in text


def test_scaling_does_not_shuffle_or_sort_the_presence_rows(spark):
    presence = spark.createDataFrame([(dt.date(2021, 1, d), f, d * n) for d in (1, 2, 3) for n, f in enumerate("abc")], "Date date, feature string, value int")
    text = plan_text(features.standardize_features(presence))
    for operator in ("Window", "SortMergeJoin", "ShuffledHashJoin"):
        assert operator not in text

"""Estimates against exact answers computed by DuckDB, within the stated error bounds."""

import pytest

from compare import duck_rows
from yardlens.operators import baskets
from yardlens.plans import basket_reports, feature_tables, inputs, sales_reports, yard_reports
from yardlens.plans.reference_sql import BASKET_LINES_CTE, POPULARITY_CTE, STAYS_CTE


def close_count(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_daily_receipts(spark, data_dir):
    got = {r["Date"]: r["Receipts"] for r in sales_reports.approx_daily_receipts(spark, data_dir).collect()}
    _, exact = duck_rows(data_dir, "SELECT CAST(CreDtTm AS DATE), COUNT(DISTINCT PosSaleHdrRno) FROM pos_sale_details GROUP BY 1")
    assert set(got) == {d for d, _ in exact}
    assert all(close_count(got[d], n) for d, n in exact)


def test_daily_distinct_parts(spark, data_dir):
    got = {r["Date"]: r["DistinctParts"] for r in sales_reports.approx_daily_distinct_parts(spark, data_dir).collect()}
    _, exact = duck_rows(data_dir, f"WITH {BASKET_LINES_CTE} SELECT CAST(CreDtTm AS DATE), COUNT(DISTINCT PartName) FROM bl GROUP BY 1")
    assert set(got) == {d for d, _ in exact}
    assert all(close_count(got[d], n) for d, n in exact)


def test_stay_quantiles(spark, data_dir):
    got = {r["feature"]: r for r in yard_reports.approx_stay_quantiles(spark, data_dir).collect()}
    _, exact = duck_rows(
        data_dir,
        f"WITH {STAYS_CTE} SELECT COALESCE(Model, 'UNKNOWN'), list(DaysOnYard ORDER BY DaysOnYard) FROM stays "
        "WHERE DaysOnYard IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {f for f, _ in exact}
    for feature, values in exact:
        row = got[feature]
        assert row["Stays"] == len(values)
        for q, column in ((0.5, "P50"), (0.9, "P90")):
            v = row[column]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (feature, column, v)
            slack = 0.01 * len(values) + 1
            assert any(abs(r - q * len(values)) <= slack + 1 for r in ranks), (feature, column, v)


def test_popularity_quantiles(spark, sf_small):
    got = {r["q"]: r["threshold"] for r in feature_tables.approx_popularity_quantile(spark, sf_small).collect()}
    _, totals = duck_rows(sf_small, f"WITH {POPULARITY_CTE} SELECT total FROM popularity ORDER BY total")
    values = [t for (t,) in totals]
    n = len(values)
    for q in (0.1, 0.5):
        ranks = [i + 1 for i, x in enumerate(values) if x == got[q]]
        assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_top_pairs_within_bounds(spark, sf_small):
    got = basket_reports.approx_top_pairs(spark, sf_small).collect()
    exact = {(r["Part1"], r["Part2"]): r["Count"] for r in basket_reports.pair_counts(spark, sf_small).collect()}
    w = sum(exact.values())
    hundredth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    assert len(got) <= 100
    for r in got:
        assert abs(r["Count"] - exact[(r["Part1"], r["Part2"])]) <= 0.001 * w
        assert exact[(r["Part1"], r["Part2"])] >= hundredth - 0.002 * w
    returned = {(r["Part1"], r["Part2"]) for r in got}
    assert all(k in returned for k, c in exact.items() if c > hundredth + 0.002 * w)


def test_top_pairs_of_a_small_sketch_stay_within_its_error(spark, sf_small):
    lines = inputs.named_lines(spark, sf_small)
    exact = {(r["Part1"], r["Part2"]): r["Count"] for r in baskets.pair_counts(lines, include_zero=False).collect()}
    tracked = 500
    assert len(exact) > 2 * tracked
    got = baskets.approx_top_pairs(lines, 10, tracked).collect()
    allowed = 2.7 * sum(exact.values()) / tracked
    assert all(abs(r["Count"] - exact[(r["Part1"], r["Part2"])]) <= allowed for r in got)

"""Revenue effects, stay survival and left-out quarters on rows made up for the tests."""

from decimal import Decimal

import numpy as np

from frames import d
from yardlens.operators import lasso, models
from yardlens.operators.revenue_change import revenue_change

MONTHLY = "Month date, PartName string, Lines long, Units long, Revenue decimal(28,2)"


def test_revenue_effects_add_up(spark):
    rows = [
        (d("2021-01-01"), "door", 1, 3, Decimal("100.01")), (d("2022-01-01"), "door", 1, 2, Decimal("90.00")),
        (d("2021-02-01"), "half", 1, 8, Decimal("0.04")), (d("2022-02-01"), "half", 1, 9, Decimal("0.05")),
        (d("2021-02-01"), "gone", 1, 8, Decimal("5.00")), (d("2022-02-01"), "back", 1, -1, Decimal("-5.00")),
    ]
    found = {(r.Month.month, r.PartName): tuple(r)[2:] for r in revenue_change(spark.createDataFrame(rows, MONTHLY)).collect()}
    assert found == {
        (1, "door"): tuple(map(Decimal, ("90.00", "100.01", "-33.34", "23.33", "0"))),
        # 0.04 / 8 is half a cent, which rounds away from zero.
        (2, "half"): tuple(map(Decimal, ("0.05", "0.04", "0.01", "0", "0"))),
        (2, "gone"): tuple(map(Decimal, ("0", "5", "0", "0", "-5"))),
        (2, "back"): tuple(map(Decimal, ("-5", "0", "0", "0", "-5"))),
    }


def test_coefficient_signs_are_counted_over_fits(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((90, 3))
    rows = [(int(i % 3), x[i].tolist(), float(5 + 2 * x[i, 0] - x[i, 1])) for i in range(90)]
    fits = lasso.fit_lasso(spark.createDataFrame(rows, "LeftOut int, features array<double>, label double"), [0.01], ["LeftOut"])
    found = {(r.LeftOut, r.feature): r for r in models.coefficient_signs(fits, ["a", "b", "c"]).collect()}
    assert len(found) == 12
    for k in range(3):
        assert (found[k, "a"].PositiveFits, found[k, "b"].NegativeFits, found[k, "(intercept)"].PositiveFits) == (3, 3, 3)
        assert abs(found[k, "a"].Coefficient - 2) < 0.05 and abs(found[k, "c"].Coefficient) < 0.05

"""Worked examples and edge cases of the sales, stay, presence, basket and feature operators."""

import pytest
from pyspark.sql import functions as F

import frames
from frames import d
from yardlens.operators import baskets, features, lasso, presence, sales, stays


def by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


# Sales


def test_daily_sales_counts_lines_with_quantity_and_sums_unit_prices(spark):
    parts = frames.parts(spark, [(1, "P1", "Door"), (285, "GATE", "GATE ADMISSION")])
    lines = frames.sale_lines(
        spark,
        [
            (1, 10, 1, 1, 3, "10.00", "2024-05-01 09:00:00"),
            (2, 10, 1, 2, None, "5.00", "2024-05-01 09:01:00"),
            (3, 10, 285, 3, 1, "2.50", "2024-05-01 09:02:00"),
            (3, 10, 285, 3, 1, "2.50", "2024-05-01 09:02:00"),
            (4, 11, 99, 1, 1, "7.00", "2024-05-01 10:00:00"),
            (5, 11, None, 2, 1, "7.00", "2024-05-01 10:00:00"),
        ],
    )
    row = sales.daily_sales(lines, parts).collect()
    assert [(r["Date"], r["TotalPartsSold"], str(r["TotalPrice"])) for r in row] == [(d("2024-05-01"), 1, "15.00")]


def test_repeated_lines_count_once(spark):
    parts = frames.parts(spark, [(1, "P1", "Door")])
    line = (1, 10, 1, 1, 1, "4.00", "2024-05-01 09:00:00")
    lines = frames.sale_lines(spark, [line, line, (2, 10, 1, 2, 1, "6.00", "2024-05-01 09:00:00")])
    row = sales.daily_sales(lines, parts).first()
    assert row["TotalPartsSold"] == 2 and str(row["TotalPrice"]) == "10.00"


# Stays


def test_imputation_fills_one_end_from_the_mean_stay(spark):
    v = frames.vehicles(
        spark,
        [
            ("2024-01-01 08:00:00", "2024-01-10 17:00:00"),
            ("2024-02-01 08:00:00", None),
            (None, "2024-03-10 12:00:00"),
            ("2024-03-01 08:00:00", None),
        ],
    )
    got = by(stays.vehicle_stays(v), "VehicleRno")
    assert (got[(1,)]["YardEnterDate"], got[(1,)]["YardRemovalDate"], got[(1,)]["DaysOnYard"]) == (d("2024-01-01"), d("2024-01-10"), 9)
    assert (got[(2,)]["YardRemovalDate"], got[(2,)]["DaysOnYard"]) == (d("2024-02-10"), None)
    assert got[(3,)]["YardEnterDate"] == d("2024-03-01")
    assert got[(4,)]["YardRemovalDate"] == d("2024-03-10")


def test_fractional_mean_rounds_each_end_its_own_way(spark):
    v = frames.vehicles(
        spark,
        [
            ("2024-01-01 08:00:00", "2024-01-10 08:00:00"),
            ("2024-01-01 08:00:00", "2024-01-11 08:00:00"),
            ("2024-03-10 08:00:00", None),
            (None, "2024-03-10 08:00:00"),
            (None, None),
        ],
    )
    got = by(stays.vehicle_stays(v), "VehicleRno")
    assert got[(3,)]["YardRemovalDate"] == d("2024-03-19")
    assert got[(4,)]["YardEnterDate"] == d("2024-02-29")
    assert (5,) not in got
    mean = stays.mean_stay(v).first()
    assert mean["MeanDaysOnYard"] == 9.5 and mean["CompleteStays"] == 2


def test_without_a_complete_stay_nothing_is_filled(spark):
    v = frames.vehicles(spark, [("2024-01-01 08:00:00", None), (None, "2024-01-05 08:00:00")])
    got = stays.vehicle_stays(v).collect()
    assert len(got) == 2
    assert all(r["YardEnterDate"] is None or r["YardRemovalDate"] is None for r in got)


def test_stay_days_count_midnights_of_calendar_dates(spark):
    v = frames.vehicles(spark, [("2024-01-01 23:00:00", "2024-01-02 01:00:00")])
    assert stays.vehicle_stays(v).first()["DaysOnYard"] == 1


# Presence


def presence_fixture(spark):
    s = frames.stays(spark, [("ModelA", 2005, "2022-01-01", "2022-01-10"), ("ModelB", 2010, "2022-02-01", "2022-02-10")])
    sale = frames.sales(spark, [("2022-01-01", 5, "500"), ("2022-01-02", 3, "300"), ("2022-02-01", 8, "800")])
    return s, sale


@pytest.mark.parametrize("mode", ["binary", "continuous"])
def test_presence_of_two_models(spark, mode):
    s, sale = presence_fixture(spark)
    got = by(presence.presence_features(s, sale, mode, "model", "TotalPartsSold"), "Date", "feature")
    assert len(got) == 6
    assert [got[(d(x), "ModelA")]["value"] for x in ("2022-01-01", "2022-01-02", "2022-02-01")] == [1, 1, 0]
    assert [got[(d(x), "ModelB")]["value"] for x in ("2022-01-01", "2022-01-02", "2022-02-01")] == [0, 0, 1]
    assert got[(d("2022-02-01"), "ModelB")]["TotalPartsSold"] == 8


def test_year_model_keys(spark):
    s, sale = presence_fixture(spark)
    keys = {r["feature"] for r in presence.presence_features(s, sale, "binary", "year_model", "TotalPrice").collect()}
    assert keys == {"2005_ModelA", "2010_ModelB"}


@pytest.mark.parametrize("option", [("bad", "model", "TotalPartsSold"), ("binary", "bad", "TotalPartsSold"), ("binary", "model", "Bad")])
def test_unknown_options_are_rejected(spark, option):
    s, sale = presence_fixture(spark)
    with pytest.raises(ValueError):
        presence.presence_features(s, sale, *option)


def test_overlaps_same_day_and_inverted_stays(spark):
    s = frames.stays(
        spark,
        [
            ("M", 2000, "2022-01-01", "2022-01-05"),
            ("M", 2000, "2022-01-03", "2022-01-09"),
            ("Same", 2000, "2022-01-04", "2022-01-04"),
            ("Inv", 2000, "2022-01-08", "2022-01-02"),
            (None, None, "2022-01-02", "2022-01-03"),
        ],
    )
    days = ["2022-01-01", "2022-01-02", "2022-01-03", "2022-01-04", "2022-01-05", "2022-01-06", "2022-01-08"]
    sale = frames.sales(spark, [(x, 1, "1") for x in days] + [("2022-01-09", 1, "1")])
    count = by(presence.presence_features(s, sale, "continuous", "model", "TotalPartsSold"), "Date", "feature")
    binary = by(presence.presence_features(s, sale, "binary", "model", "TotalPartsSold"), "Date", "feature")
    assert count[(d("2022-01-04"), "M")]["value"] == 2 and binary[(d("2022-01-04"), "M")]["value"] == 1
    assert [count[(d(x), "Same")]["value"] for x in days] == [0, 0, 0, 1, 0, 0, 0]
    assert all(count[(d(x), "Inv")]["value"] == 0 for x in days)
    assert count[(d("2022-01-02"), "UNKNOWN")]["value"] == 1
    # The spine ends at the last entry day, so a later sales day is dropped.
    assert (d("2022-01-09"), "M") not in count


def test_long_form_keeps_keys_that_differ_by_case_or_hold_dots(spark):
    s = frames.stays(spark, [("a.b", 1, "2022-01-01", "2022-01-02"), ("X", 1, "2022-01-01", "2022-01-02"), ("x", 1, "2022-01-01", "2022-01-02")])
    sale = frames.sales(spark, [("2022-01-01", 1, "1")])
    long = presence.presence_features(s, sale, "binary", "model", "TotalPartsSold")
    assert {r["feature"] for r in long.collect()} == {"a.b", "X", "x"}
    wide = presence.presence_wide(long, "TotalPartsSold")
    assert wide.columns == ["Date", "X", "a.b", "x #2", "TotalPartsSold"]
    assert tuple(wide.first())[1:4] == (1, 1, 1)
    with pytest.raises(ValueError):
        presence.presence_wide(long, "TotalPartsSold", on_case_collision="reject")


def test_vehicles_on_yard_counts_every_sales_day(spark):
    s = frames.stays(spark, [("M", 1, "2022-01-02", "2022-01-03"), ("N", 1, "2022-01-03", "2022-01-03")])
    sale = frames.sales(spark, [("2022-01-01", 1, "1"), ("2022-01-03", 2, "2"), ("2022-02-01", 3, "3")])
    got = by(presence.sales_vs_yard_daily(s, sale), "Date")
    assert [got[(d(x),)]["VehiclesOnYard"] for x in ("2022-01-01", "2022-01-03", "2022-02-01")] == [0, 2, 0]


# Baskets and affinity


def test_top_baskets_order_and_multiplicity(spark):
    top = baskets.top_baskets(baskets.basket_counts(frames.basket_fixture(spark))).collect()
    assert [(r["Rank"], r["TransactionLists"], r["Count"]) for r in top] == [
        (1, ["A", "B"], 1), (2, ["A", "B", "B"], 1), (3, ["A", "D"], 1)
    ]


def test_baskets_keep_line_order_and_repeats(spark):
    got = by(baskets.baskets(frames.basket_fixture(spark)), "TransactionID")
    assert got[(1,)]["PartNames"] == ["B", "A", "B"]


def test_pair_counts_count_pairs_of_lines_with_zeros(spark):
    got = by(baskets.pair_counts(frames.basket_fixture(spark)), "Part1", "Part2")
    assert {k: r["Count"] for k, r in got.items()} == {
        ("A", "B"): 3, ("A", "C"): 0, ("A", "D"): 1, ("B", "C"): 0, ("B", "D"): 0, ("C", "D"): 0
    }


def test_rounding_is_half_even_on_the_binary_value(spark):
    from yardlens.functions import round_half_even_2

    df = spark.createDataFrame([(0.125,), (0.575,), (0.545,)], "x double")
    assert [r[0] for r in df.select(round_half_even_2(F.col("x"))).collect()] == [0.12, 0.57, 0.55]


# Features


def totals_presence(spark, totals):
    rows = [(d("2022-01-01"), f"f{i}", t, 1) for i, t in enumerate(totals)]
    return spark.createDataFrame(rows, "Date date, feature string, value int, TotalPartsSold bigint")


@pytest.mark.parametrize("q, threshold, kept", [(0.1, 1.3, 3), (0.5, 2.5, 2)])
def test_quantile_pruning_drops_ties_at_the_threshold(spark, q, threshold, kept):
    p = totals_presence(spark, [1, 2, 3, 10])
    got = by(features.popularity_quantile(features.feature_popularity(p), [q]), "q")
    assert got[(q,)]["threshold"] == pytest.approx(threshold)
    assert features.prune_rare_features(p, q).select("feature").distinct().count() == kept


def test_equal_totals_prune_everything_and_assembly_fails(spark):
    p = totals_presence(spark, [4, 4, 4])
    pruned = features.prune_rare_features(p, 0.1)
    assert pruned.count() == 0
    with pytest.raises(ValueError):
        features.assemble_features(features.standardize_features(pruned), pruned, "TotalPartsSold")


@pytest.mark.parametrize("days, kept", [(99, 1), (200, 2), (965, 9)])
def test_top_features_keep_one_per_hundred_days(spark, days, kept):
    import datetime as dt

    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), f"f{j:02d}", j, 1) for i in range(days) for j in range(12)]
    p = spark.createDataFrame(rows, "Date date, feature string, value int, TotalPartsSold bigint")
    got = sorted(r["feature"] for r in features.top_features(p).select("feature").distinct().collect())
    assert got == [f"f{j:02d}" for j in range(12 - kept, 12)]


def test_standardised_lasso_matches_the_closed_form(spark):
    xs, ys = [1, 2, 3, 4, 7, 9], [10, 22, 29, 45, 66, 95]
    rows = [(d("2022-01-01").replace(day=i + 1), "x", x, y) for i, (x, y) in enumerate(zip(xs, ys))]
    p = spark.createDataFrame(rows, "Date date, feature string, value int, TotalPartsSold bigint")
    std = p.agg(F.stddev_pop("value")).first()[0]
    assert std == pytest.approx(2.808717, abs=1e-6)
    design = features.assemble_features(features.standardize_features(p), p, "TotalPartsSold")
    model = lasso.fit_lasso(design, [5.0]).first()
    assert model["weights"][0] == pytest.approx(23.542099, abs=1e-5)


def test_split_depends_only_on_day_copy_and_seed(spark):
    import datetime as dt

    rows = [(dt.date(2021, 1, 1) + dt.timedelta(days=i), [0.0], 1.0) for i in range(1200)]
    design = spark.createDataFrame(rows, "Date date, features array<double>, label double")
    reps = features.replicate_rows(design, 2)
    a = {(r["Date"], r["copy"]): (r["holdout"], r["fold"]) for r in features.train_test_split(reps, 42).collect()}
    b = {(r["Date"], r["copy"]): (r["holdout"], r["fold"]) for r in features.train_test_split(reps.repartition(7), 42).collect()}
    assert a == b and len(a) == 2400
    share = sum(h for h, _ in a.values()) / len(a)
    assert abs(share - 0.2) < 0.02
    for fold in range(5):
        assert abs(sum(f == fold for _, f in a.values()) / len(a) - 0.16) < 0.02
    assert all((f is None) == h for h, f in a.values())
    # Two copies of a day share a training fold as often as chance: 5 * 0.16 ** 2.
    days = {day for day, _ in a}
    together = sum(a[day, 1] == a[day, 2] and not a[day, 1][0] for day in days) / len(days)
    assert abs(together - 0.128) < 0.03

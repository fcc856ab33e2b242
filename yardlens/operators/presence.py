"""Day-by-vehicle-type presence: how many vehicles of each type were on the yard.

Presence is an interval join (``enter <= day <= removal``), which Spark would
run as a nested loop. Instead each valid stay becomes two events, +1 on its
entry day and -1 on the day after its removal. Events are pre-aggregated per
(type, day) before they shuffle, so a type holding a third of all vehicles
still yields at most two rows per calendar day. A running sum over the days
of each type then gives the count on every day. The work grows with vehicles
plus types × days, the size of the output.

Each type's events are gathered into one row, at most two entries per
calendar day, and the day grid is generated next to them, so the grid is
never shuffled.

The matrix stays long, ``(Date, feature, value)``, so its width never depends on
the data; ``presence_wide`` pivots it for consumers that need one column per type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardlens.functions.columns import KEY_TYPES, feature_key

PRESENCE_TYPES = ("binary", "continuous")
TARGETS = ("TotalPartsSold", "TotalPrice")


def validate_options(presence_type: str, key_type: str, target: str) -> None:
    """Reject unknown presence, key or target options with a ValueError."""
    if target not in TARGETS:
        raise ValueError(f"target must be one of {list(TARGETS)}, got {target!r}")
    if presence_type not in PRESENCE_TYPES:
        raise ValueError(f"presence type must be one of {list(PRESENCE_TYPES)}, got {presence_type!r}")
    if key_type not in KEY_TYPES:
        raise ValueError(f"vehicle key type must be one of {list(KEY_TYPES)}, got {key_type!r}")


def date_spine(stays: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last entry day of the stays.

    Removal days do not extend the range; inverted stays still bound it.
    """
    bounds = stays.agg(F.min("YardEnterDate").alias("lo"), F.max("YardEnterDate").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("Date"))


def date_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Smallest and largest value of a date column, from one scalar subquery evaluated once."""
    bounds = df.agg(F.struct(F.min(column).alias("lo"), F.max(column).alias("hi"))).scalar()
    return bounds["lo"], bounds["hi"]


def spine_bounds(stays: DataFrame) -> tuple[Column, Column]:
    """First and last entry day of the stays."""
    return date_bounds(stays, "YardEnterDate")


def keyed_stays(stays: DataFrame, key_type: str) -> DataFrame:
    return stays.select(
        feature_key(key_type).alias("feature"), "YardEnterDate", "YardRemovalDate"
    )


def stay_events(keyed: DataFrame) -> DataFrame:
    """+1 on entry, -1 the day after removal, summed per (feature, day).

    Inverted and half-open stays produce no event; their keys still count.
    """
    valid = keyed.where(F.col("YardEnterDate") <= F.col("YardRemovalDate"))
    events = valid.select(
        "feature",
        F.explode(
            F.array(
                F.struct(F.col("YardEnterDate").alias("Date"), F.lit(1).alias("delta")),
                F.struct(F.date_add("YardRemovalDate", 1).alias("Date"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).select("feature", "e.Date", "e.delta")
    return events.groupBy("feature", "Date").agg(F.sum("delta").alias("delta"))


def presence_counts(stays: DataFrame, days: DataFrame, key_type: str) -> DataFrame:
    """Number of stays of each vehicle type present on each day of ``days``.

    ``days`` holds distinct dates in a ``Date`` column, bounded by the calendar.
    Every type seen among the stays gets a row for every day, 0 when absent.
    Result columns: ``Date, feature, value`` (int).

    Each type's events, pre-aggregated per day, are gathered into one row (at
    most two entries per calendar day, however many vehicles the type has). The
    day grid and the events are then generated from that row, so the grid, the
    size of the output, is never shuffled: the running-sum window reuses the
    partitioning by type of the gathering step.
    """
    keyed = keyed_stays(stays, key_type)
    # Days are bounded by the calendar, so they are broadcast.
    day_list = F.broadcast(days.select("Date"))
    lo, hi = date_bounds(day_list, "Date")
    types = keyed.select("feature", F.lit(None).cast("date").alias("Date"), F.lit(None).cast("bigint").alias("delta"))
    # The events are few but the grid made from them is not, so their number of partitions is set by the cores.
    events = stay_events(keyed).unionByName(types.distinct())
    events = events.repartition(2 * stays.sparkSession.sparkContext.defaultParallelism, "feature")
    per_type = events.groupBy("feature").agg(
        F.collect_list(F.when(F.col("Date").isNotNull(), F.struct("Date", "delta"))).alias("events")
    )
    per_type = per_type.withColumn("span", F.sequence(lo, hi))
    grid_days = F.transform(
        F.col("span"),
        lambda d: F.struct(d.alias("Date"), F.lit(0).cast("bigint").alias("delta"), F.lit(True).alias("is_day")),
    )
    event_days = F.transform(
        F.col("events"),
        lambda e: F.struct(e["Date"].alias("Date"), e["delta"].alias("delta"), F.lit(False).alias("is_day")),
    )
    rows = per_type.select("feature", F.inline(F.concat(grid_days, event_days)))
    kept = day_list.withColumn("kept", F.lit(True))
    rows = rows.join(kept, "Date", "left").where(~F.col("is_day") | F.col("kept").isNotNull())
    # RANGE frame: a day's own events are peers of its grid row, so both ends are inclusive.
    running = Window.partitionBy("feature").orderBy("Date")
    counted = rows.withColumn("value", F.sum("delta").over(running))
    return counted.where("is_day").select("Date", "feature", F.col("value").cast("int").alias("value"))


def labelled_days(sales: DataFrame, stays: DataFrame, target: str) -> DataFrame:
    """Sales days inside the stay spine whose target is known (zero kept)."""
    lo, hi = spine_bounds(stays)
    return sales.where(
        F.col(target).isNotNull() & (F.col("Date") >= lo) & (F.col("Date") <= hi)
    ).select("Date", target)


def presence_features(
    stays: DataFrame,
    sales: DataFrame,
    presence_type: str = "binary",
    key_type: str = "model",
    target: str = "TotalPartsSold",
) -> DataFrame:
    """Day × vehicle-type presence with one sales target, in long form.

    ``presence_type`` is ``binary`` (1 if any vehicle of the type is on the yard)
    or ``continuous`` (the number of such vehicles); ``key_type`` is ``model`` or
    ``year_model``; ``target`` is ``TotalPartsSold`` or ``TotalPrice``. Only spine
    days with a known target are kept. Columns: ``Date, feature, value, <target>``.
    """
    validate_options(presence_type, key_type, target)
    days = labelled_days(sales, stays, target)
    counts = presence_counts(stays, days, key_type)
    value = F.col("value") if presence_type == "continuous" else (F.col("value") > 0).cast("int")
    return counts.join(F.broadcast(days), "Date").select("Date", "feature", value.alias("value"), target)


def presence_modes(stays: DataFrame, sales: DataFrame) -> DataFrame:
    """All eight presence modes in one long table.

    Counts are computed once per key type over the days where either target is
    known; each count row then fans out to its binary and count values for each
    known target.
    """
    lo, hi = spine_bounds(stays)
    any_known = sales.where(
        (F.col("TotalPartsSold").isNotNull() | F.col("TotalPrice").isNotNull())
        & (F.col("Date") >= lo)
        & (F.col("Date") <= hi)
    ).select("Date", "TotalPartsSold", "TotalPrice")
    parts = []
    for key_type in KEY_TYPES:
        counts = presence_counts(stays, any_known, key_type).join(F.broadcast(any_known), "Date")
        modes = F.array(
            *[
                F.struct(
                    F.lit(presence).alias("presence"),
                    F.lit(target).alias("target"),
                    (F.col("value") if presence == "continuous" else (F.col("value") > 0).cast("int")).alias("value"),
                    F.col(target).cast("decimal(18,2)").alias("target_value"),
                )
                for presence in PRESENCE_TYPES
                for target in TARGETS
            ]
        )
        parts.append(
            counts.select("Date", "feature", F.inline(modes))
            .where(F.col("target_value").isNotNull())
            .select("presence", F.lit(key_type).alias("key_type"), "target", "Date", "feature", "value", "target_value")
        )
    return parts[0].unionByName(parts[1])


def vehicles_on_yard(stays: DataFrame, days: DataFrame) -> DataFrame:
    """Number of stays present on each day of ``days`` (any type), 0 outside every stay."""
    keyed = stays.select(F.lit("all").alias("feature"), "YardEnterDate", "YardRemovalDate")
    events = stay_events(keyed).select("Date", "delta", F.lit(False).alias("is_day"))
    grid = days.select("Date", F.lit(0).cast("bigint").alias("delta"), F.lit(True).alias("is_day"))
    # One ordered pass over calendar days: at most two event rows and one day row per date.
    running = Window.orderBy("Date")
    counted = grid.unionByName(events).withColumn("VehiclesOnYard", F.sum("delta").over(running))
    return counted.where("is_day").select("Date", F.col("VehiclesOnYard").cast("bigint"))


def sales_vs_yard_daily(stays: DataFrame, sales: DataFrame) -> DataFrame:
    """Each sales day with the number of vehicles on the yard that day."""
    on_yard = vehicles_on_yard(stays, sales.select("Date").distinct())
    return sales.join(on_yard, "Date", "left").select(
        "Date", "TotalPartsSold", "TotalPrice", F.coalesce("VehiclesOnYard", F.lit(0)).cast("bigint").alias("VehiclesOnYard")
    )


def wide_column_names(features: list[str], reserved: list[str], on_case_collision: str = "suffix") -> list[str]:
    """Column names for the vehicle types, distinct under Spark's case-insensitive resolution.

    Types that differ only by case (``CORADA 200`` and ``Corada 200``), or that
    collide with a reserved column, are separate columns: with ``suffix`` the
    second and later variants in sorted order get `` #2``, `` #3``; with
    ``reject`` a ValueError is raised.
    """
    taken = {name.lower() for name in reserved}
    names = []
    for feature in features:
        name, n = feature, 1
        while name.lower() in taken:
            if on_case_collision == "reject":
                raise ValueError(f"vehicle type {feature!r} collides with another column when case is ignored")
            n += 1
            name = f"{feature} #{n}"
        taken.add(name.lower())
        names.append(name)
    return names


def presence_wide(
    presence: DataFrame, target: str, features: list[str] | None = None, on_case_collision: str = "suffix"
) -> DataFrame:
    """Pivot long presence to one column per vehicle type, sorted by name, zeros filled.

    ``features`` fixes the columns; by default they are the distinct feature
    names, whose number is bounded by the vehicle-type catalogue.
    """
    if features is None:
        features = sorted(r["feature"] for r in presence.select("feature").distinct().collect())
    names = wide_column_names(features, ["Date", target], on_case_collision)
    wide = presence.groupBy("Date", target).pivot("feature", features).agg(F.first("value"))
    # The pivot puts the types in the given order; they are named by place, since names may differ only by case.
    wide = wide.toDF("Date", target, *[f"c{i}" for i in range(len(features))])
    filled = [F.coalesce(F.col(f"c{i}"), F.lit(0)).alias(name) for i, name in enumerate(names)]
    return wide.select("Date", *filled, target)

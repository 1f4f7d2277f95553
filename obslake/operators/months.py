"""Latest-wins selection for hourly series, a month of a document at a time.

An hour of readings is small, but the keys that tell where it belongs are not. So the documents of a place travel in months,
with their readings as arrays, and only the hours that win become rows. Where several documents hold a month, an hour of it is
a bit: a running `bit_or` over the documents, best first, tells which hours are taken. No hour is compared with those of other
documents, and a month fetched many times costs one array per fetch. Readings at different minutes of the hour are kept apart,
so each hour of a month has one bit; the times themselves follow from month and hour and do not travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obslake.operators.gate import keep_where

#: Hours to a mask, and masks to a month of 31 days.
BITS, MASKS = 62, 12
#: A reading's month, hour and position in its document lie in one number, so a document is ordered by a sort of numbers.
POSITION_BITS, HOUR_BITS = 24, 10


def _month(slot: Column) -> Column:
    return F.shiftright(slot, POSITION_BITS + HOUR_BITS)


def _hour(slot: Column) -> Column:
    return (F.shiftright(slot, POSITION_BITS) % 2**HOUR_BITS).cast("smallint")


def _position(slot: Column) -> Column:
    return (slot % 2**POSITION_BITS).cast("int")


def _slot(time: Column, position: Column) -> Column:
    month = (F.year(time) * 12 + F.month(time) - 1) * 60 + F.minute(time)
    hour = (F.dayofmonth(time) - 1) * 24 + F.hour(time)
    return (month.cast("bigint") * 2**HOUR_BITS + hour) * 2**POSITION_BITS + position


def _time(month: Column, hour: Column) -> Column:
    """The time that `_slot` took apart."""
    of_year = F.floor(month / 60).cast("int")
    first = F.make_timestamp_ntz(F.floor(of_year / 12).cast("int"), of_year % 12 + 1, F.lit(1), F.lit(0), (month % 60).cast("int"), F.lit(0))
    return first + F.make_dt_interval(hours=hour.cast("int"))


def latest_hours(
    docs: DataFrame, keys: Sequence[str], order: Sequence[Column], time_name: str, measures: Sequence[str], within: DataFrame | None = None
) -> DataFrame:
    """One row per `keys` and time, from the first document in `order` that has a reading then.

    `docs` comes from `unnest.stage_section`, for times in whole minutes. The result has its carried columns, the time as
    `time_name` and the `measures`. `within` tells the time that is asked for: some of the `keys`, `since` and `until`, one row
    for each of their values. Months outside are left out where they lie, the others stay whole.
    """
    carried = [c for c in docs.columns if not c.startswith("_")]
    # A generator between both steps: the optimizer would otherwise compute the arrays again for every position.
    docs = keep_where(docs, F.col("_n_time") > 0)
    docs = docs.select("*", F.sort_array(F.array_compact(F.transform("_parsed", _slot))).alias("_sorted"))
    # The first position of a repeated time comes first and is the one that counts.
    again = lambda slot, i: F.shiftright(slot, POSITION_BITS) == F.shiftright(F.get("_sorted", i - 1), POSITION_BITS)
    docs = docs.select("*", F.filter("_sorted", lambda slot, i: (i == 0) | ~again(slot, i)).alias("_slots"))
    begins = lambda slot, i: (i == 0) | (_month(slot) != _month(F.get("_slots", i - 1)))
    docs = docs.select("*", F.array_compact(F.transform("_slots", lambda slot, i: F.when(begins(slot, i), i))).alias("_begins"))
    # Spark would turn an explode of the plain column into a filter at the scan, which computes all arrays twice.
    ends = lambda begin, n: F.struct(begin.alias("begin"), F.coalesce(F.get("_begins", n + 1), F.size("_slots")).alias("end"))
    months = docs.select("*", F.explode(F.transform("_begins", ends)).alias("_span"))
    months = months.withColumn("_own", F.slice("_slots", F.col("_span.begin") + 1, F.col("_span.end") - F.col("_span.begin")))
    months = months.withColumn("_at", F.transform("_own", _position))
    first, last = F.get("_at", F.lit(0)), F.element_at("_at", -1)
    months = months.withColumn("_in_row", (last >= first) & (F.col("_at") == F.sequence(first, last)))

    def of_month(array: str) -> Column:
        """The month's part of an array, which is a slice of it unless the document's times are out of order."""
        return F.when(F.col("_in_row"), F.slice(array, first + 1, F.size("_at"))).otherwise(F.transform("_at", lambda i: F.get(array, i)))

    months = months.select(
        *carried,
        _month(F.get("_own", F.lit(0))).alias("_month"),
        F.transform("_own", _hour).alias("_hours"),
        *[of_month(f"_m_{name}").alias(f"_{name}") for name in measures],
    )

    if within is not None:
        named = within.select([F.col(c).alias(f"_of_{c}") for c in within.columns])
        number = lambda time: F.year(time) * 12 + F.month(time) - 1
        asked = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in within.columns if c in keys]
        asked.append(F.floor(F.col("_month") / 60).between(number("_of_since"), number("_of_until")))
        months = months.join(F.broadcast(named), asked, "left_semi")

    documents = Window.partitionBy(*keys, "_month").orderBy(*order)
    all_of_month = documents.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    months = months.withColumn("_shared", F.count(F.lit(1)).over(all_of_month) > 1)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")

    def mask(n: int) -> Column:
        own = F.filter("_hours", lambda h: F.floor(h / BITS) == n)
        return F.when(F.col("_shared"), F.aggregate(own, none, lambda bits, h: bits.bitwiseOR(F.call_function("shiftleft", one, (h % BITS).cast("int")))))

    months = months.select("*", *[mask(n).alias(f"_mask{n}") for n in range(MASKS)])
    better = documents.rowsBetween(Window.unboundedPreceding, -1)
    taken = F.array(*[F.coalesce(F.bit_or(f"_mask{n}").over(better), none) for n in range(MASKS)])
    months = months.withColumn("_taken", taken)
    free = F.filter(
        F.transform("_hours", lambda h, i: F.struct(h.alias("h"), i.alias("i"))),
        lambda x: F.bit_get(F.get("_taken", F.floor(x["h"] / BITS).cast("int")), (x["h"] % BITS).cast("int")) == 0,
    )
    every = F.sequence(F.lit(0), F.size("_hours") - 1)
    rows = months.select("*", F.explode(F.when(F.col("_shared"), F.transform(free, lambda x: x["i"])).otherwise(every)).alias("_i"))
    time = _time(F.col("_month"), F.get("_hours", F.col("_i"))).alias(time_name)
    return rows.select(*carried, time, *[F.get(f"_{name}", F.col("_i")).alias(name) for name in measures])

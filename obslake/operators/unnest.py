"""Unnesting a section of parallel arrays into one row per position.

A weather document holds a section (`daily` or `hourly`) as a map from field
name to an array, all aligned by position with the `time` array. Every
position that `time` or any other array reaches becomes one row, classified
as a candidate reading or set aside with a reason:

* `no_time`: past the end of `time`, but some other array still reaches it;
* `bad_time`: the time text does not parse in the section's exact format;
* `repeated_time`: an earlier position of the same document holds the same
  valid time (the first position wins).

Times are parsed once per document into an array. Repeats are found inside
that array (sort, then compare neighbours) only when it has duplicates, so
classifying positions needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.operators.gate import keep_where

TIME = "time"
EMPTY_INTS = "array<int>"


def array_length(array: Column) -> Column:
    """Length of an array, 0 for null whatever the session's settings (`size` may give -1)."""
    return F.when(array.isNull(), 0).otherwise(F.size(array))


def _repeated_positions(parsed: Column) -> Column:
    """Positions whose valid time already occurred at an earlier position.

    Only where times repeat is each put beside its position; sorting by
    both puts the first occurrence of each time before its repeats.
    """
    valid = F.array_compact(parsed)
    has_repeats = F.size(F.array_distinct(valid)) < F.size(valid)
    valid_positions = F.filter(F.transform(parsed, lambda v, i: F.struct(v.alias("v"), i.alias("i"))), lambda x: x["v"].isNotNull())
    # `prev` starts as a null of the parsed element type (date or
    # timestamp): index -1 is always out of range.
    init = F.struct(F.get(parsed, F.lit(-1)).alias("prev"), F.array().cast(EMPTY_INTS).alias("rep"))
    walk = F.aggregate(
        F.array_sort(valid_positions),
        init,
        lambda acc, x: F.struct(
            x["v"].alias("prev"),
            F.when(acc["prev"] == x["v"], F.array_append(acc["rep"], x["i"])).otherwise(acc["rep"]).alias("rep"),
        ),
        lambda acc: acc["rep"],
    )
    return F.when(has_repeats, walk).otherwise(F.array().cast(EMPTY_INTS))


def _measure(values: Column, dtype: T.DataType) -> Column:
    """A measure's array in its type; integers may be written with a decimal point, as in `81.0`."""
    if not isinstance(dtype, T.IntegralType):
        return values.try_cast(T.ArrayType(dtype))
    return F.transform(values.try_cast("array<double>"), lambda v: F.when(v == F.floor(v), v.try_cast(dtype)))


def stage_section(
    docs: DataFrame,
    section: str,
    measures: Sequence[tuple[str, T.DataType]],
    parse: Callable[[Column], Column],
    carry: Sequence[str],
) -> DataFrame:
    """One row per document with the section's arrays prepared: the time
    texts, the parsed times, the count of times, the farthest position any
    array reaches, the repeated positions and the typed measure arrays."""
    m = F.col(section)
    time = m.getItem(TIME)
    others = F.map_values(F.map_filter(m, lambda k, v: k != F.lit(TIME)))
    reach = F.aggregate(others, F.lit(0), lambda acc, a: F.greatest(acc, array_length(a)))
    per_doc = docs.select(
        *carry,
        time.alias("_time"),
        F.transform(time, parse).alias("_parsed"),
        array_length(time).alias("_n_time"),
        F.coalesce(reach, F.lit(0)).alias("_reach"),
        *[_measure(m.getItem(name), dtype).alias(f"_m_{name}") for name, dtype in measures],
    )
    return per_doc.withColumn("_repeats", F.coalesce(_repeated_positions(F.col("_parsed")), F.array().cast(EMPTY_INTS)))


def with_rejected_positions(
    docs: DataFrame,
    section: str,
    parse: Callable[[Column], Column],
    name: str,
    measures: Sequence[tuple[str, T.DataType]] | None = None,
) -> DataFrame:
    """`docs` with column `section` replaced by `name`: its rejected positions, each with section, position, reason and text.

    With `measures`, `section` stays as a struct of its prepared arrays (see `stage_section`), without the texts of times.
    """
    others = [c for c in docs.columns if c != section]
    # A generator between both steps: the optimizer would otherwise compute the arrays again for every position.
    staged = keep_where(stage_section(docs, section, measures or (), parse, others), F.lit(True) | F.col("_n_time").isNull())
    arrays = [c for c in staged.columns if c not in (*others, "_time")]
    readings = [] if measures is None else [F.struct(*arrays).alias(section)]

    def reject(pos: Column, reason: Column, raw: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), pos.alias("position"), reason.alias("reason"), raw.alias("raw"))

    times = F.zip_with("_time", "_parsed", lambda text, time: F.struct(text.alias("text"), time.isNull().alias("bad")))
    numbered = F.transform(times, lambda t, pos: reject(pos, F.when(t["bad"], "bad_time"), t["text"]))
    bad = F.when(F.exists("_parsed", lambda time: time.isNull()), F.filter(numbered, lambda r: r["reason"].isNotNull()))
    repeated = F.transform("_repeats", lambda pos: reject(pos, F.lit("repeated_time"), F.get("_time", pos)))
    beyond = F.when(F.col("_reach") > F.col("_n_time"), F.sequence(F.col("_n_time"), F.col("_reach") - 1)).otherwise(F.array().cast(EMPTY_INTS))
    untimed = F.transform(beyond, lambda pos: reject(pos, F.lit("no_time"), F.lit(None).cast("string")))
    none = F.array().cast("array<struct<section:string,position:int,reason:string,raw:string>>")
    return staged.select(*others, *readings, F.concat(F.coalesce(bad, none), repeated, untimed).alias(name))


def explode_section(
    docs: DataFrame,
    section: str,
    measures: Sequence[tuple[str, T.DataType]],
    parse: Callable[[Column], Column],
    carry: Sequence[str],
    time_name: str,
) -> DataFrame:
    """One row per position of `section` in each document.

    `docs` holds a column `section` of type map<string, array<string>>.
    Output columns: `carry`, `position`, `time_text`, `time_name` (parsed),
    `reason` (null for a candidate) and one typed column per measure.
    """
    return explode_staged(stage_section(docs, section, measures, parse, carry), measures, carry, time_name)


def explode_staged(staged: DataFrame, measures: Sequence[tuple[str, T.DataType]], carry: Sequence[str], time_name: str) -> DataFrame:
    """`explode_section` for arrays that `stage_section` has prepared; without the texts of times there is no `time_text`."""
    n_pos = F.greatest(F.col("_n_time"), F.col("_reach"))
    positions = F.when(n_pos > 0, F.sequence(F.lit(0), n_pos - 1)).otherwise(F.array().cast(EMPTY_INTS))
    exploded = staged.select("*", F.explode(positions).alias("position"))
    pos = F.col("position")
    parsed = F.get(F.col("_parsed"), pos)
    reason = (
        F.when(pos >= F.col("_n_time"), F.lit("no_time"))
        .when(parsed.isNull(), F.lit("bad_time"))
        .when(F.array_contains(F.col("_repeats"), pos), F.lit("repeated_time"))
    )
    text = [F.when(pos < F.col("_n_time"), F.get(F.col("_time"), pos)).alias("time_text")] if "_time" in staged.columns else []
    return exploded.select(
        *carry,
        pos,
        *text,
        parsed.alias(time_name),
        reason.alias("reason"),
        *[F.get(F.col(f"_m_{name}"), pos).alias(name) for name, _ in measures],
    )


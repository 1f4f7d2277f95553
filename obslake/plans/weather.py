"""Weather silver layer: documents, rejects, dimensions and facts.

Each landed response is parsed once under an explicit schema. Sections are
read as maps from field name to array so that the field list of a document
is known without a second parse, while the measure lists in
`obslake.config` decide which arrays become columns and with which type.

Copies of the same request (identical rows) are removed after parsing, on
the small derived rows, never by shuffling payload text; payloads move only
when a small table is spread over the cores before its parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.config import (
    DAILY_MEASURES,
    HOURLY_MEASURES,
    LOC,
    LOC_TYPES,
    WEATHER_ARCHIVE,
    WEATHER_FORECAST,
)
from obslake.functions.keys import date_id, datetime_id, location_id, normalized_loc
from obslake.functions.timeparse import strict_date, strict_local_hour
from obslake.operators.gate import keep_where
from obslake.operators.latest import keep_first, latest_fetch_order
from obslake.operators.months import latest_hours
from obslake.operators.unnest import array_length, explode_section, explode_staged, stage_section, with_rejected_positions
from obslake.sources.tables import spread

CORRUPT = "_corrupt_record"

SECTION = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
UNITS = T.MapType(T.StringType(), T.StringType())

SECTION_TYPES = {"daily": SECTION, "hourly": SECTION, "daily_units": UNITS, "hourly_units": UNITS}
BOTH = ("daily", "hourly")


def payload_schema(sections: tuple[str, ...]) -> T.StructType:
    """Explicit schema of a weather response: the location tuple, the
    requested sections and the corrupt-record column.

    A job declares only the sections it reads, so the parser materializes
    nothing else (the hourly section is about 24 times the daily one). The
    whole text is still tokenized, so a syntax error anywhere marks the
    response invalid for every job.
    """
    document = T.StructType(
        [T.StructField(name, T.StringType()) for name in LOC] + [T.StructField(s, SECTION_TYPES[s]) for s in sections]
    )
    return T.StructType([T.StructField("doc", T.ArrayType(document)), T.StructField(CORRUPT, T.StringType())])


def _typed(value: Column, kind: T.DataType) -> Column:
    """A top-level field as its type; whole numbers may be written with a decimal point."""
    if isinstance(kind, T.LongType):
        number = value.try_cast("double")
        return F.coalesce(value.try_cast(kind), F.when(number == F.floor(number), number.try_cast(kind)))
    return value.try_cast(kind)


def _readable_arrays(section: str) -> Column:
    """The arrays of a section that also holds other values, which the schema does not take."""
    fields = F.from_json(F.get_json_object("payload", f"$.{section}"), UNITS, STRICT_JSON_FIELDS)
    return F.transform_values(fields, lambda _, v: F.from_json(v, "array<string>", STRICT_JSON_FIELDS))


# Strict JSON: double quotes only, no NaN/Infinity tokens; a record that does
# not parse is kept with its text in the corrupt-record column.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

STRICT_JSON_FIELDS = {k: v for k, v in STRICT_JSON.items() if k != "columnNameOfCorruptRecord"}

DOC_KEYS = ("request_id", "dataset", "chunk", "url", "fetched_at")


def parsed_payloads(payloads: DataFrame, sections: tuple[str, ...] = BOTH) -> DataFrame:
    """Landed responses (status 200) with their parsed document: the
    location tuple and the requested `sections`.

    One row per landed row; copies of a request are still present. `valid`
    is true for a strict JSON object with nothing but white space around it,
    whichever sections are asked for: the text is parsed as the only element
    of an array, which is null when its syntax is broken and has further
    elements when more than one value is there. Text that ends that array
    itself is told by the further keys beside it.
    """
    landed = spread(payloads.where(F.col("status") == 200))
    outer = F.concat(F.lit('{"doc":['), "payload", F.lit("]}"))
    alone = ~F.col("payload").rlike(r"[}]\s*\]") | (F.json_object_keys(outer) == F.array(F.lit("doc")))
    parsed = landed.select(*DOC_KEYS, "payload", F.from_json(outer, payload_schema(tuple(sections)), STRICT_JSON).alias("outer"), alone.alias("alone"))
    doc = F.get("outer.doc", F.lit(0))
    parsed = parsed.select(*DOC_KEYS, "payload", "outer", "alone", doc.alias("doc"))
    odd_types = F.col(f"outer.{CORRUPT}").isNotNull()

    def section(name: str) -> Column:
        whole = F.col(f"doc.{name}")
        if SECTION_TYPES[name] is not SECTION:
            return whole
        return F.when(odd_types & whole.isNull(), _readable_arrays(name)).otherwise(whole)

    typed = parsed.select(
        *DOC_KEYS,
        F.coalesce(F.col("doc").isNotNull() & (F.size("outer.doc") == 1) & F.col("alone"), F.lit(False)).alias("valid"),
        F.col("payload"),
        *[_typed(F.col(f"doc.{name}"), LOC_TYPES[name]).alias(name) for name in LOC],
        *[section(s).alias(s) for s in sections],
    )
    return typed.select(*DOC_KEYS, "valid", "payload", *normalized_loc(), *sections)


def without_valid_text(parsed: DataFrame) -> DataFrame:
    """Parsed responses that keep their text only where it is invalid, which is all that later steps read."""
    return parsed.withColumn("payload", F.when(~F.col("valid"), F.col("payload")))


def valid_documents(
    payloads: DataFrame, dataset: str | None = None, sections: tuple[str, ...] = ()
) -> DataFrame:
    """Parsed responses that are valid documents, optionally of one dataset,
    with the requested sections."""
    if dataset is not None:
        payloads = payloads.where(F.col("dataset") == dataset)
    return keep_where(parsed_payloads(payloads, sections), F.col("valid"))


def _section_measures(section: F.Column) -> F.Column:
    return F.array_sort(
        F.filter(F.coalesce(F.map_keys(section), F.array().cast("array<string>")), lambda k: k != "time")
    )


def document_parse(payloads: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per valid weather document, with array lengths and the
    measures each section carries; `also` names further columns to keep."""
    docs = valid_documents(payloads, sections=BOTH).select(
        "request_id",
        "dataset",
        "chunk",
        "fetched_at",
        *LOC,
        array_length(F.col("daily").getItem("time")).alias("n_daily"),
        array_length(F.col("hourly").getItem("time")).alias("n_hourly"),
        _section_measures(F.col("daily")).alias("daily_measures"),
        _section_measures(F.col("hourly")).alias("hourly_measures"),
        *also,
    )
    # Copies of a request are identical rows, so distinct keeps one each.
    return docs.distinct()


CARRY = ("request_id", "dataset", "chunk", "fetched_at", *LOC)


def daily_positions(docs: DataFrame) -> DataFrame:
    """Every daily position of each valid document, classified."""
    return explode_section(docs, "daily", DAILY_MEASURES, strict_date, CARRY, "date")


def hourly_positions(docs: DataFrame) -> DataFrame:
    """Every hourly position of each valid document, classified."""
    return explode_section(docs, "hourly", HOURLY_MEASURES, strict_local_hour, CARRY, "datetime")


REJECT_COLUMNS = ("request_id", "dataset", "section", "position", "reason", "raw")


def weather_rejects(payloads: DataFrame) -> DataFrame:
    """Quarantine: invalid documents and bad array positions, with a reason."""
    return rejects_from(parsed_payloads(payloads, BOTH))


SECTIONS = {"daily": (strict_date, DAILY_MEASURES), "hourly": (strict_local_hour, HOURLY_MEASURES)}


def staged_documents(parsed: DataFrame, readings: tuple[str, ...] = BOTH) -> DataFrame:
    """Already parsed payloads (see `parsed_payloads`) as the tables need them: their rejects, and the prepared arrays of the
    sections that `readings` names.

    Numbers in arrays take a fraction of the room that their texts take, so these rows can be stored where several tables
    are made from one parse.
    """
    rows = parsed
    for section, (parse, measures) in SECTIONS.items():
        rows = with_rejected_positions(rows, section, parse, f"{section}_rejects", measures if section in readings else None)
    kept = "array<struct<section:string,position:int,reason:string,raw:string>>"
    whole = F.struct(F.lit("document"), F.lit(None).cast("int"), F.lit("not_json"), F.col("payload"))
    found = F.when(F.col("valid"), F.concat("daily_rejects", "hourly_rejects")).otherwise(F.array(whole).cast(kept))
    return rows.select("request_id", "dataset", "chunk", "fetched_at", "valid", *LOC, *readings, found.alias("rejects"))


def rejects_from(parsed: DataFrame) -> DataFrame:
    """Rejects of already parsed payloads, in one pass over them."""
    return staged_rejects(staged_documents(parsed, ()))


def staged_rejects(staged: DataFrame) -> DataFrame:
    """Rejects of `staged_documents`."""
    # Spark would turn an inline of the plain column into a filter at the scan, which parses all responses twice.
    return staged.select("request_id", "dataset", F.inline(F.transform("rejects", lambda reject: reject))).distinct()


def _staged_readings(staged: DataFrame, section: str) -> DataFrame:
    return _valid(staged, WEATHER_ARCHIVE).select(*CARRY, f"{section}.*")


def staged_daily_fact(staged: DataFrame) -> DataFrame:
    """Daily fact of the archive responses among `staged_documents`, with the response that each row comes from."""
    rows = explode_staged(_staged_readings(staged, "daily"), DAILY_MEASURES, CARRY, "date")
    return merge_daily(rows.where(F.col("reason").isNull()).drop("reason"), keep_source=True)


def staged_hourly_fact(staged: DataFrame) -> DataFrame:
    """Hourly fact of the archive responses among `staged_documents`, with the response that each row comes from."""
    return _latest_hourly(_staged_readings(staged, "hourly"), keep_source=True)


def daily_candidates(payloads: DataFrame, dataset: str | None = WEATHER_ARCHIVE) -> DataFrame:
    """Daily readings of valid documents before merging across documents."""
    if dataset is not None:
        payloads = payloads.where(F.col("dataset") == dataset)
    return daily_candidates_from(parsed_payloads(payloads, ("daily",)), dataset)


def hourly_candidates(payloads: DataFrame, dataset: str | None = WEATHER_ARCHIVE) -> DataFrame:
    """Hourly readings of valid documents before merging across documents."""
    if dataset is not None:
        payloads = payloads.where(F.col("dataset") == dataset)
    return hourly_candidates_from(parsed_payloads(payloads, ("hourly",)), dataset)


def _valid(parsed: DataFrame, dataset: str | None) -> DataFrame:
    if dataset is not None:
        parsed = parsed.where(F.col("dataset") == dataset)
    return keep_where(parsed, F.col("valid"))


def daily_candidates_from(parsed: DataFrame, dataset: str | None = WEATHER_ARCHIVE) -> DataFrame:
    """Daily readings of already parsed responses (with the `daily` section)."""
    return daily_positions(_valid(parsed, dataset)).where(F.col("reason").isNull()).drop("reason", "time_text")


def hourly_candidates_from(parsed: DataFrame, dataset: str | None = WEATHER_ARCHIVE) -> DataFrame:
    """Hourly readings of already parsed responses (with the `hourly` section)."""
    return hourly_positions(_valid(parsed, dataset)).where(F.col("reason").isNull()).drop("reason", "time_text")


DAILY_FACT_COLUMNS = (
    "location_id",
    *LOC,
    "date_id",
    "date",
    *(name for name, _ in DAILY_MEASURES),
    "year",
    "month",
)

HOURLY_FACT_COLUMNS = (
    "location_id",
    *LOC,
    "datetime_id",
    "datetime",
    *(name for name, _ in HOURLY_MEASURES),
    "year",
    "month",
)


SOURCE_COLUMNS = ("source_request_id", "source_fetched_at")


def _source(keep: bool) -> list:
    """The winning document of each fact row, kept in stored tables so later
    merges can apply the latest-fetch rule."""
    if not keep:
        return []
    return [F.col("request_id").alias("source_request_id"), F.col("fetched_at").alias("source_fetched_at")]


def merge_daily(candidates: DataFrame, keep_source: bool = False) -> DataFrame:
    """One row per location and date; the latest fetch supplies every value."""
    latest = keep_first(candidates, [*LOC, "date"], latest_fetch_order())
    return latest.select(
        location_id().alias("location_id"),
        *LOC,
        date_id(F.col("date")).alias("date_id"),
        "date",
        *(name for name, _ in DAILY_MEASURES),
        *_source(keep_source),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
    )


def merge_hourly(candidates: DataFrame, keep_source: bool = False) -> DataFrame:
    """One row per location and local hour; the latest fetch supplies every value."""
    return _hourly_fact(keep_first(candidates, [*LOC, "datetime"], latest_fetch_order()), keep_source)


def hourly_fact_from(
    parsed: DataFrame, dataset: str | None = WEATHER_ARCHIVE, keep_source: bool = False, within: DataFrame | None = None
) -> DataFrame:
    """The rows of `merge_hourly(hourly_candidates_from(parsed, dataset))`, found month by month instead of hour by hour."""
    return _latest_hourly(stage_section(_valid(parsed, dataset), "hourly", HOURLY_MEASURES, strict_local_hour, CARRY), keep_source, within)


def _latest_hourly(docs: DataFrame, keep_source: bool, within: DataFrame | None = None) -> DataFrame:
    names = [name for name, _ in HOURLY_MEASURES]
    return _hourly_fact(latest_hours(docs, LOC, latest_fetch_order(), "datetime", names, within), keep_source)


def _hourly_fact(latest: DataFrame, keep_source: bool) -> DataFrame:
    return latest.select(
        location_id().alias("location_id"),
        *LOC,
        datetime_id(F.col("datetime")).alias("datetime_id"),
        "datetime",
        *(name for name, _ in HOURLY_MEASURES),
        *_source(keep_source),
        F.year("datetime").alias("year"),
        F.month("datetime").alias("month"),
    )


def weather_daily_fact(payloads: DataFrame) -> DataFrame:
    """Daily fact of the archive responses among `payloads`."""
    return merge_daily(daily_candidates(payloads))


def weather_hourly_fact(payloads: DataFrame, within: DataFrame | None = None) -> DataFrame:
    """Hourly fact of the archive responses among `payloads`; `within` limits it to months of places (see `latest_hours`)."""
    archive = payloads.where(F.col("dataset") == WEATHER_ARCHIVE)
    return hourly_fact_from(parsed_payloads(archive, ("hourly",)), within=within)


def location_dimension(payloads: DataFrame) -> DataFrame:
    """One row per distinct location tuple of valid documents (both datasets)."""
    return location_dimension_from(parsed_payloads(payloads, ()))


def location_dimension_from(parsed: DataFrame) -> DataFrame:
    """Location dimension of already parsed responses."""
    locs = _valid(parsed, None).select(*LOC).distinct()
    return locs.select(location_id().alias("location_id"), *LOC)


def archive_locations(parsed: DataFrame) -> DataFrame:
    """Distinct location tuples of already parsed archive responses."""
    return _valid(parsed, WEATHER_ARCHIVE).select(*LOC).distinct()


def date_dimension(daily_fact: DataFrame) -> DataFrame:
    """Dates present in the daily fact, with calendar parts (1 = Sunday)."""
    d = F.col("date")
    return (
        daily_fact.select("date")
        .distinct()
        .select(
            date_id(d).alias("date_id"),
            d.alias("date"),
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
            F.dayofweek(d).alias("day_of_week"),
            F.quarter(d).alias("quarter"),
        )
    )


def datetime_dimension(hourly_fact: DataFrame) -> DataFrame:
    """Local wall-clock hours present in the hourly fact, with calendar parts."""
    ts = F.col("datetime")
    return (
        hourly_fact.select("datetime")
        .distinct()
        .select(
            datetime_id(ts).alias("datetime_id"),
            ts.alias("datetime"),
            ts.alias("timestamp"),
            F.to_date(ts).alias("date"),
            F.year(ts).alias("year"),
            F.month(ts).alias("month"),
            F.dayofmonth(ts).alias("day"),
            F.hour(ts).alias("hour"),
            F.dayofweek(ts).alias("day_of_week"),
        )
    )


def weather_forecast_hourly(payloads: DataFrame) -> DataFrame:
    """Every hourly value of every valid forecast document, kept per issue."""
    rows = hourly_candidates(payloads, WEATHER_FORECAST)
    issue = F.col("chunk").try_cast("date")
    # Copies of one response give identical rows; distinct keeps one each.
    return rows.select(
        "request_id",
        "fetched_at",
        issue.alias("issue_date"),
        location_id().alias("location_id"),
        "latitude",
        "longitude",
        "timezone",
        "datetime",
        F.datediff(F.to_date("datetime"), issue).alias("lead_day"),
        *(name for name, _ in HOURLY_MEASURES),
    ).distinct()

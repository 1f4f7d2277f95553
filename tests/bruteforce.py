"""Plain-Python versions of the weather silver tables, row by row.

They read the same Parquet tables with pyarrow, parse each payload with
Python's json module and follow the table definitions literally. Tests
compare the Spark jobs against them on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

from obslake.config import DAILY_MEASURES, HOURLY_MEASURES, LOC
from pyspark.sql import types as T

DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
HOUR_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$")


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _reject_constant(token):
    raise ValueError(token)


def strict_object(text):
    if text is None:
        return None
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def parse_date(text):
    if not isinstance(text, str) or not DATE_RE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def parse_hour(text):
    if not isinstance(text, str) or not HOUR_RE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def _num(x, dtype):
    if x is None or isinstance(x, (dict, list)):
        return None
    if isinstance(dtype, T.LongType):
        if isinstance(x, bool):
            return None
        if isinstance(x, int):
            return x
        return None
    if isinstance(x, bool):
        return None
    try:
        return float(x)
    except (TypeError, ValueError):
        return None


def _fold(v):
    return v + 0.0 if isinstance(v, float) else v


def loc_of(doc: dict) -> tuple:
    out = []
    for name in LOC:
        v = doc.get(name)
        if name in ("latitude", "longitude", "elevation") and v is not None:
            v = _fold(float(v))
        out.append(v)
    return tuple(out)


def landed(payload_rows):
    """Distinct request_id rows with status 200."""
    seen = {}
    for r in payload_rows:
        if r["status"] == 200 and r["request_id"] not in seen:
            seen[r["request_id"]] = r
    return list(seen.values())


def documents(payload_rows):
    out = []
    for r in landed(payload_rows):
        doc = strict_object(r["payload"])
        if doc is not None and r["payload"].strip().endswith("}"):
            out.append((r, doc))
    return out


def positions(r, doc, section, measures, parse):
    """Yield (position, time_text, parsed, reason, values) for a section."""
    sec = doc.get(section) or {}
    time = sec.get("time") or []
    n_time = len(time)
    reach = max([len(v) for k, v in sec.items() if k != "time" and isinstance(v, list)] + [0])
    seen = set()
    for pos in range(max(n_time, reach)):
        if pos >= n_time:
            yield pos, None, None, "no_time", None
            continue
        text = time[pos]
        parsed = parse(text)
        if parsed is None:
            yield pos, text, None, "bad_time", None
            continue
        if parsed in seen:
            yield pos, text, parsed, "repeated_time", None
            continue
        seen.add(parsed)
        values = {}
        for name, dtype in measures:
            arr = sec.get(name)
            v = arr[pos] if isinstance(arr, list) and pos < len(arr) else None
            values[name] = _num(v, dtype)
        yield pos, text, parsed, None, values


def rejects(payload_rows):
    out = set()
    for r in landed(payload_rows):
        doc = strict_object(r["payload"])
        if doc is None or not r["payload"].strip().endswith("}"):
            out.add((r["request_id"], r["dataset"], "document", None, "not_json", r["payload"]))
            continue
        for section, measures, parse in (
            ("daily", DAILY_MEASURES, parse_date),
            ("hourly", HOURLY_MEASURES, parse_hour),
        ):
            for pos, text, _, reason, _ in positions(r, doc, section, measures, parse):
                if reason is not None:
                    raw = None if reason == "no_time" else text
                    out.add((r["request_id"], r["dataset"], section, pos, reason, raw))
    return out


def fact(payload_rows, section, dataset="weather_archive"):
    measures = DAILY_MEASURES if section == "daily" else HOURLY_MEASURES
    parse = parse_date if section == "daily" else parse_hour
    best = {}
    for r, doc in documents(payload_rows):
        if r["dataset"] != dataset:
            continue
        loc = loc_of(doc)
        order = (r["fetched_at"], r["request_id"])
        for pos, text, parsed, reason, values in positions(r, doc, section, measures, parse):
            if reason is not None:
                continue
            key = loc + (parsed,)
            if key not in best or order > best[key][0]:
                best[key] = (order, values, r["request_id"])
    return {k: v[1] for k, v in best.items()}


def same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def forecast_rows(payload_rows):
    """weather_forecast_hourly rows as dicts (one per document and valid
    hourly position)."""
    out = []
    for r, doc in documents(payload_rows):
        if r["dataset"] != "weather_forecast":
            continue
        loc = loc_of(doc)
        issue = dt.date.fromisoformat(r["chunk"])
        for pos, text, parsed, reason, values in positions(r, doc, "hourly", HOURLY_MEASURES, parse_hour):
            if reason is None:
                row = dict(zip(LOC, loc))
                row.update(values)
                row.update(
                    request_id=r["request_id"], fetched_at=r["fetched_at"], datetime=parsed,
                    lead_day=(parsed.date() - issue).days,
                )
                out.append(row)
    return out


def fact_rows(payload_rows, section):
    key_name = "date" if section == "daily" else "datetime"
    out = []
    for key, values in fact(payload_rows, section).items():
        row = dict(zip(LOC, key[:6]))
        row[key_name] = key[6]
        row.update(values)
        out.append(row)
    return out

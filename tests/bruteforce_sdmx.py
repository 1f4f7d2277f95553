"""Plain-Python versions of the statistics silver tables, parsed with the
standard library's XML parser, for comparison with the Spark jobs."""

from __future__ import annotations

import gzip
import math
import re
import xml.etree.ElementTree as ET

from tests.bruteforce import rows

DIMS = ("geo", "unit", "indic_de", "freq")


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def decode(body):
    if body is None:
        return None
    data = bytes(body)
    if data[:2] == b"\x1f\x8b":
        try:
            data = gzip.decompress(data)
        except Exception:
            return None
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None


def landed(root):
    seen = {}
    for r in rows(root, "sdmx_payloads"):
        if r["status"] == 200 and r["request_id"] not in seen:
            seen[r["request_id"]] = r
    return list(seen.values())


def parse(root):
    """(request_id, fetched_at, ok, [series]) per landed response; a series is
    (key dict, [(period, value)])."""
    out = []
    for r in landed(root):
        text = decode(r["body"])
        try:
            tree = ET.fromstring(text) if text is not None else None
        except ET.ParseError:
            tree = None
        if tree is None:
            out.append((r, False, []))
            continue
        series = []
        for el in tree.iter():
            if local(el.tag) != "Series":
                continue
            key = {}
            obs = []
            for child in el:
                if local(child.tag) == "SeriesKey":
                    for v in child:
                        if local(v.tag) == "Value" and v.get("id") is not None:
                            key[v.get("id")] = v.get("value")
                elif local(child.tag) == "Obs":
                    period = value = None
                    for part in child:
                        if local(part.tag) == "ObsDimension":
                            period = part.get("value")
                        elif local(part.tag) == "ObsValue":
                            value = part.get("value")
                    obs.append((period, value))
            series.append((key, obs))
        out.append((r, True, series))
    return out


def as_number(text):
    try:
        return float(text)
    except ValueError:
        return None


def observations(root, filters):
    best = {}
    for r, ok, series in parse(root):
        for si, (key, obs) in enumerate(series):
            if not key:
                continue
            dims = tuple(key.get(d) for d in DIMS)
            for oi, (period, value) in enumerate(obs):
                if period is None or value is None:
                    continue
                if not re.fullmatch(r"[0-9]+", period) or as_number(value) is None:
                    continue
                if any(filters.get(d) and dims[i] not in filters[d] for i, d in enumerate(DIMS)):
                    continue
                if filters.get("time") and period not in filters["time"]:
                    continue
                k = dims + (int(period),)
                order = (r["fetched_at"], r["request_id"], si, oi)
                if k not in best or order > best[k][0]:
                    best[k] = (order, float(value))
    return {k: v[1] for k, v in best.items()}


def rejects(root):
    out = set()
    for r, ok, series in parse(root):
        if not ok:
            out.add((r["request_id"], "not_xml", None, None, None))
            continue
        for si, (key, obs) in enumerate(series):
            if not key:
                out.add((r["request_id"], "no_key", si, None, None))
                continue
            for oi, (period, value) in enumerate(obs):
                if period is None or value is None:
                    continue
                if not re.fullmatch(r"[0-9]+", period):
                    out.add((r["request_id"], "bad_period", si, oi, period))
                elif as_number(value) is None:
                    out.add((r["request_id"], "bad_value", si, oi, value))
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b

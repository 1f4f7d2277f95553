"""Fetching requests on executors.

A request table (one row per request, with a `url`) is fetched inside
`mapInPandas`, so requests spread over the cluster's tasks and concurrency is
bounded by the table's partition count. Each request gets up to
`max_attempts` attempts, with exponential backoff, when the failure is worth
retrying: a connection error, a timeout, HTTP 429 or a 5xx status. Other
failures end at once. The requests of a task wait for their next attempts
together. Every request yields exactly one row: the body (or null), the last
status, the attempts made and the error text.

The transport is a plain function `(url, timeout) -> (status, body bytes)`
that raises `OSError` for connection failures; tests pass one that replays
stored responses.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Responses a task holds before it passes them on.
BATCH = 16

Transport = Callable[[str, float], tuple[int, bytes]]


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """GET a URL; HTTP errors return their status and body."""
    request = urllib.request.Request(url, headers={"Accept-Encoding": "identity"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as err:
        return err.code, err.read() or b""


def retryable(status: int | None) -> bool:
    """Connection failures (no status), 429 and 5xx are worth another try."""
    return status is None or status == 429 or status >= 500


def fetch_each(
    urls: Iterable[str], transport: Transport, max_attempts: int, backoff: float, timeout: float
) -> Iterator[tuple[int, bytes | None, int | None, int, str | None]]:
    """Fetch URLs one at a time: (position, body, status, attempts, error), in the order in which they are settled.

    Failed requests wait for their next attempt together, while others are fetched, so a service that fails often costs a
    task one wait for each further attempt, not one for each request.
    """
    waiting = [(0.0, position, url) for position, url in enumerate(urls)]
    for attempt in range(1, max_attempts + 1):
        failed = []
        for due, position, url in waiting:
            time.sleep(max(0.0, due - time.monotonic()))
            try:
                status, body = transport(url, timeout)
            except (OSError, http.client.HTTPException) as exc:
                status, body, error = None, None, f"{type(exc).__name__}: {exc}"
            else:
                error = f"HTTP {status}"
            if status == 200:
                yield position, body, status, attempt, None
            elif not retryable(status) or attempt == max_attempts:
                yield position, None, status, attempt, error
            else:
                failed.append((time.monotonic() + backoff * 2 ** (attempt - 1), position, url))
        waiting = failed


def fetch(
    requests: DataFrame,
    transport: Transport = http_get,
    *,
    body_type: str = "text",
    max_attempts: int = 3,
    backoff: float = 1.5,
    timeout: float = 30.0,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch every request of `requests` (which must have `url`).

    Requests are spread round-robin over `partitions` tasks (default: the
    session's parallelism), which bounds concurrent calls to the service.
    Output: the request columns, then `payload` (text) or `body` (bytes) by
    `body_type`, `status`, `attempts`, `error` and `fetched_at`.
    """
    if body_type not in ("text", "bytes"):
        raise ValueError("body_type is 'text' or 'bytes'")
    body_name = "payload" if body_type == "text" else "body"
    out_schema = T.StructType(
        list(requests.schema.fields)
        + [
            T.StructField(body_name, T.StringType() if body_type == "text" else T.BinaryType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("attempts", T.IntegerType()),
            T.StructField("error", T.StringType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            settled = fetch_each(batch["url"], transport, max_attempts, backoff, timeout)
            while some := [(*result, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) for result in islice(settled, BATCH)]:
                positions, bodies, statuses, attempts, errors, times = zip(*some)
                if body_type == "text":
                    bodies = [body if body is None else body.decode("utf-8", errors="replace") for body in bodies]
                out = batch.iloc[list(positions)].copy()
                out[body_name] = bodies
                out["status"] = pd.array(statuses, dtype="Int32")
                out["attempts"] = pd.array(attempts, dtype="Int32")
                out["error"] = errors
                out["fetched_at"] = pd.to_datetime(times)
                yield out

    if partitions is None:
        try:
            partitions = requests.sparkSession.sparkContext.defaultParallelism
        except Exception:
            partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = partitions
    return requests.repartition(n).mapInPandas(run, out_schema)

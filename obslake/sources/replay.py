"""Answering requests from stored responses instead of the remote services.

A lake can so be rebuilt, moved or tested without fetching anything again. A service is any function from a request table
(`request_id`, `dataset`, `chunk`, `url`) to responses with the columns of the landed tables; `obslake.plans.ingest.remote`
is the one that calls the network.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.functions.keys import fold_negative_zero
from obslake.functions.url import decoded_query_param, query_param
from obslake.operators.latest import keep_first, latest_fetch_order
from obslake.sources import storage

Service = Callable[[DataFrame], DataFrame]

PLACE = ("asked_latitude", "asked_longitude", "asked_timezone")


def asked_place() -> list[Column]:
    """The coordinates, as numbers, and the time zone that a weather `url` asks for."""
    url = F.col("url")
    numbers = [fold_negative_zero(query_param(url, name).try_cast("double")) for name in ("latitude", "longitude")]
    values = [*numbers, decoded_query_param(url, "timezone")]
    return [value.alias(name) for name, value in zip(PLACE, values)]


def weather(stored: DataFrame, every_issue: bool = False) -> Service:
    """Weather requests answered from `stored` responses to the same place and time zone.

    An archive request gets the latest response for its chunk. With `every_issue`, all responses count whatever their chunk, as
    if the forecasts of every day had just been fetched. Requests without an answer are not sent.
    """
    good = stored.where(F.col("status") == 200)

    def answer(requests: DataFrame) -> DataFrame:
        keys = ["dataset", *PLACE] if every_issue else ["dataset", "chunk", *PLACE]
        asked = requests.select("*", *asked_place()).select(*keys).distinct()
        known = good.select("request_id", "fetched_at", "dataset", "chunk", *asked_place()).join(asked, keys, "left_semi")
        if not every_issue:
            known = keep_first(known, keys, latest_fetch_order())
        # Stored first, the ids are known to be few beside the responses, whose texts then stay where they are.
        ids = storage.kept(known.select("request_id").distinct(), f"{storage.fresh_lake_root(requests.sparkSession)}/answers")
        return good.join(ids, "request_id", "left_semi")

    return answer


def statistics(stored: DataFrame) -> Service:
    """Statistics requests answered with all successful `stored` responses of their datasets."""
    return lambda requests: stored.where(F.col("status") == 200).join(requests.select("dataset").distinct(), "dataset", "left_semi")

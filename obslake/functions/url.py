"""Reading request URLs: query parameters and their decoded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def query_param(url: Column, name: str) -> Column:
    """Raw (still percent-encoded) value of query parameter `name`, null
    when absent or when the URL does not parse."""
    return F.call_function("try_parse_url", url, F.lit("QUERY"), F.lit(name))


def decoded_query_param(url: Column, name: str) -> Column:
    """Percent-decoded value of query parameter `name`."""
    return F.call_function("try_url_decode", query_param(url, name))

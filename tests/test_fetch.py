"""Requests that fail wait together. The service is made up."""

from __future__ import annotations

import time

from obslake.sources import fetch


def test_many_failures_cost_one_wait_for_each_attempt():
    calls = []

    def down(url, timeout):
        calls.append(url)
        if url == "gone":
            return 404, b""
        if url == "late" and calls.count(url) == 2:
            return 200, b"body"
        raise OSError("made up")

    urls = [f"u{i}" for i in range(50)] + ["gone", "late"]
    start = time.monotonic()
    found = {urls[position]: rest for position, *rest in fetch.fetch_each(urls, down, 3, 0.1, 1.0)}
    assert 0.3 <= time.monotonic() - start < 3
    assert found.pop("gone") == [None, 404, 1, "HTTP 404"] and found.pop("late") == [b"body", 200, 2, None]
    assert len(found) == 50 and all(rest == [None, None, 3, "OSError: made up"] for rest in found.values())

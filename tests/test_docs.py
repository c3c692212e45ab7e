"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from graftline.catalog import QUERIES


def test_every_query_is_documented():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"(?m)^\| `(\w+)` \|", page[page.index("## ") :]) == list(QUERIES)

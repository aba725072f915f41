"""Wildcard name patterns, where ``*`` matches any text and all other characters are literal."""

from __future__ import annotations

import re


def wildcard_to_regex(pattern: str) -> str:
    """Convert a wildcard pattern to a regex valid in both Python and Spark. Match it against the full name."""
    return "(?s)" + ".*".join(map(re.escape, pattern.split("*")))

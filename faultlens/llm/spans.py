"""Editing texts by spans, with built-in expressions only.

A span is a struct with ``start`` and ``end``, in code points from 0, the end excluded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultlens.llm.frames import evaluate_once

_CHUNK_CHARS = 1024


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """``text`` with ``replacement`` in place of each run of spans that overlap or touch, in any order.

    Without spans, the text stays as it is, even if null. The time is linear in the text and the spans.
    """
    # With starts and ends sorted separately, uncovered text lies between one end and the start of the next rank.
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(F.sort_array(spans["start"]), F.length(text))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )

    def outer_or_filled(last: Column) -> Column:
        return F.filter(
            gaps,
            lambda gap, place: (place == 0)
            | (place == last)
            | (gap["end"] > gap["start"]),
        )

    kept = evaluate_once(F.size(spans), outer_or_filled)
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    pieces = evaluate_once(
        pages,
        lambda paged: F.transform(
            kept, lambda gap: _substring_from_chunks(paged, gap["start"], gap["end"])
        ),
    )
    return F.when(F.size(spans) > 0, F.array_join(pieces, replacement)).otherwise(text)


def _substring_from_chunks(pages: Column, start: Column, end: Column) -> Column:
    """A substring taken from its own pages, since ``substr`` walks a UTF-8 text from its beginning."""
    first, last = (
        F.floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    return F.substr(
        F.array_join(F.slice(pages, first + 1, last - first + 1), ""),
        start % _CHUNK_CHARS + 1,
        end - start,
    )

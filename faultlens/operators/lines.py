"""Parse and serialize CSV lines. Lines are split at every comma; quoting is not supported."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.fields import is_safe_unquoted, parse_field, format_field
from faultlens.operators.events import drop_null_keys, with_event_time
from faultlens.schemas import MACHINE_JOB_KEY, TRACE_LAYOUTS, WIRE_LAYOUT, Layout, names


def parse_lines(
    df: DataFrame,
    line: Column,
    layout: Layout,
    fields: Collection[str] | None = None,
    empty_text_is_null: bool = False,
) -> DataFrame:
    """Add one typed column per field of ``line``, or only for those in ``fields``. No rows are dropped.

    Extra fields are ignored; missing and malformed ones are null. The split and the casts are each wrapped in a
    single-row generator. As plain projections they would be inlined and re-evaluated in every downstream filter.
    """
    if unknown := set(fields or ()) - set(names(layout)):
        raise ValueError(f"the layout has no fields named {sorted(unknown)}")
    selected = {
        position: field
        for position, field in enumerate(layout)
        if fields is None or field.name in fields
    }

    parsed_columns = []
    for position, field in selected.items():
        raw_value = F.get("_texts", position)
        if empty_text_is_null and field.type == "string":
            raw_value = F.when(raw_value != "", raw_value)
        parsed_columns.append(parse_field(raw_value, field.type).alias(field.name))

    tokens = F.split(line, ",", max(selected) + 2)
    tokenized = df.select("*", F.explode(F.array(tokens)).alias("_texts"))
    return tokenized.select(*df.columns, F.inline(F.array(F.struct(*parsed_columns))))


def parse_trace_lines(df: DataFrame, table: str, line_col: str = "value") -> DataFrame:
    """Replace ``line_col`` with the parsed fields of a trace table. Lines that are empty or all spaces are skipped."""
    non_blank = df.filter(F.trim(line_col) != "")
    return parse_lines(
        non_blank, F.col(line_col), TRACE_LAYOUTS[table], empty_text_is_null=True
    ).drop(line_col)


def decode_payload(payload_col: str = "payload") -> Column:
    """Decode a binary message payload as UTF-8."""
    return F.col(payload_col).cast("string")


def parse_messages(
    messages: DataFrame, fields: Collection[str] | None = None
) -> DataFrame:
    """Parse each payload into its wire-format fields, or just ``fields``, and add the event time as ``event_ts``."""
    selected = None if fields is None else {"time_ms", *fields}
    return with_event_time(
        parse_lines(messages, decode_payload(), WIRE_LAYOUT, selected), "time_ms", "ms"
    )


def live_events(
    messages: DataFrame,
    required: Sequence[str] = MACHINE_JOB_KEY,
    optional: Sequence[str] = ("event_type",),
) -> DataFrame:
    """Parse only the named fields, and drop messages missing the event time or any ``required`` field."""
    return drop_null_keys(
        parse_messages(messages, [*required, *optional]), ["event_ts", *required]
    )


def arrival_lag_ms() -> Column:
    """Return a parsed message's lag from event time to broker arrival; negative if the producer's clock is ahead."""
    return F.unix_millis("broker_ts") - F.col("time_ms")


def encode_line(layout: Layout = WIRE_LAYOUT, **overrides: Column) -> Column:
    """Serialize a row as a CSV line with every field of ``layout``. ``overrides`` replace columns of the same name."""
    return F.concat_ws(
        ",",
        *(
            format_field(overrides.get(field.name, F.col(field.name)), field.type)
            for field in layout
        ),
    )


def is_encodable(layout: Layout = WIRE_LAYOUT) -> Column:
    """Check whether a row round-trips through encoding and parsing unchanged."""
    checks = (
        is_safe_unquoted(F.col(field.name))
        for field in layout
        if field.type == "string"
    )
    return reduce(and_, checks, F.lit(True))

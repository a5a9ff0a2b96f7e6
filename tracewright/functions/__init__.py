"""Column expressions shared by the operators: parsing, escaping, labels."""

from tracewright.functions.parsing import epoch_ms_to_ts, strict_long, ts_to_epoch_ms, utc_day
from tracewright.functions.text import (
    dot_escape,
    percent_encode_bytes,
    place_label,
    xml_escape,
)

__all__ = [
    "dot_escape",
    "epoch_ms_to_ts",
    "percent_encode_bytes",
    "place_label",
    "strict_long",
    "ts_to_epoch_ms",
    "utc_day",
    "xml_escape",
]

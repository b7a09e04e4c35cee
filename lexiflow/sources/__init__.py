"""Readers that turn files and literals into DataFrames with declared schemas."""

from lexiflow.sources.tables import range_source, read_table, records_source
from lexiflow.sources.labelled import (
    LABEL_PATTERN,
    labelled_text_scan,
    malformed_lines,
    read_text_lines,
    regex_filter,
    split_label_text,
)

__all__ = [
    "LABEL_PATTERN",
    "labelled_text_scan",
    "malformed_lines",
    "range_source",
    "read_table",
    "read_text_lines",
    "records_source",
    "regex_filter",
    "split_label_text",
]

"""DataFrame -> DataFrame operators."""

from lexiflow.operators.frequency import (
    explode_words,
    frequency_sort,
    keyed_frequency,
    line_words,
    lowercase_words,
    top_k,
    word_frequencies,
)
from lexiflow.operators.linkage import record_links
from lexiflow.operators.ordering import global_rank, running_totals
from lexiflow.operators.records import (
    SchemaMismatch,
    changed_rows,
    conform,
    label_filter,
    not_null_filter,
    preview,
    project_defaults,
    union_all,
)

__all__ = [
    "SchemaMismatch",
    "changed_rows",
    "conform",
    "explode_words",
    "frequency_sort",
    "global_rank",
    "keyed_frequency",
    "label_filter",
    "line_words",
    "lowercase_words",
    "not_null_filter",
    "preview",
    "project_defaults",
    "record_links",
    "running_totals",
    "top_k",
    "union_all",
    "word_frequencies",
]

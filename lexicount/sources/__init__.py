"""Table loaders, text-file readers and delimited-text writers."""

from lexicount.sources.sinks import delimited_line, write_delimited, write_partitioned_delimited
from lexicount.sources.tables import (
    clean_text_lines,
    documents,
    line_feed,
    parse_record_lines,
    read_table,
    record_lines,
    saved_count_lines,
    spread,
    table_path,
    text_lines,
)
from lexicount.sources.text_files import (
    read_key_values,
    read_lines,
    read_numbered_lines,
    read_saved_counts,
)

__all__ = [
    "clean_text_lines",
    "delimited_line",
    "documents",
    "line_feed",
    "parse_record_lines",
    "read_key_values",
    "read_lines",
    "read_numbered_lines",
    "read_saved_counts",
    "read_table",
    "record_lines",
    "saved_count_lines",
    "spread",
    "table_path",
    "text_lines",
    "write_delimited",
    "write_partitioned_delimited",
]

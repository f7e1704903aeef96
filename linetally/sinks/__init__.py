"""Text sinks with an overwrite guard."""

from linetally.sinks.text import (
    OutputOverlapsInput,
    as_text,
    check_output_path,
    read_text_lines,
    sink_key_clustered,
    sink_kv_text,
    sink_overwrite,
    tab_line,
)

__all__ = [
    "OutputOverlapsInput",
    "as_text",
    "check_output_path",
    "read_text_lines",
    "sink_key_clustered",
    "sink_kv_text",
    "sink_overwrite",
    "tab_line",
]

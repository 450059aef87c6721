"""Sinks: CSV and JSON writers."""
from tidyflow.sinks.json import json_array_sink, json_lines_sink, json_parse_records, json_records

__all__ = [
    "json_array_sink",
    "json_lines_sink",
    "json_parse_records",
    "json_records",
]

"""Sources: CSV readers, landing-directory listings and item files."""

from tidyflow.sources.csv import csv_scan_inferred, csv_scan_strings, csv_scan_typed
from tidyflow.sources.files import file_lines, file_listing
from tidyflow.sources.items import ITEM_SCHEMA, read_landed_items

__all__ = [
    "ITEM_SCHEMA",
    "csv_scan_inferred",
    "csv_scan_strings",
    "csv_scan_typed",
    "file_lines",
    "file_listing",
    "read_landed_items",
]

"""Table scans, text files and exports."""

from .files import (from_rows, parse_delimited, read_csv, read_csv_back, read_csv_inferred,
                    read_fields, read_lines, write_csv, write_lines, write_partitioned)
from .tables import COUNT_COLUMNS, SCHEMAS, read_table

__all__ = ["from_rows", "parse_delimited", "read_csv", "read_csv_back", "read_csv_inferred",
           "read_fields", "read_lines", "write_csv", "write_lines", "write_partitioned", "COUNT_COLUMNS",
           "SCHEMAS", "read_table"]

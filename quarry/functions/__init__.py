"""Column -> Column helpers over Spark built-ins."""

from .colors import DESTINATION_COLOR, SOURCE_COLOR, node_color
from .dates import calendar_parts, parse_day, parse_month, parse_time
from .numbers import cast_lenient, count_unreadable, parse_count, parse_whole_number, round_to
from .text import clean_label, recode, split_field, split_words, strip_text, unique_items

__all__ = [
    "DESTINATION_COLOR", "SOURCE_COLOR", "node_color", "calendar_parts", "parse_day",
    "parse_month", "parse_time", "cast_lenient", "count_unreadable", "parse_count",
    "parse_whole_number", "round_to", "clean_label", "recode", "split_field", "split_words",
    "strip_text", "unique_items",
]

"""Column expressions: built-in Spark functions only, so they stay in generated code."""

from postpulse.functions.text import (ascii_label, item_label, keyword_form, resolve_full_text,
                                      tokenize, tracked_terms_in, watch_form)
from postpulse.functions.time import (floor_hour, inclusive_end, parse_created_at,
                                      window_csv_date, window_csv_time, window_heading)

__all__ = [
    "ascii_label", "floor_hour", "inclusive_end", "item_label", "keyword_form", "parse_created_at",
    "resolve_full_text", "tokenize", "tracked_terms_in", "watch_form", "window_csv_date",
    "window_csv_time", "window_heading",
]

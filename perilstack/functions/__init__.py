"""Column-expression helpers.  Each returns a ``Column`` built from Spark's
built-in functions, so the work stays in the JVM and inside whole-stage
code generation."""

from perilstack.functions.dates import month_start, parse_text_date, to_day_key
from perilstack.functions.keys import md5_key
from perilstack.functions.money import cents_to_dollars, ratio_4, round_half_up, safe_ratio
from perilstack.functions.repair import floor_and_flag
from perilstack.functions.text import blank_to_null, clean_code, clean_text

__all__ = [
    "blank_to_null", "cents_to_dollars", "clean_code", "clean_text", "floor_and_flag",
    "md5_key", "month_start", "parse_text_date", "ratio_4", "round_half_up", "safe_ratio",
    "to_day_key",
]

"""Column expressions: loyalty tiers, record-line field parsers, account validation rules."""

from ledgerline.functions.parsing import parse_double, parse_int, parse_timestamp, strip_line_end
from ledgerline.functions.segments import loyalty_segment
from ledgerline.functions.validation import account_rule_violations, is_iso_calendar_date, trim_space

__all__ = [
    "account_rule_violations", "is_iso_calendar_date", "loyalty_segment", "parse_double", "parse_int",
    "parse_timestamp", "strip_line_end", "trim_space",
]

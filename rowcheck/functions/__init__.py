"""Column-level helpers: time parsing, UTC calendar arithmetic, text tests and seeded draws."""
from rowcheck.functions.timeparse import parse_instant, utc_date, utc_hour

__all__ = ["parse_instant", "utc_date", "utc_hour"]

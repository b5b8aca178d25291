"""Text comparison that ignores letter case and trailing U+0020 spaces.

Free-text codes such as order mode, order description, specialty and department name arrive
in mixed case and with padding, and are compared the way the source system's collation does.
Ids are always compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_text(c) -> Column:
    """Lower-cased value with trailing spaces removed (other whitespace is kept)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def same_text(c, value: str) -> Column:
    """Column c equals the literal value ignoring case and trailing spaces; null if c is null."""
    return norm_text(c) == F.lit(value.rstrip(" ").lower())


def texts_equal(a, b) -> Column:
    """Two columns equal ignoring case and trailing spaces; null when either is null."""
    return norm_text(a) == norm_text(b)

"""Names: feed file classification, client full names, city comparison keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch import schemas as S


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_of(file_name) -> Column:
    """Feed of a delivered file by its whole, case-sensitive name; NULL if none."""
    name = _col(file_name)
    out = F.lit(None).cast("string")
    for feed, pattern in reversed(list(S.FEED_PATTERNS.items())):
        out = F.when(name.rlike(pattern), F.lit(feed)).otherwise(out)
    return out


def file_date(file_name) -> Column:
    """Business date DDMMYYYY taken from a feed file name; NULL if not a real date."""
    name = _col(file_name)
    digits = F.lit(None).cast("string")
    for pattern in S.FEED_PATTERNS.values():
        digits = F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1)).otherwise(digits)
    iso = F.concat_ws("-", F.substring(digits, 5, 4), F.substring(digits, 3, 2), F.substring(digits, 1, 2))
    return iso.try_cast("date")


def full_name(last, first, patronymic) -> Column:
    """``last first patronymic``; NULL patronymic leaves a trailing space, NULL last/first gives NULL."""
    return F.concat(_col(last), F.lit(" "), _col(first), F.lit(" "), F.coalesce(_col(patronymic), F.lit("")))


def city_key(c) -> Column:
    """City comparison key where an unknown city reads as '?'."""
    return F.coalesce(_col(c), F.lit("?"))

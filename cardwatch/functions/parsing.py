"""Parsers that turn raw feed text into typed values.

All are built from Spark SQL functions so they stay inside whole-stage
codegen; none raises on bad input (ANSI-safe ``try_*`` casts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch import schemas as S

# Unicode white space (the White_Space property): tab to carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space.
_WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680"
                + "".join(chr(c) for c in range(0x2000, 0x200B))
                + "\u2028\u2029\u202f\u205f\u3000")
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_ZERO = r"^[+-]?(0+\.?0*|\.0+)([eE][+-]?\d+)?\z"
_ISO = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}| \d{2}:\d{2}:\d{2}(\.\d{1,6})?)\z"
_DOTTED = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}:\d{2}:\d{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_plain(c: Column) -> Column:
    """Whether a text begins with a visible ASCII character; one comparison of bytes at each end of that range."""
    return (c >= "!") & (c < "\x7f")


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs, Unicode spaces).

    Most texts have none. They are told by their first and last character, and
    not searched for each kind of white space.
    """
    c = _col(c)
    return F.when(_is_plain(c) & _is_plain(F.right(c, F.lit(1))), c).otherwise(F.btrim(c, F.lit(_WHITE_SPACE)))


def clean_id(c) -> Column:
    """Trimmed id text; empty or blank text becomes NULL. Leading zeros stay."""
    s = strip_space(c)
    return F.when(s != "", s)


def normalize_result(c) -> Column:
    """Upper-case and trim an outcome, then map synonyms to SUCCESS / REJECT."""
    c = _col(c)
    s = F.upper(strip_space(c))
    # Most differ from a known word by case and spaces at most, and need no further search.
    like = lambda *words: c.rlike(rf"^ *(?i:{'|'.join(words)}) *\z")
    return (F.when(c.isin(S.SUCCESS, S.REJECT), c)
            .when(like(S.SUCCESS, *S.SUCCESS_WORDS), F.lit(S.SUCCESS))
            .when(like(S.REJECT, *S.REJECT_WORDS), F.lit(S.REJECT))
            .when(s.isin(*S.SUCCESS_WORDS), F.lit(S.SUCCESS))
            .when(s.isin(*S.REJECT_WORDS), F.lit(S.REJECT))
            .otherwise(s))


def _dotted_amount(c) -> Column:
    return F.replace(_col(c), F.lit(","), F.lit("."))


def amount_is_number(c) -> Column:
    """True when the amount text (commas read as dots) is a decimal number."""
    return F.coalesce(_dotted_amount(c).rlike(_NUMBER), F.lit(False))


def parse_amount(c) -> Column:
    """Two-place decimal amount, rounded half away from zero; NULL if unreadable or too large."""
    d = _dotted_amount(c)
    # A zero stays zero with any exponent, which the cast refuses as too large.
    zero = F.when(d.rlike(_ZERO), F.lit(0).cast("decimal(18,2)"))
    return F.when(d.rlike(_NUMBER), F.coalesce(d.try_cast("decimal(18,2)"), zero))


def parse_timestamp(c) -> Column:
    """Zone-less timestamp from one of the declared layouts, else NULL.

    Accepted: ``yyyy-MM-dd HH:mm:ss`` with an optional 1-6 digit fraction,
    ``yyyy-MM-ddTHH:mm:ss`` and ``dd.MM.yyyy HH:mm:ss``. Impossible dates
    or times give NULL.
    """
    s = _col(c)
    dotted_iso = F.regexp_replace(s, _DOTTED, "$3-$2-$1 $4")
    return (F.when(s.rlike(_ISO), s.try_cast("timestamp_ntz"))
            .when(s.rlike(_DOTTED), dotted_iso.try_cast("timestamp_ntz")))

"""Column expressions for text: white space, number tokens, casing, first-match rules.

All of them are built-in Spark expressions (JVM side, no Python) except
``nfc``, which needs Unicode normalization that Spark SQL does not offer and
runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Python's notion of white space: Java's Unicode \s plus the four ASCII
# separators \x1c-\x1f.
WS_CLASS = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)" + WS_CLASS + "+"
# A number token: digits with an optional '.' fraction, no sign or exponent.
NUMBER_TOKEN = r"[0-9]+(?:\.[0-9]+)?"
# A whole value that is a plain number (possibly padded).
WHOLE_NUMBER = r"^(?U)" + WS_CLASS + r"*[0-9]+(?:\.[0-9]+)?" + WS_CLASS + r"*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c: str | Column) -> Column:
    """Every Unicode white-space run becomes one space; ends trimmed; null kept."""
    return F.trim(F.regexp_replace(col_of(c), WS_RUN, " "))


# The same white space as single characters: the Unicode White_Space
# characters plus the four ASCII separators \x1c-\x1f (Python's isspace).
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
            "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
            "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: str | Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` strips only spaces).
    ``btrim`` with the character set scans inward from both ends only as far
    as the white space goes, so long texts cost no more than short ones."""
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def is_blank(c: str | Column) -> Column:
    """True for null or white-space-only text."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == "")


def nullif_blank(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~is_blank(c), c)


def number_tokens(c: str | Column) -> Column:
    """Array of number tokens in order."""
    return F.regexp_extract_all(col_of(c), F.lit(NUMBER_TOKEN), 0)


def first_number(c: str | Column) -> Column:
    """First number token as a double, null if none."""
    tok = F.regexp_extract(col_of(c), NUMBER_TOKEN, 0)
    return F.when(tok != "", tok.cast("double"))


def digits_only(c: str | Column) -> Column:
    """Concatenation of all ASCII digits as a long, null when there are none."""
    d = F.regexp_replace(col_of(c), "[^0-9]", "")
    return F.when(d != "", d.try_cast("bigint"))


def capitalize(c: str | Column) -> Column:
    """First character upper-cased, the rest lower-cased (Python ``str.capitalize``)."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def title_case(c: str | Column) -> Column:
    """Each letter that starts the text or follows a non-letter is upper-cased,
    every other letter lower-cased ('ab-cd' gives 'Ab-Cd')."""
    runs = F.regexp_extract_all(col_of(c), F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(
        F.transform(
            runs,
            lambda r: F.when(
                r.rlike(r"^\p{L}"),
                F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
            ).otherwise(r),
        ),
        "",
    )


def contains_any(c: Column, needles: Iterable[str]) -> Column:
    """True when the text contains any needle (substring match); null text gives false."""
    cond = None
    for n in needles:
        hit = F.instr(c, n) > 0
        cond = hit if cond is None else cond | hit
    # Null text makes every test null, so one coalesce covers them all.
    return F.lit(False) if cond is None else F.coalesce(cond, F.lit(False))


def first_match(c: Column, rules: Sequence[tuple[Sequence[str], str | None]],
                default: Column | str | None = None) -> Column:
    """Ordered substring rules: the first rule with a keyword contained in ``c``
    gives its value, else ``default``.  This one helper serves every keyword
    classifier (materials, categories, firmness, origin)."""
    expr = None
    for needles, value in rules:
        cond = contains_any(c, needles)
        lit = F.lit(value).cast("string")
        expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
    dflt = default if isinstance(default, Column) else F.lit(default).cast("string")
    return dflt if expr is None else expr.otherwise(dflt)


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalization, batched over Arrow."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)

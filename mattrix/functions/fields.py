"""Column expressions that turn scraped field text into typed values.

Each function maps one input column to one output column with built-in
Spark expressions only, so whole-stage code generation covers them and
nothing leaves the JVM.  ANSI mode is on in Spark 4, so every parse goes
through a pattern check or ``try_cast`` instead of a raising cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mattrix.functions.text import (
    WHOLE_NUMBER,
    WS_RUN,
    col_of,
    digits_only,
    first_number,
    number_tokens,
    strip_ws,
)

DECIMAL = r"^[0-9]+(?:\.[0-9]+)?$"


def sold_count(c: str | Column) -> Column:
    """All ASCII digits concatenated; null, blank or digit-free text gives 0."""
    return F.coalesce(digits_only(c), F.lit(0).cast("bigint"))


def compact_count(c: str | Column) -> Column:
    """Second white-space token read as a count: a k suffix multiplies a
    decimal by 1,000 (truncated); otherwise dots are thousands separators.
    Anything else gives 0."""
    tokens = F.split(strip_ws(col_of(c)), WS_RUN)
    tok = F.get(tokens, 1)
    kstem = F.regexp_extract(tok, r"^([0-9]+(?:\.[0-9]+)?)[kK]$", 1)
    plain = F.regexp_replace(tok, r"\.", "")
    value = (F.when(kstem != "", F.floor(kstem.cast("decimal(38,6)") * 1000).cast("bigint"))
             .when(plain.rlike(r"^[0-9]+$"), plain.try_cast("bigint")))
    return F.coalesce(value, F.lit(0).cast("bigint"))


def review_count(c: str | Column, shop: str | Column) -> Column:
    """Review text to a count with each shop's fallback."""
    c = col_of(c)
    shop = col_of(shop)
    inner = strip_ws(F.regexp_extract(c, r"\(([^)]*)\)", 1))
    paren = F.when(inner.rlike(r"^[0-9]+$"), inner.try_cast("bigint"))
    run = F.regexp_extract(c, r"[0-9]+", 0)
    first_run = F.coalesce(F.when(run != "", run.try_cast("bigint")), F.lit(0).cast("bigint"))
    t = strip_ws(c)
    whole = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))
    return (F.when(shop == "nemxanh", paren)
            .when(shop == "khoemdem", first_run)
            .when(shop == "giuongviet", whole)
            .otherwise(F.lit(None).cast("bigint")))


def rating_value(c: str | Column, shop: str | Column) -> Column:
    """Rating text to a double; nemxanh drops a '/5' suffix; failures give
    null, or 0 in khoemdem.  Not capped."""
    c = col_of(c)
    shop = col_of(shop)
    t = strip_ws(c)
    t = F.when(shop == "nemxanh", strip_ws(F.regexp_replace(t, r"/5$", ""))).otherwise(t)
    v = F.when(t.rlike(DECIMAL), t.cast("double"))
    return F.when(shop == "khoemdem", F.coalesce(v, F.lit(0.0))).otherwise(v)


def price_value(c: str | Column, shop: str | Column | None = None) -> Column:
    """Displayed price text to integer VND; no digits gives 0 (null for demngon)."""
    v = digits_only(c)
    if shop is None:
        return F.coalesce(v, F.lit(0).cast("bigint"))
    return F.when(col_of(shop) == "demngon", v).otherwise(F.coalesce(v, F.lit(0).cast("bigint")))


def warranty_months(c: str | Column) -> Column:
    """Warranty value to months: a plain number is kept; otherwise the first
    number token, times 12 when 'năm' or 'year' occurs; no number gives null."""
    c = col_of(c)
    low = F.lower(c)
    whole = F.when(c.rlike(WHOLE_NUMBER), strip_ws(c).cast("double"))
    years = (F.instr(low, "năm") > 0) | (F.instr(low, "year") > 0)
    first = first_number(low)
    return F.coalesce(whole, F.when(years, first * 12).otherwise(first))


def size_parts(c: str | Column) -> tuple[Column, Column]:
    """(width, length): the first two number tokens; fewer gives both null."""
    toks = number_tokens(c)
    ok = F.coalesce(F.size(toks) >= 2, F.lit(False))
    return (F.when(ok, F.get(toks, 0).cast("double")),
            F.when(ok, F.get(toks, 1).cast("double")))


def thickness_cm(c: str | Column, lo: float = 1.0, hi: float = 40.0) -> Column:
    """First number token (comma as decimal point), divided by 10 once when
    above ``hi``, kept only within [lo, hi]."""
    v = first_number(F.translate(col_of(c), ",", "."))
    v = F.when(v > hi, v / 10).otherwise(v)
    return F.when((v >= lo) & (v <= hi), v)


def dimension_label(c: str | Column) -> tuple[Column, Column]:
    """('160 * 200 * 10cm') -> ('160x200', '10'); one part stays the size."""
    parts = F.transform(F.split(col_of(c), r"[*xX]"), lambda p: strip_ws(p))
    n = F.size(parts)
    size = F.when(n >= 2, F.concat(F.get(parts, 0), F.lit("x"), F.get(parts, 1))).otherwise(F.get(parts, 0))
    thick = F.when(n >= 3, strip_ws(F.regexp_replace(F.get(parts, 2), "cm", "")))
    return size, thick


def clean_lines(c: str | Column, shop: str | Column) -> Column:
    """Split into lines (and on runs of 2+ spaces), trim, drop blanks and one
    trailing 'xem thêm', rejoin with newlines; nemxanh splits on newlines only
    and joins with a space."""
    c = col_of(c)
    shop = col_of(shop)
    nemxanh = shop == "nemxanh"
    text = F.when(nemxanh, c).otherwise(F.regexp_replace(c, r" {2,}", "\n"))
    pieces = F.filter(F.transform(F.split(text, "\n"), lambda p: strip_ws(p)), lambda p: p != "")
    last = F.get(pieces, F.size(pieces) - 1)
    pieces = F.when(F.lower(last) == "xem thêm", F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))))\
        .otherwise(pieces)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(nemxanh, F.array_join(pieces, " "))
            .otherwise(F.array_join(pieces, "\n")))


def absolutize(c: str | Column) -> Column:
    """Protocol-relative URLs get an https: prefix."""
    c = col_of(c)
    return F.when(c.startswith("//"), F.concat(F.lit("https:"), c)).otherwise(c)


WARRANTY_MENTION = r"(?iU)bảo\s+hành(?:\s+chính\s+hãng)?\s+[0-9]+\s+năm"


def warranty_mention(c: str | Column) -> Column:
    """First 'bảo hành [chính hãng] N năm' phrase, as written; none gives null."""
    m = F.regexp_extract(col_of(c), WARRANTY_MENTION, 0)
    return F.when(m != "", m)


def price_label(c: str | Column) -> Column:
    """1234567.9 -> '1.234.567đ'."""
    v = F.floor(col_of(c).cast("double"))
    return F.when(v.isNotNull(), F.concat(F.translate(F.format_number(v, 0), ",", "."), F.lit("đ")))


def firmness_label(c: str | Column) -> Column:
    """Numeric firmness banded (<=3 Mềm, <=6 Trung bình, else Cứng); text passes."""
    c = col_of(c)
    num = F.when(strip_ws(c).rlike(r"^-?[0-9]+(?:\.[0-9]+)?$"), strip_ws(c).cast("double"))
    return (F.when(num.isNull(), c)
            .when(num <= 3, F.lit("Mềm")).when(num <= 6, F.lit("Trung bình")).otherwise(F.lit("Cứng")))


def shortest_number(c: str | Column) -> Column:
    """A double as its shortest decimal text: 10.0 -> '10', 7.5 -> '7.5'."""
    c = col_of(c)
    return F.when(c == F.floor(c), F.floor(c).cast("bigint").cast("string")).otherwise(c.cast("string"))


def size_label(width: Column, length: Column, thickness: Column) -> Column:
    """'160x200 cm, dày 10 cm' style label; missing parts are left out."""
    wl = F.when(width.isNotNull() & length.isNotNull(),
                F.concat(shortest_number(width), F.lit("x"), shortest_number(length), F.lit(" cm")))
    th = F.when(thickness.isNotNull(), F.concat(F.lit("dày "), shortest_number(thickness), F.lit(" cm")))
    out = F.concat_ws(", ", wl, th)
    return F.when(out != "", out)


def subtitle(brand: Column, material: Column) -> Column:
    """'brand · material'; a null part is omitted, both null gives null."""
    out = F.concat_ws(" · ", brand, material)
    return F.when(brand.isNotNull() | material.isNotNull(), out)

"""Keyword rule tables and the column expressions that apply them.

Rules are data: ordered lists of ``(keywords, value)`` where the first rule
with a keyword contained in the (lower-cased) text wins.  Every classifier
here compiles to one ``CASE WHEN`` chain through ``text.first_match``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mattrix.functions.text import (
    capitalize,
    col_of,
    contains_any,
    first_match,
    is_blank,
    strip_ws,
)

# Material families for tagging product text: (category of the family,
# [(keywords, tag)]).  Within a family the first matching keyword list gives
# the family's one tag.
MATERIAL_FAMILIES = [
    ("Cao su", [
        (["cao su tổng hợp", "cao su nhân tạo", "cao su non"], "Cao su tổng hợp"),
        (["cao su thiên nhiên"], "Cao su thiên nhiên"),
        (["cao su"], "Cao su"),
    ]),
    ("Foam", [
        (["foam", "mút", "mousse"], "Foam"),
    ]),
    ("Bông ép", [
        (["bông ép", "đệm bông", "nệm bông", "cao su bông"], "Bông ép"),
    ]),
    ("Lò xo", [
        (["lò xo độc lập", "lò xo túi độc lập"], "Lò xo túi độc lập"),
        (["lò xo túi cuộn"], "Lò xo túi cuộn"),
        (["lò xo liên kết", "lò xo túi liên kết"], "Lò xo túi liên kết"),
        (["normablock"], "Lò xo normablock"),
        (["norm active"], "Lò xo túi độc lập"),
        (["lò xo"], "Lò xo"),
    ]),
]
# Keywords that make any text a hybrid mattress.
HYBRID_KEYWORDS = ["hybrid", "đa tầng"]
# A single tag whose category is not its family's.
TAG_CATEGORY_OVERRIDES = {"Cao su tổng hợp": "Foam"}

# Canonical material terms, first rule wins (substring on the lower-cased term).
MATERIAL_TERMS = [
    (["túi", "độc lập", "norm acitve"], "Lò xo túi độc lập"),
    (["liên kết", "normablock"], "Lò xo liên kết"),
    (["bông ép", "bông nhân tạo", "sợi ceramic"], "Bông ép"),
    (["foam", "foan", "mút"], "Foam"),
    (["cao su thiên nhiên"], "Cao su thiên nhiên"),
    (["cao su tổng hợp", "cao su nhân tạo"], "Cao su tổng hợp"),
    (["cao su"], "Cao su"),
]
# Whole values of a one-component hybrid that collapse to a plain material.
SINGLE_HYBRIDS = {
    "nệm hybrid (foam)": "Foam",
    "nệm hybrid (mút)": "Foam",
    "nệm hybrid (foan)": "Foam",
    "nệm hybrid (bông ép)": "Bông ép",
    "nệm hybrid (bông nhân tạo)": "Bông ép",
}

# Category from a normalized material, first rule wins.
CATEGORY_RULES = [
    (["hybrid (foam)"], "Foam"),
    (["hybrid (cao su)"], "Cao su"),
    (["hybrid (bông ép)"], "Bông ép"),
    (["hybrid", "đa tầng"], "Hybrid"),
    (["bông ép", "bông nhân tạo", "sợi ceramic"], "Bông ép"),
    (["foam", "mút", "nhân tạo", "tổng hợp"], "Foam"),
    (["cao su"], "Cao su"),
    (["lò xo"], "Lò xo"),
]
CATEGORY_DEFAULT = "Khác"

# Firmness levels from free text, first rule wins.
FIRMNESS_RULES = [
    (["rất cứng"], "Rất cứng"),
    (["cứng vừa", "cứng trung bình", "cứng (vững chắc)"], "Cứng vừa"),
    (["trung bình - hơi cứng", "trung bình - cứng"], "Trung bình - Hơi cứng"),
    (["mềm - trung bình", "mềm trung bình", "mềm vừa"], "Mềm - Trung bình"),
    (["trung bình"], "Trung bình"),
    (["cao", "cứng"], "Cứng"),
    (["mềm"], "Mềm"),
]
FIRMNESS_MAX_CHARS = 50

# Firmness inferred from material (then category) for a shop that publishes none.
INFERRED_FIRMNESS_RULES = [
    (["bông ép"], "Cứng"),
    (["hybrid"], "Trung bình"),
    (["cao su thiên nhiên", "lò xo liên kết"], "Trung bình - Hơi cứng"),
    (["lò xo túi độc lập"], "Trung bình"),
    (["cao su tổng hợp", "foam"], "Mềm - Trung bình"),
    (["lò xo", "cao su"], "Trung bình"),
]

# Origin countries from free text, first rule wins; anything else is domestic.
ORIGIN_RULES = [
    (["mỹ", "hoa kỳ", "king koil"], "Mỹ"),
    (["hàn quốc", "artemis", "everon"], "Hàn Quốc"),
    (["anh"], "Anh Quốc"),
    (["nhật"], "Nhật Bản"),
    (["thái"], "Thái Lan"),
]
ORIGIN_DEFAULT = "Việt Nam"

# Ordinal firmness levels, soft to firm, then unknown.
FIRMNESS_LEVELS = [
    "Mềm",
    "Mềm - Trung bình",
    "Trung bình",
    "Trung bình - Hơi cứng",
    "Cứng vừa",
    "Cứng",
    "Không xác định",
]
FIRMNESS_UNKNOWN = "Không xác định"

# Name keywords of baby products, exempt from size checks.
BABY_KEYWORDS = ["em bé", "trẻ em", "bambino", "cũi", "nôi", "baby"]
# Name patterns that force natural latex.
NATURAL_LATEX_PATTERNS = ["cao su thiên nhiên"]
NATURAL_LATEX_CATEGORY = "Cao su"
NATURAL_LATEX_MATERIAL = "Cao su thiên nhiên"
SYNTHETIC_LATEX = "cao su tổng hợp"


def detect_material(text: Column, families=MATERIAL_FAMILIES,
                    hybrid_keywords=HYBRID_KEYWORDS,
                    overrides=TAG_CATEGORY_OVERRIDES) -> tuple[Column, Column]:
    """(material_type, category) from lower-cased pooled text.

    One tag per family; two or more tags or a hybrid keyword give
    ``Nệm Hybrid (a + b)`` with the tags sorted, category Hybrid."""
    tags = F.array_compact(F.array(*[first_match(text, rules, None) for _, rules in families]))
    tag_category = {tag: fam for fam, rules in families for _, tag in rules}
    tag_category.update(overrides)
    n = F.size(tags)
    hybrid = contains_any(text, hybrid_keywords) | (n >= 2)
    inner = F.when(n == 0, F.lit("Không rõ")).otherwise(F.array_join(F.array_sort(tags), " + "))
    single = tags.getItem(0)
    material = (F.when(hybrid, F.concat(F.lit("Nệm Hybrid ("), inner, F.lit(")")))
                .when(n == 1, single).otherwise(F.lit("Uncategorized")))
    category = (F.when(hybrid, F.lit("Hybrid")).when(n == 1, _exact_map(single, tag_category))
                .otherwise(F.lit("Uncategorized")))
    return material, category


def _exact_map(c: Column, mapping: dict[str, str | None]) -> Column:
    expr = None
    for k, v in mapping.items():
        cond = c == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr if expr is not None else F.lit(None).cast("string")


def standardize_term(term: Column, rules=MATERIAL_TERMS) -> Column:
    t = F.lower(strip_ws(term))
    return first_match(t, rules, capitalize(strip_ws(term)))


def normalize_material(c: str | Column, rules=MATERIAL_TERMS,
                       single_hybrids=SINGLE_HYBRIDS) -> Column:
    """Canonical material name; hybrids rebuilt from mapped, deduplicated,
    code-point sorted components."""
    c = col_of(c)
    text = strip_ws(c)
    low = F.lower(text)
    group = F.regexp_extract(text, r"\((.*?)\)", 1)
    has_group = text.rlike(r"\(.*?\)")
    parts = F.split(group, r"\+")
    mapped = F.array_sort(F.array_distinct(F.transform(parts, lambda p: standardize_term(p, rules))))
    hybrid = F.concat(F.lit("Nệm Hybrid ("), F.array_join(mapped, " + "), F.lit(")"))
    return (F.when(is_blank(c), F.lit("Khác"))
            .when(low.isin(list(single_hybrids)), _exact_map(low, single_hybrids))
            .when((F.instr(low, "hybrid") > 0) & has_group, hybrid)
            .otherwise(standardize_term(text, rules)))


def derive_category(material: str | Column, rules=CATEGORY_RULES,
                    default=CATEGORY_DEFAULT) -> Column:
    """One of six categories from a normalized material; null gives the default."""
    low = F.lower(strip_ws(col_of(material)))
    return first_match(low, rules, default)


def normalize_firmness(c: str | Column, rules=FIRMNESS_RULES,
                       max_chars=FIRMNESS_MAX_CHARS) -> Column:
    c = col_of(c)
    trimmed = strip_ws(c)
    f = F.lower(F.translate(trimmed, "–—", "--"))
    return (F.when(c.isNull() | (trimmed == "") | (F.length(f) > max_chars), F.lit(None).cast("string"))
            .otherwise(first_match(f, rules, capitalize(trimmed))))


def infer_firmness(material: Column, category: Column, rules=INFERRED_FIRMNESS_RULES) -> Column:
    """Firmness from the material and category text joined by a space."""
    return first_match(F.lower(F.concat_ws(" ", material, category)), rules, None)


def standardize_origin(c: str | Column, rules=ORIGIN_RULES, default=ORIGIN_DEFAULT) -> Column:
    c = col_of(c)
    low = F.lower(strip_ws(c))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(first_match(low, rules, default))


def firmness_code(c: str | Column, levels=FIRMNESS_LEVELS) -> Column:
    """0-based position in the level list, -1 for anything else."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), col_of(c)) - 1
    return F.coalesce(pos, F.lit(-1)).cast("int")

"""Brand registry enrichment checked against a brute-force scan of the
dictionary, on small invented rows (quotes, backslashes, null brands,
other shops' aliases and shadowing short aliases included)."""

from mattrix.operators import enrich

REGISTRY = [
    # shop, alias, brand, origin, priority
    ("s1", "kim", "kim cương", "Việt Nam", 1),
    ("s1", "kim cương", "kim cương", "Việt Nam", 2),
    ("s1", "o'neil", "o'neil \\ co", "Mỹ", 3),
    ("s1", "liên á", "liên á", "Việt Nam", 4),
    ("s1", "zzz", None, None, 5),
    ("s2", "liên", "liên á", "Hàn Quốc", 1),
]
REGISTRY_DDL = "shop string, alias string, brand string, origin string, priority int"

FEED = [
    (1, "s1", None, "Nệm Kim Cương 1m6"),
    (2, "s1", "  đang cập NHẬT ", "Nệm O'Neil cao cấp"),
    (3, "s1", "", "Nệm lạ"),
    (4, "s1", "Everon", "Nệm liên á"),
    (5, "s2", None, "Nệm Liên Á"),
    (6, "s1", None, "zzz mattress"),
    (7, "s3", None, "kim cương"),
]
FEED_DDL = "record_id long, shop string, brand string, product_name string"


def _by_priority(shop):
    return sorted((r for r in REGISTRY if r[0] == shop), key=lambda r: r[4])


def _detect(shop, brand, name):
    if brand is not None and brand.strip() and brand.strip().lower() != "đang cập nhật":
        return brand
    for _, alias, b, _, _ in _by_priority(shop):
        if alias in name.lower():
            return b if b is not None else "khác"
    return "khác"


def _title(s):
    out, prev_letter = [], False
    for ch in s:
        out.append(ch.upper() if ch.isalpha() and not prev_letter else ch.lower() if ch.isalpha() else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


def _match(shop, brand):
    if brand is None:
        return None, None
    key = brand.strip().lower()
    for _, alias, b, origin, _ in _by_priority(shop):
        if alias in key:
            return (_title(b) if b is not None else None), origin
    return brand, None


def test_detect_brands_matches_scan(spark):
    feed = spark.createDataFrame(FEED, FEED_DDL)
    reg = spark.createDataFrame(REGISTRY, REGISTRY_DDL)
    got = {r["record_id"]: r["brand"] for r in enrich.detect_brands(feed, reg).collect()}
    want = {rid: _detect(shop, brand, name) for rid, shop, brand, name in FEED}
    assert got == want
    assert got[1] == "kim cương" and got[2] == "o'neil \\ co" and got[6] == "khác"


def test_match_brand_origin_matches_scan(spark):
    rows = [(1, "s1", " Kim Cương "), (2, "s1", "O'NEIL"), (3, "s1", None), (4, "s1", "Everon"),
            (5, "s2", "liên á"), (6, "s1", "zzz")]
    feed = spark.createDataFrame(rows, "record_id long, shop string, brand string")
    reg = spark.createDataFrame(REGISTRY, REGISTRY_DDL)
    got = {r["record_id"]: (r["brand"], r["origin"]) for r in enrich.match_brand_origin(feed, reg).collect()}
    want = {rid: _match(shop, brand) for rid, shop, brand in rows}
    assert got == want


def test_empty_registry_matches_nothing(spark):
    feed = spark.createDataFrame(FEED, FEED_DDL)
    reg = spark.createDataFrame([], REGISTRY_DDL)
    got = {r["record_id"]: r["brand"] for r in enrich.detect_brands(feed, reg).collect()}
    assert got[1] == "khác" and got[4] == "Everon"

"""Field cleaning and rule examples, one small DataFrame per operator."""

import pytest
from pyspark.sql import functions as F

from mattrix.functions import fields, rules
from mattrix.functions.text import collapse_ws, title_case
from mattrix.operators.features import prepare_rows


def one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_sold_count(spark):
    assert one(spark, ["Đã bán 1.234", "1.2k", "mới", "", None], fields.sold_count) == [1234, 12, 0, 0, 0]


def test_compact_count(spark):
    got = one(spark, ["bán 1.2k", "bán 1.234", "bán 2k", "35", None, "bán 2.5K"], fields.compact_count)
    assert got == [1200, 1234, 2000, 0, 0, 2500]


def test_review_and_rating_by_shop(spark):
    df = spark.createDataFrame([("(87)", "nemxanh"), ("29 đánh giá", "khoemdem"), ("x", "khoemdem"),
                                (" 12 ", "giuongviet"), (None, "demngon")], "t string, shop string")
    assert [r[0] for r in df.select(fields.review_count("t", "shop")).collect()] == [87, 29, 0, 12, None]
    df = spark.createDataFrame([("4.8/5", "nemxanh"), ("n/a", "nemxanh"), ("", "khoemdem"), ("4.1", "giuongviet")],
                               "t string, shop string")
    assert [r[0] for r in df.select(fields.rating_value("t", "shop")).collect()] == [4.8, None, 0.0, 4.1]


def test_price(spark):
    assert one(spark, ["5.490.000đ", "5,490,000\xa0₫", "Liên hệ", None], fields.price_value) == [5490000, 5490000, 0, 0]


def test_warranty_months(spark):
    got = one(spark, ["Bảo Hành: 10 Năm", "6-15 năm", "120", "18 tháng", "1.5 years", "Không bảo hành", "", None],
              fields.warranty_months)
    assert got == [120.0, 72.0, 120.0, 18.0, 18.0, None, None, None]


def test_size_and_thickness(spark):
    df = spark.createDataFrame([("160x200",), ("160 x 200 x 10",), ("1m6 x 2m",), ("160",), (None,)], "x string")
    w, l = fields.size_parts("x")
    assert [tuple(r) for r in df.select(w, l).collect()] == [
        (160.0, 200.0), (160.0, 200.0), (1.0, 6.0), (None, None), (None, None)]
    got = one(spark, ["10cm", "7,5cm", "75", "40", "400", "401", "0.5", "Dày 10 cm", None], fields.thickness_cm)
    assert got == [10.0, 7.5, 7.5, 40.0, 40.0, None, None, 10.0, None]


def test_dimension_label(spark):
    df = spark.createDataFrame([("160 * 200 * 10cm",), ("160X200",), ("King",)], "x string")
    s, t = fields.dimension_label("x")
    assert [tuple(r) for r in df.select(s, t).collect()] == [("160x200", "10"), ("160x200", None), ("King", None)]


def test_text_cleaning(spark):
    assert one(spark, ["  a\t\nb\xa0 c  ", None], collapse_ws) == ["a b c", None]
    df = spark.createDataFrame([("a\n\n  b  c \nXem thêm", "giuongviet"), ("a\nb", "nemxanh"), ("  \n", "x"),
                                (None, "x")], "d string, shop string")
    assert [r[0] for r in df.select(fields.clean_lines("d", "shop")).collect()] == ["a\nb\nc", "a b", "", None]
    assert one(spark, ["//cdn.example.com/a.jpg", "https://x", None], fields.absolutize) == [
        "https://cdn.example.com/a.jpg", "https://x", None]
    assert one(spark, ["Có BẢO HÀNH 12 NĂM.", "bảo hành 6 tháng", "bảo hành chính hãng 5 năm"],
               fields.warranty_mention) == ["BẢO HÀNH 12 NĂM", None, "bảo hành chính hãng 5 năm"]


def test_display(spark):
    assert one(spark, [1234567.9, None], fields.price_label, "double") == ["1.234.567đ", None]
    assert one(spark, ["3", "6", "7", "Mềm", None], fields.firmness_label) == ["Mềm", "Trung bình", "Cứng", "Mềm", None]


def test_detect_materials(spark):
    df = spark.createDataFrame([("foam và lò xo độc lập",), ("nệm đa tầng",), ("mousse",), ("cao su tổng hợp",),
                                ("không gì",)], "x string")
    m, c = rules.detect_material(F.col("x"))
    assert [tuple(r) for r in df.select(m, c).collect()] == [
        ("Nệm Hybrid (Foam + Lò xo túi độc lập)", "Hybrid"), ("Nệm Hybrid (Không rõ)", "Hybrid"),
        ("Foam", "Foam"), ("Cao su tổng hợp", "Foam"), ("Uncategorized", "Uncategorized")]


def test_normalize_material_and_category(spark):
    got = one(spark, ["Nệm Hybrid (Foam)", "Lò xo normablock", "Nệm Hybrid (mút + cao su + Foam)", None, "  "],
              rules.normalize_material)
    assert got == ["Foam", "Lò xo liên kết", "Nệm Hybrid (Cao su + Foam)", "Khác", "Khác"]
    got = one(spark, ["Cao su tổng hợp", "Nệm Hybrid (Cao su)", "Nệm Hybrid (Cao su thiên nhiên)", "Uncategorized",
                      None], rules.derive_category)
    assert got == ["Foam", "Cao su", "Hybrid", "Khác", "Khác"]


def test_firmness_and_origin(spark):
    got = one(spark, ["Cao", "Mềm vừa", "Độ cứng trung bình", "x" * 51, "Trung bình – Hơi cứng", "lạ", None],
              rules.normalize_firmness)
    assert got == ["Cứng", "Mềm - Trung bình", "Cứng vừa", None, "Trung bình - Hơi cứng", "Lạ", None]
    got = one(spark, ["Hoa Kỳ", "Thanh Thủy", "Canada", "", None], rules.standardize_origin)
    assert got == ["Mỹ", "Anh Quốc", "Việt Nam", "Việt Nam", None]
    df = spark.createDataFrame([("Nệm Hybrid (Bông ép + Foam)", "Hybrid"), ("Cao su tổng hợp", "Foam")],
                               "m string, c string")
    assert [r[0] for r in df.select(rules.infer_firmness(F.col("m"), F.col("c"))).collect()] == [
        "Cứng", "Mềm - Trung bình"]


def test_ordinal_and_title_case(spark):
    assert one(spark, ["Mềm", "Không xác định", "Rất cứng"], rules.firmness_code) == [0, 6, -1]
    assert one(spark, ["ab-cd", "LIEN A", "hòa an"], title_case) == ["Ab-Cd", "Lien A", "Hòa An"]


@pytest.mark.parametrize("values,expected", [((0.0, 0, 0), 0.0), ((5.0, 0, 0), 40.0), ((4.5, 9, 99), 243.232658)])
def test_popularity(spark, values, expected):
    from mattrix.operators.features import popularity
    df = spark.createDataFrame([values], "r double, v long, s long")
    got = df.select(popularity(F.col("r"), F.col("v"), F.col("s"))).first()[0]
    assert got == pytest.approx(expected, abs=1e-6)


def test_white_space_set_is_pythons():
    from mattrix.functions.text import WS_CHARS
    assert sorted(WS_CHARS) == [chr(i) for i in range(0x110000) if chr(i).isspace()]


def test_strip_and_blank_match_python(spark):
    from mattrix.functions.text import is_blank, strip_ws
    vals = ["　 abc\xa0", "  ", "", None, "\x1cđệm\x85", "a b", " 　", "​x​", "x　y"]
    rows = spark.createDataFrame([(v,) for v in vals], "s string").select(
        strip_ws("s").alias("t"), is_blank("s").alias("b")).collect()
    assert [r["t"] for r in rows] == [None if v is None else v.strip() for v in vals]
    assert [r["b"] for r in rows] == [v is None or v.strip() == "" for v in vals]


def test_materials_and_origins_of_single_shops(spark):
    texts = ["nệm normablock", "norm active", "cao su bông", "bông ép"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    assert [tuple(r) for r in df.select(*rules.detect_material(F.col("x"))).collect()] == [
        ("Lò xo normablock", "Lò xo"), ("Lò xo túi độc lập", "Lò xo"),
        ("Nệm Hybrid (Bông ép + Cao su)", "Hybrid"), ("Bông ép", "Bông ép")]
    assert one(spark, ["King Koil", "Artemis", " EVERON "], rules.standardize_origin) == ["Mỹ", "Hàn Quốc", "Hàn Quốc"]


def test_only_an_empty_description_is_missing(spark):
    rows = [(k, d, "b", 1.0, 1.0, 1.0, 1, "o", None, None, None, None) for k, d in enumerate(["", "  ", None, "x"])]
    df = spark.createDataFrame(rows, "id int, description string, brand string, width double, length double, thickness double, "
                                     "price int, origin string, firmness string, rating double, reviews int, product_sold_number int")
    assert [r.id for r in prepare_rows(df).collect()] == [1, 3]

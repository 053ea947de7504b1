"""HTML extraction on small invented pages with the odd markup real pages have."""

import datetime as dt

from mattrix.operators import extract
from mattrix.plans import page_jobs

# Invented pages for the test (hosts end in .example).
LISTING = ('<html><head><script>var s="</p>";</script></head><body><br><main>'
           '<div class="product-item"><div class="product-card-content"><a href="/nem-1" title="Nệm &amp; Gối">x</a>'
           '</div><img src="//cdn.example/1.jpg"><span class="product-sold-number"> Đã bán 12 </span>'
           '<span class="rate">4.8/5</span><span class="total">(87)</span></div>'
           '<div class="product-item"><div class="product-card-content"><a href="/nem-2">no title</a></div></div>'
           '<div class="product-item"><div class="product-card-content"><a href="/nem-1" title="Nệm &amp; Gối">x</a>'
           '</div></div></main><ul class="pages"><li data-page="1" class="active">1</li><li data-page="2">2</li>'
           '</ul><p>footer<br>line</body></html>')
DETAIL = ('<html><body><article><h1>Nệm Hòa An</h1><div id="tab-1"><div class="rte"><p>Một</p>'
          '<p><span style="color:#e00">Khuyến mãi</span></p><p>  </p><p>Hai<br>ba</div></div>'
          '<span class="label">Thương hiệu:</span><span class="status_name">Hòa An</span>'
          '<span class="sold">Đã bán 337</span><select class="single-option-selector">'
          '<option value="1">160 * 200 * 10cm<option value="2" disabled>60X120</select>'
          '<span class="price"><del>9.000.000đ</del><ins>8.500.000đ</ins></span></article></body></html>')


def pages(spark):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(1, "nemxanh", "https://www.nemxanh.example/nem?page=1", "listing", 200, t, LISTING),
         (2, "demngon", "https://www.demngon.example/nem-9", "detail", 200, t, DETAIL),
         (3, "demngon", "https://www.demngon.example/nem-9", "detail", 503, t, None)],
        "page_id long, shop string, url string, page_kind string, http_status int, fetched_at timestamp, html string")


def test_tiles_and_next_page(spark):
    parsed = extract.parse_pages(extract.usable(pages(spark), "listing"))
    tiles = extract.cards(parsed).orderBy("card_pos").collect()
    assert [(t["card_pos"], t["product_name"], t["link"]) for t in tiles] == [
        (0, "Nệm & Gối", "https://www.nemxanh.example/nem-1"), (1, "Nệm & Gối", "https://www.nemxanh.example/nem-1")]
    assert (tiles[0]["sold_text"], tiles[0]["rating_text"], tiles[0]["review_text"]) == ("Đã bán 12", "4.8/5", "(87)")
    assert parsed.first()["next_url"] == "https://www.nemxanh.example/nem?page=2"
    assert extract.dedup_links(extract.cards(parsed)).count() == 2


def test_detail_fields(spark):
    parsed = extract.parse_pages(extract.usable(pages(spark), "detail"))
    row = parsed.first()
    assert row["description"] == "Một\nHai\nba"
    assert row["brand_text"] == "Hòa An" and row["sold_text"] == "Đã bán 337"
    assert row["price_text"] == "8.500.000đ"
    assert [(o["kind"], o["label"]) for o in row["options"]] == [("option", "160 * 200 * 10cm")]
    grid = page_jobs.variant_grid_of(parsed).collect()
    assert [(g["size"], g["thickness"], g["price"]) for g in grid] == [("160x200", "10", 8500000)]


def test_failures_and_latest(spark):
    f = {(r["shop"], r["page_kind"]): r for r in extract.fetch_failures(pages(spark)).collect()}
    assert (f[("demngon", "detail")]["failed"], f[("demngon", "detail")]["urls_never_ok"]) == (1, 0)
    assert [r["page_id"] for r in extract.latest_pages(pages(spark)).orderBy("page_id").collect()] == [1, 2]


def test_odd_markup():
    # Invented markup: cells left open, deep nesting, a struck price beside the sale price.
    root = extract.parse_html("<table><tr><td>A<td><b>1<tr><td>B<td>2</table>" + "<div>" * 5000 + "deep")
    assert [[extract.text(c) for c in extract.find_all(r, extract.el("td"))] for r in extract.find_all(root, extract.el("tr"))] == [
        ["A", "1"], ["B", "2"]]
    assert extract.text(root).endswith("deep")
    page = '<p><del><span class="amount">900</span></del> <ins><span class="amount">800</span></ins></p>'
    assert extract.parse_page("khoemdem", "https://shop.example/a", "detail", page)["price_text"] == "800"


def khoemdem_detail(brand_row, rows=""):
    # An invented page: two axes of swatches, one swatch of each disabled.
    return (f'<h1>Nệm A</h1><div id="tab-description"><p>êm</p></div><table>{brand_row}{rows}<tr><td>Bảo hành</td><td>5 năm</td></tr></table>'
            '<div data-attribute_name="attribute_pa_kich-thuoc"><div class="ux-swatch" data-value="160x200" aria-disabled="false">160 x 200</div>'
            '<div class="ux-swatch" data-value="180x200" aria-disabled="true">180x200</div></div>'
            '<div data-attribute_name="attribute_pa_do-day"><div class="ux-swatch" data-value="10cm" aria-disabled="false">10 cm</div>'
            '<div class="ux-swatch" data-value="15cm" aria-disabled="false">15 cm</div>'
            '<div class="ux-swatch" data-value="20cm" aria-disabled="true">20 cm</div></div>'
            '<div class="price"><span class="amount">22,500,000&nbsp;₫</span></div>')


def test_records_follow_each_shops_rules(spark):
    t = dt.datetime(2026, 1, 1)
    khoemdem = ''.join(f'<div class="col-inner"><a class="woocommerce-LoopProduct-link" href="https://k.example/{n}">Nệm {n}</a></div>' for n in (1, 2))
    demngon = ''.join(f'<div class="product-item-main"><h3 class="product-name"><a href="https://d.example/{n}">{name}</a></h3></div>'
                      for n, name in ((1, "Nệm cao su Hoa Sen"), (2, "Nệm Hoa Sen"), (3, "Nệm Lá")))
    demngon_detail = '<h1>x</h1><div id="tab-1"><div class="rte"><p>{}</p></div></div>'
    rows = [
        ("khoemdem", "https://k.example/list", "listing", f'<h1 class="shelf">Foam</h1>{khoemdem}'),
        ("khoemdem", "https://k.example/1", "detail", khoemdem_detail("<tr><td>Thương hiệu</td><td>Nệm HOA SEN</td></tr>")),
        ("khoemdem", "https://k.example/2", "detail", khoemdem_detail("", "<tr><td>Loại sản phẩm</td><td>Lò xo</td></tr>")),
        ("demngon", "https://d.example/list", "listing", demngon),
        ("demngon", "https://d.example/1", "detail", demngon_detail.format("êm")),
        ("demngon", "https://d.example/2", "detail", demngon_detail.format("Bảo hành 3 năm")),
        ("demngon", "https://d.example/3", "detail", demngon_detail.format("êm")),
    ]
    stored = spark.createDataFrame([(k, shop, url, kind, 200, t, html) for k, (shop, url, kind, html) in enumerate(rows)],
                                   "page_id long, shop string, url string, page_kind string, http_status int, fetched_at timestamp, html string")
    registry = spark.createDataFrame([(shop, "hoa sen", "Hoa Sen", "Việt Nam", 1) for shop in ("khoemdem", "demngon")],
                                     "shop string, alias string, brand string, origin string, priority int")
    policies = spark.createDataFrame([("demngon", "hoa sen", None, "7 năm", 2), ("demngon", "hoa sen", "cao su", "12 năm", 1), ("other", "hoa sen", None, "1 năm", 0)],
                                     "shop string, brand string, name_keyword string, warranty string, priority int")
    got = {r.link: r for r in page_jobs.product_feed(stored, registry, policies).collect()}
    one, two = got["https://k.example/1"], got["https://k.example/2"]
    assert [(v.size, v.thickness, v.price) for v in one.variations] == [("160x200", "10cm", 22500000), ("160x200", "15cm", 22500000)]
    assert (one.brand, one.specifications.origin, one.category, one.material_type) == ("Hoa Sen", "Việt Nam", "Foam", "Foam")
    assert (two.brand, two.specifications.origin, two.category, two.material_type) == ("khác", None, "Lò xo", "Lò xo")
    assert [got[f"https://d.example/{n}"].specifications.warranty for n in (1, 2, 3)] == ["12 năm", "Bảo hành 3 năm", None]
    assert got["https://d.example/1"].specifications.origin == "Việt Nam"

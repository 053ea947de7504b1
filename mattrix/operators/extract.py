"""One-pass extraction of shop pages.

Stored HTML is parsed once per page inside ``mapInArrow`` with the standard
library's tolerant ``html.parser`` (Spark's XPath functions reject HTML with
unclosed tags).  The pass returns one struct per page with everything the
jobs need — tiles, next-page link, description, brand, sold text, spec rows,
options, offers and the shown price — and all later work (cleaning, joins,
deduplication, grids) is ordinary DataFrame code.

Shop markup is described by ``CARDS``, ``DESCRIPTION`` and ``PRICE``: small
element predicates, not a general selector engine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from urllib.parse import parse_qsl, urlencode, urljoin, urlsplit, urlunsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mattrix.session import ship_package

VOID = {"br", "img", "meta", "input", "hr", "link", "source", "area", "base", "col", "embed", "wbr"}
SKIP_TEXT = {"script", "style", "head", "title"}
BLOCK = {"p", "div", "li", "ul", "ol", "br", "tr", "table", "section", "article", "h1", "h2", "h3", "h4", "h5",
         "h6", "header", "footer", "main", "nav"}
IMPLIED_END = {"p": {"p"}, "li": {"li"}, "option": {"option"}}
#: Rows and cells that a new row or cell of the same table ends.
TABLE_PARTS = {"tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())


class _TreeBuilder(HTMLParser):
    """Builds a tolerant element tree: void tags never open, an unmatched
    end tag is ignored, and a new p/li/option/tr/td closes an open sibling."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        closes = IMPLIED_END.get(tag)
        if tag in TABLE_PARTS:
            self._close_cells(TABLE_PARTS[tag])
        elif closes and self.stack[-1].tag in closes:
            self.stack.pop()
        node = Node(tag, attrs, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def _close_cells(self, tags: set[str]):
        """End open rows or cells of the innermost table, with what they hold."""
        first = len(self.stack)
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == "table":
                break
            if self.stack[i].tag in tags:
                first = i
        del self.stack[first:]

    def handle_startendtag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        self.stack[-1].children.append(Node(tag, attrs, self.stack[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def walk(node: Node) -> Iterator[Node]:
    """All elements below ``node`` in document order, at any depth."""
    waiting = [ch for ch in reversed(node.children) if isinstance(ch, Node)]
    while waiting:
        found = waiting.pop()
        yield found
        waiting += [ch for ch in reversed(found.children) if isinstance(ch, Node)]


def find_all(node: Node, pred: Callable[[Node], bool]) -> list[Node]:
    return [n for n in walk(node) if pred(n)]


def find(node: Node | None, pred: Callable[[Node], bool]) -> Node | None:
    if node is None:
        return None
    for n in walk(node):
        if pred(n):
            return n
    return None


def el(tag: str | None = None, cls: str | None = None, id: str | None = None,
       attr: str | None = None, value: str | None = None) -> Callable[[Node], bool]:
    """Predicate for tag, all classes in ``cls``, id and an attribute (with value)."""
    want = set(cls.split()) if cls else set()

    def pred(n: Node) -> bool:
        if tag and n.tag != tag:
            return False
        if want and not want <= n.classes():
            return False
        if id and n.attrs.get("id") != id:
            return False
        if attr and attr not in n.attrs:
            return False
        if attr and value is not None and n.attrs.get(attr) != value:
            return False
        return True
    return pred


def text(node: Node | None) -> str | None:
    """Visible text of an element, trimmed, with block elements on their own
    lines; None for a missing element."""
    if node is None:
        return None
    parts: list[str] = []

    waiting = list(reversed(node.children))
    while waiting:
        ch = waiting.pop()
        if isinstance(ch, str):
            parts.append(ch)
        elif ch.tag not in SKIP_TEXT:
            edge = ["\n"] if ch.tag in BLOCK else []
            waiting += edge + ch.children[::-1] + edge
    lines = [ln.strip() for ln in "".join(parts).split("\n")]
    return "\n".join(ln for ln in lines if ln)


def _price_text(node: Node | None) -> str | None:
    """Shown price; a sale price (ins) wins over a struck list price (del),
    inside the price element or beside it."""
    if node is None:
        return None
    struck = node
    while struck is not None and struck.tag != "del":
        struck = struck.parent
    sale = find(node if struck is None else struck.parent, el("ins"))
    return text(sale) if sale is not None else text(node)


def _page_param(url: str, page: int) -> str:
    parts = urlsplit(url)
    q = [(k, v) for k, v in parse_qsl(parts.query, keep_blank_values=True) if k != "page"]
    q.append(("page", str(page)))
    return urlunsplit((parts.scheme, parts.netloc, parts.path, urlencode(q), parts.fragment))


# Tile markup per shop: (tile, anchor, name from title attribute?, image
# attribute, sold, rating, review count).
CARDS = {
    "nemxanh": (el("div", "product-item"), lambda t: find(find(t, el(cls="product-card-content")), el("a")),
                True, "src", el(cls="product-sold-number"), el(cls="rate"), el(cls="total")),
    "giuongviet": (el("div", "itemproduct"), lambda t: find(t, el("a", "name")), False, "src",
                   el("span", "isold"), el("span", "value"), el("span", "count")),
    "khoemdem": (el(cls="col-inner"), lambda t: find(t, el("a", "woocommerce-LoopProduct-link")), False, "src",
                 lambda n: n.tag == "span" and "n" in n.classes() and n.parent is not None
                 and "sold" in n.parent.classes(), el(cls="average-rating"), el(cls="rating-count")),
    "demngon": (el("div", "product-item-main"), lambda t: find(find(t, el("h3", "product-name")), el("a")),
                False, "data-lazyload", None, None, None),
}

DESCRIPTION = {
    "nemxanh": el(id="content-product-characteristics"),
    "giuongviet": el("section", attr="data-id", value="detail"),
    "khoemdem": el(id="tab-description"),
    "demngon": None,
}

PRICE = {
    "nemxanh": el("span", "price"),
    "giuongviet": el("li", "itemprice"),
    "khoemdem": el("span", "amount"),
    "demngon": el("span", "price"),
}


def _cards(root: Node, shop: str, url: str) -> list[dict]:
    prof = CARDS.get(shop)
    if prof is None:
        return []
    tile_p, anchor_f, name_from_title, img_attr, sold_p, rate_p, count_p = prof
    out = []
    for tile in find_all(root, tile_p):
        a = anchor_f(tile)
        if a is None:
            continue
        name = (a.attrs.get("title") if name_from_title else text(a)) or ""
        name = name.strip()
        href = (a.attrs.get("href") or "").strip()
        if not name or not href:
            continue
        img = find(tile, el("img"))
        out.append({
            "card_pos": len(out), "product_name": name, "link": urljoin(url, href),
            "image_url": img.attrs.get(img_attr) if img is not None else None,
            "sold_text": text(find(tile, sold_p)) if sold_p else None,
            "rating_text": text(find(tile, rate_p)) if rate_p else None,
            "review_text": text(find(tile, count_p)) if count_p else None,
        })
    return out


def _next_url(root: Node, shop: str, url: str) -> str | None:
    if shop == "nemxanh":
        items = find_all(root, el("li", attr="data-page"))
        active = [n for n in items if "active" in n.classes()]
        if not active:
            return None
        try:
            nxt = int(active[0].attrs["data-page"]) + 1
        except ValueError:
            return None
        if any(n.attrs.get("data-page") == str(nxt) for n in items):
            return _page_param(url, nxt)
        return None
    pred = {"giuongviet": el("a", attr="rel", value="next"), "khoemdem": el("a", "next page_number")}.get(shop)
    a = find(root, pred) if pred else None
    href = (a.attrs.get("href") or "").strip() if a is not None else ""
    return urljoin(url, href) if href else None


def _paragraphs(root: Node) -> str:
    """Direct p children of #tab-1 .rte; promotional paragraphs (a span with
    an inline colour) and empty ones are skipped; joined with newlines."""
    tab = find(root, el(id="tab-1"))
    box = find(tab, el(cls="rte"))
    if box is None:
        return ""
    kept = []
    for ch in box.children:
        if not isinstance(ch, Node) or ch.tag != "p":
            continue
        if any(s.tag == "span" and "color" in (s.attrs.get("style") or "").lower() for s in walk(ch)):
            continue
        t = text(ch)
        if t:
            kept.append(t)
    return "\n".join(kept)


def _specs(root: Node, shop: str) -> list[dict]:
    rows = []
    if shop == "nemxanh":
        for row in find_all(root, el("div", "spec-row")):
            divs = [c for c in row.children if isinstance(c, Node) and c.tag == "div"]
            if len(divs) >= 2:
                rows.append((text(divs[0]), text(divs[1])))
    elif shop == "giuongviet":
        for li in find_all(find(root, el("ul", "specs")) or Node("x", {}, None), el("li")):
            rows.append((text(find(li, el("span", "name"))), text(find(li, el("span", "description")))))
        if not rows:
            for tr in find_all(root, el("tr")):
                cells = [c for c in tr.children if isinstance(c, Node) and c.tag in ("td", "th")]
                if len(cells) >= 2:
                    rows.append((text(cells[0]), text(cells[1])))
    elif shop == "khoemdem":
        for tr in find_all(root, el("tr")):
            cells = [c for c in tr.children if isinstance(c, Node) and c.tag in ("td", "th")]
            if len(cells) >= 2:
                rows.append((text(cells[0]), text(cells[1])))
    return [{"pos": i, "label": a, "value": b} for i, (a, b) in enumerate(rows)]


def _options(root: Node, shop: str) -> list[dict]:
    """Size/thickness options and priced offers present in the markup,
    skipping disabled options."""
    out: list[dict] = []

    def add(kind, oid, label, price=None, sku=None, size_id=None, thick_id=None):
        out.append({"kind": kind, "pos": sum(1 for o in out if o["kind"] == kind), "option_id": oid,
                    "label": label, "price_text": price, "sku": sku, "size_id": size_id, "thickness_id": thick_id})
    if shop == "nemxanh":
        for b in find_all(root, el("button")):
            if "disabled" in b.attrs:
                continue
            if "data-size" in b.attrs:
                add("size", b.attrs["data-size"], text(b))
            elif "data-thickness" in b.attrs:
                add("thickness", b.attrs["data-thickness"], text(b))
    elif shop == "giuongviet":
        for ul, kind in (("picksize", "size"), ("pickthick", "thickness")):
            box = find(root, el("ul", ul))
            for li in find_all(box, el("li")) if box is not None else []:
                if "disabled" not in li.attrs and "disabled" not in li.classes():
                    add(kind, li.attrs.get("data-id"), text(li))
        for li in find_all(root, el("li", "itemprice")):
            add("offer", None, None, _price_text(li), li.attrs.get("data-sku"),
                li.attrs.get("data-size"), li.attrs.get("data-thick"))
    elif shop == "khoemdem":
        for d in find_all(root, el("div", "ux-swatch")):
            if "disabled" in d.attrs or "disabled" in d.classes() or d.attrs.get("aria-disabled") == "true":
                continue
            axis = d.parent.attrs.get("data-attribute_name") if d.parent is not None else None
            value = d.attrs.get("data-value")
            add("thickness" if axis == "attribute_pa_do-day" else "size", value, value or text(d))
    elif shop == "demngon":
        sel = find(root, el("select", "single-option-selector"))
        for o in find_all(sel, el("option")) if sel is not None else []:
            if "disabled" not in o.attrs:
                add("option", o.attrs.get("value"), text(o))
    return out


def _detail_brand(root: Node, shop: str) -> str | None:
    if shop == "giuongviet":
        return text(find(find(root, el("div", "brand")), el("a")))
    if shop == "demngon":
        label = find(root, lambda n: n.tag == "span" and "label" in n.classes())
        if label is not None and label.parent is not None:
            sibs = [c for c in label.parent.children if isinstance(c, Node)]
            after = sibs[sibs.index(label) + 1:]
            nxt = next((s for s in after if "status_name" in s.classes()), None)
            return text(nxt)
        return None
    return None


def parse_page(shop: str, url: str, kind: str, html: str | None) -> dict:
    """Everything the jobs read from one stored page."""
    if html is None:
        return {}
    root = parse_html(html)
    out = {"title": text(find(root, el("h1")))}
    if kind == "listing":
        # The category that the listing shows, if it is one of a category.
        out["title"] = text(find(root, el("h1", "shelf")))
        out["cards"] = _cards(root, shop, url)
        out["next_url"] = _next_url(root, shop, url)
        return out
    desc_p = DESCRIPTION.get(shop)
    out["description"] = _paragraphs(root) if shop == "demngon" else text(find(root, desc_p)) if desc_p else None
    out["brand_text"] = _detail_brand(root, shop)
    out["sold_text"] = text(find(root, el("span", "sold"))) if shop == "demngon" else None
    out["price_text"] = _price_text(find(root, PRICE[shop])) if shop in PRICE else None
    out["specs"] = _specs(root, shop)
    out["options"] = _options(root, shop)
    return out


CARD_TYPE = pa.struct([("card_pos", pa.int32()), ("product_name", pa.string()), ("link", pa.string()),
                       ("image_url", pa.string()), ("sold_text", pa.string()), ("rating_text", pa.string()),
                       ("review_text", pa.string())])
SPEC_TYPE = pa.struct([("pos", pa.int32()), ("label", pa.string()), ("value", pa.string())])
OPTION_TYPE = pa.struct([("kind", pa.string()), ("pos", pa.int32()), ("option_id", pa.string()),
                         ("label", pa.string()), ("price_text", pa.string()), ("sku", pa.string()),
                         ("size_id", pa.string()), ("thickness_id", pa.string())])
PARSED_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("title", pa.string()), ("cards", pa.list_(CARD_TYPE)),
    ("next_url", pa.string()), ("description", pa.string()), ("brand_text", pa.string()),
    ("sold_text", pa.string()), ("price_text", pa.string()), ("specs", pa.list_(SPEC_TYPE)),
    ("options", pa.list_(OPTION_TYPE)),
])
PARSED_DDL = (
    "page_id long, shop string, url string, page_kind string, http_status int, fetched_at timestamp, "
    "title string, "
    "cards array<struct<card_pos:int,product_name:string,link:string,image_url:string,sold_text:string,"
    "rating_text:string,review_text:string>>, next_url string, description string, brand_text string, "
    "sold_text string, price_text string, specs array<struct<pos:int,label:string,value:string>>, "
    "options array<struct<kind:string,pos:int,option_id:string,label:string,price_text:string,sku:string,"
    "size_id:string,thickness_id:string>>")


PASS_THROUGH = ["shop", "url", "page_kind", "http_status", "fetched_at"]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        cols = {n: b.column(n).to_pylist() for n in ["page_id", "shop", "url", "page_kind", "html"]}
        rows = []
        for pid, shop, url, kind, html in zip(cols["page_id"], cols["shop"], cols["url"], cols["page_kind"],
                                              cols["html"]):
            r = parse_page(shop, url, kind, html)
            rows.append({"page_id": pid, "title": r.get("title"), "cards": r.get("cards"),
                         "next_url": r.get("next_url"), "description": r.get("description"),
                         "brand_text": r.get("brand_text"), "sold_text": r.get("sold_text"),
                         "price_text": r.get("price_text"), "specs": r.get("specs"), "options": r.get("options")})
        parsed = pa.RecordBatch.from_pylist(rows, schema=PARSED_SCHEMA)
        arrays = [parsed.column(0)] + [b.column(n) for n in PASS_THROUGH] + parsed.columns[1:]
        names = ["page_id"] + PASS_THROUGH + PARSED_SCHEMA.names[1:]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once; returns the page's key columns (without html)
    plus the extracted fields.  Only the needed columns cross into Python."""
    ship_package(pages.sparkSession)
    slim = pages.select("page_id", "shop", "url", "page_kind", "http_status", "fetched_at", "html")
    return slim.mapInArrow(_parse_batches, PARSED_DDL)


def usable(pages: DataFrame, kind: str | None = None) -> DataFrame:
    """Status-200 pages with a body (of one kind)."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    if kind:
        ok = ok & (F.col("page_kind") == kind)
    return pages.filter(ok)


def cards(parsed: DataFrame) -> DataFrame:
    """One row per tile: page_id, card_pos, shop, name, link, image, raw
    metric texts and the listing's category (``shelf``)."""
    return parsed.select("page_id", "shop", "url", "fetched_at", "title", F.explode("cards").alias("c")).select(
        "page_id", F.col("c.card_pos").alias("card_pos"), "shop", "url", "fetched_at", F.col("title").alias("shelf"), "c.product_name", "c.link",
        "c.image_url", "c.sold_text", "c.rating_text", "c.review_text")


def dedup_links(tiles: DataFrame) -> DataFrame:
    """First tile per link within each shop's scope, in (fetched_at,
    page_id, card_pos) order: per shop for khoemdem and demngon, per listing
    URL path for giuongviet, none for nemxanh; giuongviet and demngon drop
    empty links.  Winners come from a partial aggregation."""
    t = tiles.filter(~(F.col("shop").isin("giuongviet", "demngon") & (F.coalesce(F.trim("link"), F.lit("")) == "")))
    path = F.regexp_replace(F.col("url"), r"\?.*$", "")
    scope = (F.when(F.col("shop").isin("khoemdem", "demngon"), F.col("shop"))
             .when(F.col("shop") == "giuongviet", F.concat(F.col("shop"), F.lit(" "), path)))
    t = t.withColumn("_scope", scope)
    keep_all = t.filter(F.col("_scope").isNull())
    scoped = t.filter(F.col("_scope").isNotNull())
    firsts = (scoped.groupBy("_scope", "link").agg(F.min(F.struct("fetched_at", "page_id", "card_pos")).alias("_f"))
              .select(F.col("_f.page_id").alias("page_id"), F.col("_f.card_pos").alias("card_pos")))
    kept = scoped.join(firsts, ["page_id", "card_pos"], "left_semi")
    return keep_all.unionByName(kept).drop("_scope")


def latest_pages(pages: DataFrame) -> DataFrame:
    """Most recent successful fetch per URL (ties to the higher page_id).
    One partially aggregated ``max_by`` per URL: the pages are scanned once
    and each task ships at most one page per URL to the shuffle."""
    ok = usable(pages)
    best = ok.groupBy("url").agg(
        F.max_by(F.struct(*[F.col(c) for c in pages.columns]), F.struct("fetched_at", "page_id")).alias("_b"))
    return best.select("_b.*")


def fetch_failures(pages: DataFrame) -> DataFrame:
    """Per (shop, page kind): fetches, failures, truncated bodies and URLs
    that never loaded.  One scan of the stored pages: counts are partially
    aggregated per URL and then rolled up, so the page bodies are read once."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    truncated = ok & ~F.lower("html").contains("</html>")
    per_url = pages.groupBy("shop", "page_kind", "url").agg(
        F.count(F.lit(1)).alias("_fetches"),
        F.count_if(~ok).alias("_failed"),
        F.count_if(truncated).alias("_truncated"),
        F.max(ok.cast("int")).alias("_ok"))
    return per_url.groupBy("shop", "page_kind").agg(
        F.sum("_fetches").cast("bigint").alias("fetches"),
        F.sum("_failed").cast("bigint").alias("failed"),
        F.sum("_truncated").cast("bigint").alias("truncated"),
        F.count_if(F.col("_ok") == 0).cast("bigint").alias("urls_never_ok"))


def frontier(pages: DataFrame, parsed_listings: DataFrame) -> DataFrame:
    """Successor listing URLs linked from stored pages but not yet stored."""
    succ = (parsed_listings.select("shop", F.trim("url").alias("_own"), F.trim("next_url").alias("url"))
            .filter(F.col("url").isNotNull() & (F.col("url") != F.col("_own"))).select("shop", "url").distinct())
    stored = pages.select(F.trim("url").alias("url")).distinct()
    return succ.join(stored, "url", "left_anti").select("shop", "url")


def pending_products(tiles: DataFrame, pages: DataFrame) -> DataFrame:
    """(shop, link, attempts, last_status): product links on listing tiles
    without a successful fetch among the stored pages.  The stored pages are
    the queue's whole state: a fetch that is stored counts as an attempt, a
    successful one takes the link off, and asking twice adds nothing."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    tried = pages.select("url", "http_status", ok.alias("ok"), F.struct("fetched_at", "page_id").alias("at")).groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by("http_status", "at").alias("last_status"), F.bool_or("ok").alias("done"))
    links = tiles.select("shop", F.trim("link").alias("link")).where("link <> ''").distinct()
    return links.join(tried, F.col("link") == F.col("url"), "left").where("done is null or not done").select(
        "shop", "link", F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"), "last_status")

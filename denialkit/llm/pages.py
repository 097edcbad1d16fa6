"""Main text of web pages, without what a site repeats on its pages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denialkit.session import cut_lineage

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
HIDDEN = frozenset("head title script style noscript template iframe object svg math canvas audio video button select "
                   "textarea form nav footer aside menu dialog".split())
# Blocks that hold a piece of text.  Many articles can share one, so it is no part of the site by itself.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption blockquote pre address summary".split())
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                     "header hr main menu nav ol p pre section table ul".split())
SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
# Whole classes, ids and roles of parts that need not recur.
ROLES = frozenset("ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored sponsors promo promos "
                  "promotion banner sidebar side-bar menu nav navbar navigation breadcrumb breadcrumbs cookie cookies "
                  "cookie-banner cookie-notice cookie-consent consent notice popup modal newsletter subscribe "
                  "subscription share sharing share-buttons social social-links related related-posts related-articles "
                  "recommended comment comments comment-list disqus disqus-thread footer site-footer site-header "
                  "masthead contentinfo complementary search search-form".split())


class _Page(HTMLParser):
    """Collects the blocks of text outside hidden elements, each with the fingerprints
    of the elements around it that a site might repeat.  ``by_name``: whether classes, ids
    and roles can hide an element."""

    def __init__(self, by_name: bool = True):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        # Open elements: tag, hidden, in an article, hash of the content, number.
        self.open = [("", False, False, blake2b(digest_size=8), 0)]
        self.blocks: list[tuple[str, list[int]]] = []
        self.text: list[str] = []
        self.nodes: dict[int, int] = {}
        self.made = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((text, [x[4] for x in self.open[1:] if x[0] not in INLINE | TEXT_BLOCKS]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>``, which HTML reads as a comment."""
        return self.parse_bogus_comment(i)

    def _close(self) -> None:
        tag, _, _, content, number = self.open.pop()
        digest = content.digest()
        self.nodes[number] = int.from_bytes(digest, "little", signed=True)
        self.open[-1][3].update(tag.encode() + digest)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            if not self.open[-1][1]:
                self._end_block() if tag != "br" else self.text.append(" ")
            ends = SAME.get(tag, {"p"} if tag in CLOSES_P else ())
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.open[depth][0]
                if name in ends:
                    while len(self.open) > depth:
                        self._close()
                    break
                if name not in INLINE:
                    break
        if tag in VOID:
            return
        _, hidden, article, _, _ = self.open[-1]
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().replace("_", "-").split()
        hidden = (hidden or tag in HIDDEN or tag == "header" and not article
                  or self.by_name and tag not in ("html", "body", "article", "main") and not ROLES.isdisjoint(named))
        self.made += 1
        self.open.append((tag, hidden, article or tag in ("article", "main"), blake2b(digest_size=8), self.made))

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or all(x[0] != tag for x in self.open[1:]):
            return
        if not self.open[-1][1] and tag not in INLINE:
            self._end_block()
        while self.open[-1][0] != tag:
            self._close()
        self._close()

    def handle_data(self, data: str) -> None:
        self.open[-1][3].update(data.encode("utf-8", "replace"))
        if not self.open[-1][1]:
            self.text.append(data)

    def result(self) -> tuple[list[tuple[str, list[int]]], int]:
        """Blocks of text with the hashes of the elements around them; the hash of all text."""
        self.close()
        if not self.open[-1][1]:
            self._end_block()
        while len(self.open) > 1:
            self._close()
        whole = set.intersection(*[set(around) for _, around in self.blocks]) if self.blocks else set()
        # An element around all of the text is the page itself, not a part of it.
        blocks = [(text, [self.nodes[x] for x in around if x not in whole]) for text, around in self.blocks]
        text = blake2b("\n".join(t for t, _ in blocks).encode("utf-8", "replace"), digest_size=8)
        return blocks, int.from_bytes(text.digest(), "little", signed=True)


def read_page(html: str | None) -> tuple[list[tuple[str, list[int]]], int]:
    """Blocks and text hash of a page.  If names hide all of its text, they are ignored."""
    for by_name in (True, False):
        page = _Page(by_name)
        page.feed(html or "")
        found = page.result()
        if found[0]:
            break
    return found


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
               min_pages: int = 10) -> DataFrame:
    """The main text of every page: ``id``, ``url``, ``text`` and ``n_chars``.

    A section, list or box whose content is the same on ``min_pages`` different pages of a
    host is part of the site and goes, wherever it stands; a heading or paragraph that
    recurs on its own is text.  Pages with the same text count once,
    so an article that many pages copy stays.  Menus, footers, forms, adverts, comments
    and the like go by their elements and names even where they don't recur, but names
    never remove all text of a page.

    Blocks are joined by a space, and white space within them is one space.  A null,
    empty or text-free page has the text ``''``.  Repeated rows give repeated results;
    pages without a URL count as one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"),
                          F.col(html_column).alias("html"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [read_page(x.as_py()) for x in part.column("html")]
                blocks = []
                for page, _ in found:
                    # Without doubtful elements the text is final.
                    joined = [{"text": " ".join(t for t, _ in page), "around": []}] if page else []
                    blocks.append([{"text": t, "around": a} for t, a in page] if any(a for _, a in page) else joined)
                yield pa.record_batch({
                    "row": pa.array(range(row, row + part.num_rows), pa.int64()), "id": part.column("id"),
                    "url": part.column("url"), "host": part.column("host"),
                    "page": pa.array([h for _, h in found], pa.int64()),
                    "blocks": pa.array(blocks, pa.list_(pa.struct([("text", pa.string()),
                                                                  ("around", pa.list_(pa.int64()))])))})
                row += part.num_rows

    kinds = {c: source.schema[c].dataType.simpleString() for c in ("id", "url")}
    parsed = cut_lineage(source.mapInArrow(
        read, f"row long, id {kinds['id']}, url {kinds['url']}, host string, page long, "
              "blocks array<struct<text: string, around: array<long>>>"), "page_blocks")
    doubtful = F.exists("blocks", lambda b: F.size(b["around"]) > 0)
    nodes = (parsed.where(doubtful).select("row", "host", "page", F.explode(F.array_distinct(
        F.flatten(F.transform("blocks", lambda b: b["around"])))).alias("node")))
    repeated = (nodes.select("host", "node", "page").distinct().groupBy("host", "node").count()
                .where(F.col("count") >= min_pages).select("host", "node"))
    drop = nodes.join(repeated, ["host", "node"]).groupBy("row").agg(F.collect_set("node").alias("drop"))
    kept = F.filter("blocks", lambda b: ~F.arrays_overlap(b["around"], F.coalesce("drop", F.array().cast("array<long>"))))
    text = F.array_join(F.transform("kept", lambda b: b["text"]), " ")
    plain = parsed.where(~doubtful).withColumn("kept", F.col("blocks"))
    checked = parsed.where(doubtful).join(drop, "row", "left").withColumn("kept", kept).drop("drop")
    return (plain.unionByName(checked).select("id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))

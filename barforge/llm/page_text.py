"""Main text of web pages, without what a site repeats on its pages.

Every element's subtree is hashed; Spark counts on how many pages of a host
each hash occurs, and subtrees that recur on many of them are deleted as
template.  Elements that say what they are (menus, adverts, forms and so on)
go in any case, and an article, where a page marks one, is its main text.
Within articles a subtree counts once per different article text, so a box
that a site repeats in its articles goes and the paragraphs of an article that
is published many times stay.
"""

from __future__ import annotations

import html as entities
import re
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from barforge.session import materialize

# Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
# Elements that are never main text.
DROPPED = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title".split())
# Words in class, id or role that mark menus, notices, adverts, forms and comments.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus menu modal nav navbar navigation newsletter notice popup promo search share sidebar social sponsor "
    "sponsored subscribe".split())
MAIN = ("article", "main")
INSIDE = 0x9E3779B97F4A7C15
# Elements that mean something only within their list or table, which is compared as a whole.
ITEMS = frozenset("caption dd dt li tbody td tfoot th thead tr".split())

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# White space as HTML defines it, and the no-break space that character references often stand for.
GAP = re.compile(r"\s+")


@dataclass
class Element:
    """``named``: its names mark it as no main text; ``chars``, ``shown``, ``wrapped``: length of all its text, of
    that outside ``DROPPED`` elements, and of the part of this that lies in blocks within it."""

    tag: str
    parent: int
    dropped: bool = False
    main: bool = False
    named: bool = False
    holds_main: bool = False
    digest: xxhash.xxh64 = field(default_factory=xxhash.xxh64)
    chars: int = 0
    shown: int = 0
    wrapped: int = 0


@dataclass
class Page:
    """Elements in page order, and pieces of text as (element, text); ``None`` as text ends a block."""

    elements: list[Element]
    pieces: list[tuple[int, str | None]]


def _says_dropped(attributes: str) -> bool:
    return any(part in DROPPED_NAMES for m in NAMES.finditer(attributes)
               for part in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower()))


def _wraps_main_text(e: Element, page: Element) -> bool:
    """Whether an element is a frame around the main text, as in ``class="has-sidebar"``, whatever its names say."""
    return e.holds_main or 2 * e.wrapped > page.shown


def parse(html: str) -> Page:
    """Elements and texts of a page; unclosed and misplaced tags are borne as browsers do."""
    elements, pieces, stack, at = [Element("", -1)], [], [0], 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            child = elements[stack.pop()]
            if child.tag in BLOCKS:
                pieces.append((stack[-1], None))
            parent = elements[child.parent]
            parent.digest.update(child.digest.digest())
            parent.chars += child.chars
            if child.tag not in DROPPED:
                parent.shown += child.shown
                parent.wrapped += child.shown if child.tag in BLOCKS else child.wrapped
                parent.holds_main |= child.holds_main or child.tag in MAIN and not child.named

    def add(text: str) -> None:
        if text:
            own = elements[stack[-1]]
            own.digest.update(text)
            own.chars += len(text)
            own.shown += len(text)
            pieces.append((stack[-1], text))

    end = len(html)
    while at < end:
        m = TOKEN.search(html, at)
        if not m:
            add(html[at:])
            break
        add(html[at:m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = elements[stack[depth]].tag
                if open_tag == tag:
                    close(depth)
                    break
                if tag not in BLOCKS and open_tag in BLOCKS:
                    break
            continue
        if tag in BLOCKS:
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = elements[stack[depth]].tag
                if open_tag == "p" or open_tag == tag == "li":
                    close(depth)
                    break
                if open_tag in BLOCKS:
                    break
            pieces.append((stack[-1], None))
        if tag == "br":
            pieces.append((stack[-1], " "))
        if tag in VOID:
            continue
        elements.append(Element(tag, stack[-1], named=_says_dropped(m[3])))
        elements[-1].digest.update(tag)
        stack.append(len(elements) - 1)
        if tag in RAW:
            stop = re.compile(rf"</{tag}\b", re.I).search(html, at)
            at = stop.start() if stop else end
    close(1)
    for e in elements[1:]:
        above = elements[e.parent]
        e.dropped = (above.dropped or e.tag in DROPPED or e.tag == "header" and not above.main
                     or e.named and e.tag not in ("html", "body", *MAIN) and not _wraps_main_text(e, elements[0]))
        e.main = above.main or e.tag in MAIN and not e.dropped
    return Page(elements, pieces)


def _key(e: Element) -> int:
    """Hash of a subtree as a signed long; the same subtree has another one within marked main text."""
    return (e.digest.intdigest() ^ (INSIDE if e.main else 0)) - (1 << 63)


def template_candidates(page: Page) -> tuple[list[int], list[int | None], list[int]]:
    """Hashes of subtrees that could be template, the article text that each is part of, and all article texts.

    Outside marked main text (no article) these are subtrees with text, but less than half of the page's.  Within it
    they are whole blocks; words set off within a sentence and single items of lists and tables are not compared.
    """
    elements, texts = page.elements, {}
    article = [0] * len(elements)
    for i, e in enumerate(elements):
        article[i] = i if e.main and e.tag in MAIN else article[e.parent] if i else 0
    for i, text in page.pieces:
        a = article[i]
        if text and a and not elements[i].dropped:
            words = "".join(text.split())
            while a:
                texts.setdefault(a, xxhash.xxh64()).update(words)
                a = article[elements[a].parent]
    names = {a: t.intdigest() - (1 << 63) for a, t in texts.items()}
    found = {}
    for i, e in enumerate(elements[1:], 1):
        if e.dropped or not e.chars:
            continue
        if not e.main:
            if 2 * e.chars < elements[0].chars:
                found[_key(e), None] = True
        elif (around := article[e.parent]) in names and e.tag in BLOCKS and e.tag not in ITEMS:
            found[_key(e), names[around]] = True
    return [k for k, _ in found], [a for _, a in found], sorted(set(names.values()))


def main_text(page: Page, template: set[int]) -> str:
    """Text blocks of the page's main part, one per line, without subtrees whose hash is in ``template``."""
    elements = page.elements
    gone = [False] * len(elements)
    for i, e in enumerate(elements):
        gone[i] = e.dropped or (i > 0 and gone[e.parent]) or (bool(template) and _key(e) in template)
    marked = any(e.main for e in elements)
    blocks, block = [], []
    for i, text in [*page.pieces, (0, None)]:
        if text is None:
            if line := GAP.sub(" ", entities.unescape("".join(block))).strip():
                blocks.append(line)
            block = []
        elif not gone[i] and (elements[i].main or not marked):
            block.append(text)
    return "\n".join(blocks)


def extract_pages(pages: DataFrame, min_pages: int = 10, min_share: float = 0.2) -> DataFrame:
    """``page_id, url, text`` of every page.

    A subtree is template when it occurs on at least ``min_pages`` pages of its
    host and on ``min_share`` of them; within marked articles, when it occurs in
    as many different article texts and that share of them.  White space within a block becomes one
    space.  Null or empty html gives an empty text; pages with a null url count
    as one host; rows that repeat a ``page_id`` are pages of their own with the
    same templates deleted.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))

    longs = pa.list_(pa.int64())

    def subtrees(batches):
        for batch in batches:
            found = [template_candidates(parse(h)) if h else ([], [], []) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *[pa.array([f[i] for f in found], longs) for i in range(3)]],
                                             ["page_id", "host", "subtrees", "within", "articles"])

    hashed = materialize(rows.select("page_id", "host", "html").mapInArrow(
        subtrees, "page_id long, host string, subtrees array<long>, within array<long>, articles array<long>"))
    seen = hashed.select("host", F.explode(F.arrays_zip("subtrees", "within")).alias("s")).groupBy(
        "host", F.col("s.subtrees").alias("subtree"), F.col("s.within").alias("article")).agg(F.count(F.lit(1)).alias("n"))
    # Copies of an article count once, pages one by one.
    counts = seen.groupBy("host", "subtree", F.col("article").isNotNull().alias("inside")).agg(
        F.sum(F.when(F.col("article").isNull(), F.col("n")).otherwise(1)).alias("n")).where(F.col("n") >= min_pages)
    sizes = rows.groupBy("host").agg(F.count(F.lit(1)).alias("total")).withColumn("inside", F.lit(False)).unionByName(
        hashed.select("host", F.explode("articles").alias("article")).distinct().groupBy("host").agg(
            F.count(F.lit(1)).alias("total")).withColumn("inside", F.lit(True)))
    template = materialize(counts.join(sizes, ["host", "inside"]).where(F.col("n") >= min_share * F.col("total")).select("host", "subtree"))
    per_page = hashed.select("page_id", "host", F.explode("subtrees").alias("subtree")).join(template, ["host", "subtree"]).groupBy(
        F.col("page_id").alias("id"), F.col("host").alias("site")).agg(F.collect_set("subtree").alias("template"))

    def extract(batches):
        for batch in batches:
            texts = [main_text(parse(h or ""), set(t or ())) for h, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    same = F.col("page_id").eqNullSafe(F.col("id")) & F.col("host").eqNullSafe(F.col("site"))
    return rows.join(per_page, same, "left").select("page_id", "url", "html", "template").mapInArrow(
        extract, "page_id long, url string, text string")

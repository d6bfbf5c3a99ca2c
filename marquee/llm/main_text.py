"""Main text of web pages, without what the pages of a site share.

Every page is parsed once into text blocks and boxes: elements such as lists, sections and divisions,
each with a hash over its whole subtree. Spark counts on how many pages of a host each hash occurs,
and boxes that recur on many are deleted as site template. Element names and class names mark the
remaining menus, adverts and comments on hosts with few pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import in_small_batches, stored

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?/][^a-zA-Z>][^>]*>|<![a-zA-Z][^>]*>"""
                  r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title iframe noembed noframes xmp".split())
# Elements that hold no article text wherever they stand.
DROPPED = RAW | set("head nav footer aside form button select noscript template svg canvas math object audio video dialog menu".split())
MAIN = {"article", "main"}
BOXES = set("div section aside nav header footer form ul ol dl table figure details".split())
BLOCKS = BOXES | MAIN | set(
    "html body p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption thead tbody tfoot blockquote pre figcaption address summary hr fieldset".split())
# An opening tag on the left ends an open element on the right, up to the nearest element after it.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
# Class names, ids and roles of boxes around an article: what they hold, where they stand and what kind of box they are.
_ROLE = re.compile(
    r"(?:(?:site|page|top|bottom|left|right|global|main|reader|user)[-_])?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|sidebar|menu|nav|navbar|navigation"
    r"|breadcrumbs?|masthead|footer|comments?|disqus|replies|newsletter|subscribe|signup|popup|modal|overlay|shar(?:e|ing)"
    r"|social|related|recommended|pagination|pager|toolbar|complementary|contentinfo|search)"
    r"(?:[-_](?:\d+|bar|box|area|list|links?|item|menu|nav|wrap|wrapper|container|widget|block|panel|form|buttons?|banner|slot|unit|thread|top|bottom"
    r"|left|right|posts?|articles?|stories|pages))*", re.I)
_HEADER = re.compile(r"(?:(?:site|page|top|global|main)[-_])?header(?:[-_](?:bar|box|wrap|wrapper|container))*", re.I)
_COMMENT = re.compile(r"(?:(?:reader|user)[-_])?(?:comments?|disqus|repl(?:y|ies))(?:[-_](?:\d+|box|area|list|item|wrap|wrapper|container|section|thread|form))*", re.I)


def _is_dropped(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element can't hold article text. Inside an article, ids name its sections and only those of comments count."""
    if tag in DROPPED or tag == "header" and not in_main:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for m in _ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if name == "hidden" or name == "style" and _UNSEEN.search(value):
            return True
        if name in ("class", "id", "role"):
            rules = [_COMMENT] if tag in MAIN or in_main and name == "id" else [_ROLE] if in_main else [_ROLE, _HEADER]
            if any(rule.fullmatch(word) for rule in rules for word in value.split()):
                return True
    return False


def _end_of(name: str, html: str, at: int) -> int:
    """Where the element ends that was opened before ``at``, with those of its name inside it; ``at`` if it isn't closed."""
    depth = 1
    for tag in re.compile(rf"<(/?){re.escape(name)}(?=[\s/>])[^>]*>", re.I).finditer(html, at):
        depth += -1 if tag[1] else 1
        if not depth:
            return tag.end()
    return at


class _Open:
    """An element that is still open."""

    __slots__ = ("block", "digest", "dropped", "first", "main", "tag")

    def __init__(self, tag: str, first: int, dropped: bool, main: str | None, box: bool):
        self.tag, self.first, self.dropped, self.main, self.block = tag, first, dropped, main, tag in BLOCKS
        self.digest = xxhash.xxh64(tag) if box else None


def parse_page(html: str | None) -> tuple[list[str], list[bool], list[dict]]:
    """The text blocks of a page, which of them may be article text, and its boxes.

    A box has the ``hash`` of its subtree and covers the blocks from ``start`` to before ``end``;
    it ``holds`` article text if one of them may be.
    Only containers are boxes, as articles may share a heading or a line. Elements around an ``article`` or
    ``main`` are none.
    """
    html = html or ""
    blocks: list[str] = []
    state: list[tuple[bool, str | None]] = []
    boxes: list[dict] = []
    stack: list[_Open] = []
    text: list[str] = []

    def flush() -> None:
        content = " ".join(unescape("".join(text)).split())
        text.clear()
        if content:
            blocks.append(content)
            state.append((stack[-1].dropped, stack[-1].main) if stack else (False, None))

    def close(count: int) -> None:
        """Close the innermost elements until ``count`` are left."""
        while len(stack) > count:
            if stack[-1].block or stack[-1].dropped:
                flush()
            own = stack.pop()
            if own.digest is not None:
                value = own.digest.intdigest()
                if len(blocks) > own.first:
                    boxes.append({"hash": value - (1 << 63), "start": own.first, "end": len(blocks)})
                add(value.to_bytes(8, "big"))

    def add(content: str | bytes) -> None:
        for own in reversed(stack):
            if own.digest is not None:
                own.digest.update(content)
                break

    def find(tags: set[str], limits: set[str]) -> int | None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i].tag in tags:
                return i
            if stack[i].tag in limits:
                break
        return None

    at = 0
    while at < len(html):
        tag = _TAG.search(html, at)
        content = html[at:tag.start() if tag else len(html)]
        if content:
            text.append(content)
            if not content.isspace():
                add(" ".join(content.split()))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            found = find({name}, {"ul", "ol"} if name == "li" else BLOCKS if name not in BLOCKS else set())
            if name in BLOCKS:
                flush()
            if found is not None:
                close(found)
            continue
        if name in BLOCKS:
            flush()
            found = find({"p"}, BLOCKS - {"p"})
            if found is not None:
                close(found)
            found = find(*ENDS[name]) if name in ENDS else None
            if found is not None:
                close(found)
        if name in VOID:
            text.append(" ")
            continue
        outer = stack[-1] if stack else None
        dropped = outer is not None and outer.dropped
        main = outer.main if outer else None
        if not dropped and _is_dropped(name, tag[3], main is not None):
            dropped = True
        if name in MAIN and not dropped:
            main = main or name
            for own in stack:
                own.digest = None
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if dropped and name not in BLOCKS and not (outer and outer.dropped):
            # An inline element inside a paragraph: leave out its text and go on with the paragraph.
            at = _end_of(name, html, at)
            continue
        stack.append(_Open(name, len(blocks), dropped, main, name in BOXES))
    flush()
    close(0)
    sizes = Counter()
    for block, (dropped, main) in zip(blocks, state):
        sizes[main] += 0 if dropped else len(block)
    region = max(("main", "article"), key=sizes.__getitem__)
    kept = [not dropped and (not sizes[region] or main == region) for dropped, main in state]
    for box in boxes:
        box["holds"] = any(kept[box["start"]:box["end"]])
    return blocks, kept, boxes


def near_copies(pages: DataFrame, least: int, own_share: float = 0.1) -> DataFrame:
    """Pages that share nearly all their text with others of their host: ``row`` and a ``shared`` signature.

    ``pages`` has ``row``, ``host`` and ``lines``, the hash and size of each different block. Blocks on
    fewer than ``least`` pages are a page's own. A page whose own text is at most ``own_share`` of all is
    a near copy. Its rarest blocks beyond that share are those of the copied article, since template
    blocks recur on other pages too; the smallest hash among them is the signature.
    """
    total = F.aggregate("lines", F.lit(0), lambda n, x: n + x["size"])
    lines = pages.select("row", "host", total.alias("total"), F.inline("lines"))
    common = lines.groupBy("host", "hash").agg(F.count("*").alias("pages")).where(F.col("pages") >= least)
    found = (lines.join(common, ["host", "hash"]).groupBy("row", "total")
             .agg(F.sum("size").alias("size"), F.array_sort(F.collect_list(F.struct("pages", "hash", "size"))).alias("common"))
             .where(F.col("total") - F.col("size") <= own_share * F.col("total")))
    start = F.struct((F.col("total") - F.col("size")).alias("passed"), F.lit(0).cast("long").alias("pages"))
    usual = F.aggregate("common", start, lambda at, x: F.when(at["passed"] > own_share * F.col("total"), at).otherwise(
        F.struct((at["passed"] + x["size"]).alias("passed"), x["pages"].alias("pages"))))["pages"]
    article = F.filter("common", lambda x: (x["pages"] >= F.col("usual")) & (x["pages"] < 2 * F.col("usual")))
    return found.withColumn("usual", usual).select("row", F.array_min(F.transform(article, lambda x: x["hash"])).alias("shared"))


def extract_main_text(pages: DataFrame, key: str, url: str, html: str, min_pages: int = 5, min_share: float = 0.02,
                      enough_pages: int = 50) -> DataFrame:
    """The article text of every page: ``key``, ``url``, ``text``, with one line for each block.

    Boxes are site template if they recur with at least ``min_pages`` different articles of a host and
    with ``min_share`` of all its articles; ``enough_pages`` articles are enough on a host of any size, as a
    menu may stand in one section only. Pages are different articles if their article text differs, but near copies of
    one page count once, so they don't make it a template. The article is what stands in
    ``main`` or in ``article`` elements outside it, whichever is longer, else in the page. Null and empty pages, and pages without
    article text, give an empty text; a null or odd URL counts as a host of its own name. Repeated rows
    are extracted each. Character references are decoded, and white space in a block becomes one space.
    """
    def parse(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            parsed = pd.DataFrame([parse_page(h) for h in part.pop("html")], columns=["blocks", "kept", "boxes"], index=part.index)
            yield part.join(parsed)

    kind = pages.schema[key].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    lines = F.transform(F.filter("blocks", lambda b, i: F.col("kept")[i]), lambda b: F.struct(F.xxhash64(b).alias("hash"), F.length(b).alias("size")))
    parsed = stored(
        in_small_batches(pages).select(F.col(key).alias("page"), F.col(url).alias("url"), host.alias("host"), F.col(html).alias("html"))
        .mapInPandas(parse, f"page {kind}, url string, host string, blocks array<string>, kept array<boolean>, "
                            "boxes array<struct<hash:long,start:int,end:int,holds:boolean>>")
        .withColumn("content", F.xxhash64(lines)).withColumn("lines", F.array_distinct(lines))
        .withColumn("row", F.monotonically_increasing_id()), "page-blocks")
    copies = stored(near_copies(parsed, min_pages), "page-copies")
    signed = parsed.select("row", "host", "content", "boxes").join(copies, "row", "left").withColumn("signature", F.coalesce("shared", "content"))
    articles = signed.select("host", "signature").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    boxes = signed.select("row", "host", "signature", F.inline("boxes"))
    template = (boxes.select("host", "hash", "signature").distinct().groupBy("host", "hash").agg(F.count("*").alias("seen"))
                .where(F.col("seen") >= min_pages).join(articles, "host").where(F.col("seen") >= F.least(min_share * F.col("articles"), F.lit(enough_pages))))
    # Boxes without article text are out already. What is left to delete is stored, so that Spark
    # knows its size and shuffles the pages' texts only if it is large.
    deleted = (parsed.select("row", "host", F.inline("boxes")).where("holds").join(template.select("host", "hash"), ["host", "hash"]).groupBy("row")
               .agg(F.collect_list(F.struct("start", "end")).alias("deleted")))
    deleted = stored(deleted, "page-template")
    numbered = F.transform("blocks", lambda b, i: F.struct(b.alias("text"), i.alias("i"), F.col("kept")[i].alias("kept")))
    left = F.filter(numbered, lambda b: b["kept"] & ~F.exists(
        F.coalesce("deleted", F.array().cast("array<struct<start:int,end:int>>")), lambda d: (b["i"] >= d["start"]) & (b["i"] < d["end"])))
    return (parsed.join(deleted, "row", "left")
            .select(F.col("page").alias(key), F.col("url").alias(url), F.array_join(left["text"], "\n").alias("text")))

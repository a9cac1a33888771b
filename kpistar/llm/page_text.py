"""The main text of web pages, without what the site puts on all of them.

A page is parsed into elements.  What is never article text goes by its tag or by
what its class, id or role says.  The rest of the site's template has no such
sign, but it recurs: every remaining element is hashed with all it holds, the
hashes are counted per host, once for each different main text they are part of, and
elements found in many texts of their host are removed.  Copies of a page thus say
nothing about the template.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from kpistar.llm.components import broadcast_if_small, stored

#: An element is template if it is in at least so many different texts of its host.
TEMPLATE_TEXTS = 5
#: Few words, or a piece of a sentence, list or table, recur in unrelated texts by chance.
#: Such an element must also be in at least this share of the host's texts.
TEMPLATE_SHARE = 0.1
CHANCE_WORDS = 5

#: The rest of a tag after its name.  A quote only opens a value behind an equals sign; a page that ends inside the tag ends it.
_REST = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
#: Comments, elements that hold no markup, tags and declarations.  Every alternative takes what it has scanned, so a page is read once.
_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|iframe)(?=[\s/>]){_REST}(?:>|\Z).*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|"""
                    rf"""<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>{_REST})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S | re.I)
#: Elements nested deeper become part of the one around them, as in browsers.
MAX_DEPTH = 500
#: Never text, but they can stand within a sentence.
_HIDDEN = {"noscript", "template", "svg", "select"}
_DROPPED = {"head", "nav", "footer", "header", "aside", "form", "button", "dialog", "menu", "object", "embed", "audio", "video", "canvas"} | _HIDDEN
_VOID = {"area", "base", "br", "col", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr", "embed"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
           "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "big", "acronym", "strike"} | _HIDDEN
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre", "table", "tbody", "thead", "tr", "td", "th",
          "figure", "figcaption"} | _INLINE
_PIECES = {"h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "figcaption"} | _INLINE
#: Tags that a new one of the same kind ends, though nothing says so.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SIGN = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def _names(signs: str) -> re.Pattern:
    """Finds whole names made of these words, alone or with words that only say where or what kind of box it is:
    site-footer is a footer, but no-sidebar isn't a sidebar."""
    layout = (r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|mobile|sticky|fixed|box|bar|block|area|section|container|wrapper|wrap|"
              r"inner|outer|content|list|links?|buttons?|icons?|items?|form|text|message|panel|slot|unit|post|article|user|reader|\d+)")
    return re.compile(rf"""(?<![^\s"'])(?:{layout}[-_]+)*+(?:{signs})(?:[-_]+(?:{signs}|{layout}))*+(?![^\s"'])""")


#: What holds articles other than the page's own.
_OTHERS = r"ads?|advert\w*|sponsor\w*|promo\w*|comments?|commentlist|disqus|respond|replies|related|recommended"
_LISTS = _names(_OTHERS)
_BOILERPLATE = _names(
    _OTHERS + r"|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|sidebar|"
    r"side-bar|widget|footer|masthead|siteheader|pageheader|header|share|sharing|social|newsletter|subscribe|subscription|signup|login|search|toolbar|"
    r"complementary|contentinfo|skip-?link")


class _Element:
    __slots__ = ("tag", "dropped", "wraps", "parts")

    def __init__(self, tag: str, dropped: bool, wraps: bool = False):
        self.tag, self.dropped, self.wraps, self.parts = tag, dropped, wraps, []


def _parse(page: str) -> _Element:
    """The page as nested elements; whatever is broken is read as browsers would, roughly."""
    root = _Element("html", False)
    stack, at = [root], 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            stack[-1].parts.append(html.unescape(page[at:token.start()]))
        at = token.end()
        if not token["tag"]:
            continue
        tag, rest = token["tag"].lower(), token["rest"]
        if token["end"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
            continue
        if tag in _VOID:
            stack[-1].parts.append(" " if tag in ("br", "hr") else "")
            continue
        ended = _ENDS.get(tag) or (() if tag in _INLINE else ("p",))
        if ended:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in ended:
                    del stack[k:]
                    break
                if stack[k].dropped or stack[k].tag not in _INLINE and tag not in ("tr",):
                    break
        sign = " ".join(m[1] for m in _SIGN.finditer(rest)).lower() if "=" in rest else ""
        child = _Element(tag, tag in _DROPPED or tag not in ("html", "body", "main", "article") and bool(sign and _BOILERPLATE.search(sign))
                         or tag == "article" and "comment" in sign, (tag not in _DROPPED or tag == "form") and not _LISTS.search(sign))
        stack[-1].parts.append(child)
        if len(stack) < MAX_DEPTH or child.dropped:
            stack.append(child)
    stack[-1].parts.append(html.unescape(page[at:]))
    return root


def _outermost(start: _Element) -> tuple[list[_Element], list[_Element]]:
    """The outermost articles below ``start`` that aren't dropped, or else the main
    element, and the dropped elements that may be wrapped around others."""
    found: dict[str, list] = {"article": [], "main": []}
    closed, open_ = [], [(x, False) for x in reversed(start.parts) if isinstance(x, _Element)]
    while open_:
        element, within = open_.pop()
        if element.dropped:
            if element.wraps:
                closed.append(element)
            continue
        if element.tag in found and not (element.tag == "article" and within):
            found[element.tag].append(element)
            within = within or element.tag == "article"
        open_ += [(x, within) for x in reversed(element.parts) if isinstance(x, _Element)]
    return found["article"] or found["main"], closed


def _length(elements: list[_Element]) -> int:
    return sum(len("".join(_render(x, False, set(), frozenset())[0].split())) for x in elements)


def _main(root: _Element) -> list[_Element]:
    """The page's articles, or else the main element, or the whole page.

    A layout wrapper can be named after a part of it, such as has-sidebar.  So if no
    article is found, dropped elements are opened layer by layer, and the articles of
    the one with most text count if they are longer than what is outside.
    """
    found, closed = _outermost(root)
    if found and found[0].tag == "article":
        return found
    outside = found or [root]
    while closed:
        layer = [_outermost(x) for x in closed]
        inside = max((x for x, _ in layer), key=_length)
        if inside:
            return inside if _length(inside) > _length(outside) else outside
        closed = [x for _, below in layer for x in below]
    return outside


def _render(element: _Element, whole: bool, hashes: set[int], known: frozenset | set) -> tuple[str, str]:
    """The element's full text, and the same without the known template elements;
    gathers the hashes of elements that may be template, always of their full text."""
    full, kept = [], []
    for part in element.parts:
        if isinstance(part, str):
            full.append(part)
            kept.append(part)
        elif not part.dropped:
            text, rest = _render(part, whole, hashes, known)
            # In an article a paragraph is text, however often the site repeats it.
            if text and not text.isspace() and (whole or part.tag not in _PROSE):
                words = text.split()
                by_chance = part.tag in _PIECES or len(words) < CHANCE_WORDS
                # The lowest bit tells which elements can recur by chance.
                mark = (xxhash.xxh64_intdigest(f"{part.tag}\0{' '.join(words)}") & ~1 | by_chance) - (1 << 63)
                hashes.add(mark)
                if mark in known:
                    rest = ""
            full.append(text if part.tag in _INLINE else f" {text} ")
            kept.append(rest if part.tag in _INLINE else f" {rest} ")
        elif part.tag not in _INLINE:
            full.append(" ")
            kept.append(" ")
    return "".join(full), "".join(kept)


def page_text(page: str | None, known: frozenset | set = frozenset()) -> tuple[str, set[int]]:
    """The page's main text without the known template elements, and the hashes of
    its elements that could be template."""
    if not page:
        return "", set()
    root, hashes, texts = _parse(page), set(), []
    for element in _main(root):
        texts.append(_render(element, element is root, hashes, known)[1])
    return " ".join(" ".join(texts).split()), hashes


def _marks(page: str | None) -> list[int]:
    """The hash of the page's main text, then those of its elements that could be template."""
    text, hashes = page_text(page)
    return [xxhash.xxh64_intdigest(text) - (1 << 63), *sorted(hashes)]


@F.arrow_udf(ArrayType(LongType()))
def _page_marks(pages: pa.Array) -> pa.Array:
    return pa.array([_marks(page.as_py()) for page in pages], pa.list_(pa.int64()))


@F.arrow_udf(StringType())
def _text_without(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([page_text(page.as_py(), set(known.as_py() or ()))[0] for page, known in zip(pages, templates)], pa.string())


def host_of(url: Column) -> Column:
    """The lower-cased host of a url; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def page_templates(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(host, page, templates): for each page with template elements their hashes; page is the hash of its html."""
    marked = stored(pages.select(host_of(F.col(url_column)).alias("host"), F.xxhash64(html_column).alias("page"), _page_marks(F.col(html_column)).alias("marks"))
                    .select("host", "page", F.col("marks")[0].alias("main"), F.slice("marks", 2, F.size("marks")).alias("hashes")))
    elements = marked.select("host", "page", "main", F.explode("hashes").alias("hash"))
    totals = marked.groupBy("host").agg(F.count_distinct("main").alias("texts"))
    counts = elements.groupBy("host", "hash").agg(F.count_distinct("main").alias("n")).where(F.col("n") >= TEMPLATE_TEXTS)
    templates = stored(counts.join(totals, "host").where((F.col("hash").bitwiseAND(1) == 0) | (F.col("n") >= TEMPLATE_SHARE * F.col("texts"))).select("host", "hash"))
    return stored(elements.join(broadcast_if_small(templates), ["host", "hash"]).groupBy("host", "page").agg(F.collect_set("hash").alias("templates")))


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """All rows and columns of ``pages`` with a column ``text``, the main text.

    White space within a block becomes one space and blocks are joined by one.  A
    null or empty page, and one without an article text, gives an empty string.
    Pages without a host are a site of their own.  An existing column ``text`` is
    replaced; repeated rows stay and get the same text.
    """
    templates = page_templates(pages, url_column, html_column).withColumnsRenamed({"host": "__host", "page": "__page"})
    same = (host_of(F.col(url_column)) == F.col("__host")) & (F.xxhash64(html_column) == F.col("__page"))
    rows = pages.drop("text").join(broadcast_if_small(templates, 20_000), same, "left")
    return rows.withColumn("text", _text_without(F.col(html_column), F.col("templates"))).drop("__host", "__page", "templates")

"""Main text of web pages, with each site's template removed.

Elements of a page are hashed with all they hold. Spark counts on how many pages of a
host each such subtree occurs; those that recur on a large share of them are the site's
template (menus, footers, standing notices) and are deleted. Copies of a page count once,
copies that differ in a word count each. What is left is reduced to the article, and
elements that are never part of it by their kind or their class are left out, so pages of
small sites come clean too. Boxes that hold the article stay whatever their kind or class,
such as a form around the whole page.

Articles quote and repeat each other. Paragraphs, headings and lists within an article
therefore stay with all they hold, however often they recur; only boxes around them can
be template.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.frames import map_batches, saved, small_or_shuffled

# A subtree is template if it's on this share of a host's distinct pages, and on more than one.
TEMPLATE_SHARE = 0.5
# Elements nested deeper become neighbours, as in browsers.
DEEPEST = 400

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_RAW = set("script style textarea title noscript template iframe svg math xmp noembed noframes object".split())
_TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table figure".split())
_BLOCKS = _TEXT_BLOCKS | set(
    "html body article main section div header footer nav aside form fieldset address details summary dialog menu "
    "figcaption thead tbody tfoot tr td th caption hr center hgroup search".split()
)
_NEVER = set("nav footer aside form button select dialog menu head search label".split())
# Class names and ids say what a box is if every word in them is one of the first kind or neutral.
_NEVER_WORDS = set(
    "ad ads advert adverts advertisement advertisements adsense sponsor sponsored promo promos promotion promotions banner banners "
    "cookie cookies consent gdpr notice notices alert alerts newsletter subscribe signup popup modal overlay sidebar sidebars comment "
    "comments replies disqus respond related recommended share sharing social menu menus nav navbar navigation breadcrumb breadcrumbs "
    "footer pagination skip".split()
)
_NEUTRAL_WORDS = set(
    "a all area articles bar block bottom box btn button buttons container content form global group inline inner item items js left "
    "link links list main mobile outer page pages panel posts primary right row secondary section site the to top widget wrap wrapper".split()
)
# Prose within an article stays, whatever its class.
_PROSE = _TEXT_BLOCKS - {"ul", "ol", "li"}
# Quotes enclose a value only behind an equals sign.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)", re.DOTALL
)
_CLASS = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|\S+)", re.IGNORECASE)
_HOST = re.compile(r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)")


@dataclass
class Element:
    tag: str
    named: str = ""
    parts: list = field(default_factory=list)  # texts and elements, in page order

    def walk(self) -> Iterator[Element]:
        waiting = [self]
        while waiting:
            element = waiting.pop()
            yield element
            waiting += [x for x in element.parts if not isinstance(x, str)]


def parse(html: str) -> Element:
    """The page as a tree. Missing end tags are implied, unmatched ones ignored, scripts dropped."""
    root = Element("")
    open_elements = [root]
    at = 0
    while found := _MARKUP.search(html, at):
        if found.start() > at:
            open_elements[-1].parts.append(unescape(html[at : found.start()]))
        at = found.end()
        end, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if end:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i].tag == tag:
                    del open_elements[i:]
                    break
                if tag not in _BLOCKS and open_elements[i].tag in _BLOCKS:
                    break
            continue
        if tag in _RAW:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
            if not attributes.endswith("/"):
                at = close.end() if close else len(html)
            continue
        if tag in _BLOCKS:
            closes = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p")}.get(tag, ("p",))
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i].tag in closes:
                    del open_elements[i:]
                elif open_elements[i].tag in _BLOCKS:
                    break
        element = Element(tag, " ".join(x[1].strip("\"'") for x in _CLASS.findall(attributes)) if attributes else "")
        open_elements[-1].parts.append(element)
        if tag not in _VOID and len(open_elements) < DEEPEST:
            open_elements.append(element)
    if at < len(html):
        open_elements[-1].parts.append(unescape(html[at:]))
    return root


def subtree_hashes(root: Element) -> tuple[dict[int, int], int]:
    """64-bit hashes, by element, of those subtrees that may be template, and that of the page.

    They cover tags and text, not attributes, which often differ from page to page.
    """
    hashes: dict[int, int] = {}
    kept: set[int] = set()  # elements that are or hold the article
    digests: dict[int, bytes] = {}
    in_article: set[int] = set()
    in_text: set[int] = set()  # text blocks of an article, and all they hold
    order = []
    waiting = [root]
    while waiting:
        element = waiting.pop()
        order.append(element)
        for x in element.parts:
            if not isinstance(x, str):
                if id(element) in in_article or element.tag in ("article", "main"):
                    in_article.add(id(x))
                    if id(element) in in_text or x.tag in _TEXT_BLOCKS:
                        in_text.add(id(x))
                waiting.append(x)
    for element in reversed(order):
        digest = hashlib.blake2b(element.tag.encode(), digest_size=8)
        for x in element.parts:
            digest.update(b"\0" + x.encode("utf-8", "replace") if isinstance(x, str) else b"\1" + digests[id(x)])
        digests[id(element)] = digest.digest()
        if element.tag in ("", "html", "body", "article", "main", "h1") or any(id(x) in kept for x in element.parts):
            kept.add(id(element))
        elif element.tag in _BLOCKS and element.tag not in _PROSE and id(element) not in in_text:
            hashes[id(element)] = int.from_bytes(digest.digest(), "big", signed=True)
    return hashes, int.from_bytes(digests[id(root)], "big", signed=True)


def _with_holders(order: list[Element], tags: set[str]) -> set[int]:
    """Elements of these tags and all around them; `order` has parents before children."""
    found: set[int] = set()
    for element in reversed(order):
        if element.tag in tags or any(id(x) in found for x in element.parts):
            found.add(id(element))
    return found


def article_holders(root: Element) -> set[int]:
    """Elements that are or hold the article, so that their kind and class say nothing.

    Comments and teasers are often articles too. Where an article has the main heading,
    others don't count. Pages without articles have their text in the boxes that hold
    most of it, menus and the like not counted.
    """
    order = list(root.walk())
    titled = _with_holders(order, {"h1"})
    articles = [x for x in order if x.tag == "article"]
    found = titled | _with_holders(order, {"main"} if any(id(x) in titled for x in articles) else {"main", "article"})
    if not articles and not any(x.tag == "main" for x in order):
        sizes: dict[int, int] = {}
        for element in reversed(order):
            counted = element.tag == "form" or element.tag not in _NEVER
            sizes[id(element)] = counted * sum(len(x.strip()) if isinstance(x, str) else sizes[id(x)] for x in element.parts)
        found |= {x for x, size in sizes.items() if size * 2 > sizes[id(root)]}
    return found


def never_by_name(named: str) -> bool:
    """Whether a class name or id says that an element is no part of an article."""
    for name in named.lower().split():
        words = set(re.split(r"[_-]+", name)) - {""}
        if words & _NEVER_WORDS and words <= _NEVER_WORDS | _NEUTRAL_WORDS:
            return True
    return False


def host_of(url: str | None) -> str:
    found = _HOST.match(url or "")
    return found[1].lower() if found else ""


def _site_key(host: str) -> int:
    return int.from_bytes(hashlib.blake2b(host.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """Text of the article, its blocks two line ends apart; `template` holds subtree hashes to delete."""
    root = parse(html)
    hashes = subtree_hashes(root)[0] if template else {}
    holders = article_holders(root)

    def dropped(element: Element, in_article: bool) -> bool:
        return hashes.get(id(element)) in template or id(element) not in holders and (
            element.tag in _NEVER
            or (element.tag == "header" and not in_article)
            or (
                element.tag not in ("html", "body", "article", "main")
                and not (in_article and element.tag in _PROSE)
                and never_by_name(element.named)
            )
        )

    def tops(element: Element, tag: str) -> Iterator[Element]:
        for x in element.parts:
            if not isinstance(x, str) and not dropped(x, False):
                if x.tag == tag:
                    yield x
                else:
                    yield from tops(x, tag)

    blocks, current = [], []

    def end_block() -> None:
        if words := " ".join("".join(current).split()):
            blocks.append(words)
        current.clear()

    def read(element: Element, in_article: bool) -> None:
        for x in element.parts:
            if isinstance(x, str):
                current.append(x)
            elif x.tag == "br":
                current.append(" ")
            elif x.tag in _BLOCKS:
                end_block()
                if not dropped(x, in_article):
                    read(x, in_article)
                    end_block()
            elif not dropped(x, in_article):
                read(x, in_article)

    articles = list(tops(root, "article")) or list(tops(root, "main"))
    for part in articles or [root]:
        read(part, bool(articles))
        end_block()
    return "\n\n".join(blocks)


def _subtrees(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sites, contents, keys = [], [], []
    for url, html in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), strict=True):
        hashes, content = subtree_hashes(parse(html or ""))
        sites.append(_site_key(host_of(url)))
        contents.append(content)
        keys.append(np.array(sorted(set(hashes.values())), dtype=np.int64) ^ sites[-1])
    yield pa.RecordBatch.from_arrays(
        [batch.column("page_id").cast(pa.int64()), pa.array(sites, pa.int64()), pa.array(contents, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
        names=["page_id", "site", "content", "keys"],
    )


def _extract(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts = []
    for url, html, keys in zip(*(batch.column(x).to_pylist() for x in ("url", "html", "keys")), strict=True):
        site = _site_key(host_of(url))
        texts.append(main_text(html or "", frozenset(x ^ site for x in keys or ())))
    yield pa.RecordBatch.from_arrays(
        [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
        names=["page_id", "url", "text", "n_chars"],
    )


def site_templates(pages: DataFrame, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """Subtrees that recur on a large share of their host's distinct pages, as one column `key`.

    Keep the result of a large crawl to clean later pages of the same hosts alike.
    """
    return _templates(_found(pages.select("page_id", "url", "html")), template_share)


def _found(pages: DataFrame) -> DataFrame:
    return saved(map_batches(pages, _subtrees, "page_id long, site long, content long, keys array<long>"), "subtrees")


def _templates(found: DataFrame, template_share: float) -> DataFrame:
    distinct = saved(found.groupBy("site", "content").agg(F.first("keys").alias("keys")), "distinct")
    sites = saved(distinct.groupBy("site").agg(F.count("*").alias("pages")), "sites")
    counts = distinct.select("site", F.explode("keys").alias("key")).groupBy("site", "key").count().where("count > 1")
    template = counts.join(small_or_shuffled(sites), "site").where(F.col("count") >= F.col("pages") * template_share)
    return saved(template.select("key").distinct(), "template")


def page_texts(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars (code points).

    `pages` has page_id, url and html; other columns are ignored. Null html gives an
    empty text. Pages without a host count as one site. Rows that repeat a page_id are
    returned like others; those without one are cleaned by kinds and classes only.
    `templates` comes from site_templates, by default of these same pages: with it, a
    page's text doesn't depend on the other pages given.
    """
    pages = pages.select("page_id", "url", "html")
    found = _found(pages)
    template = _templates(found, TEMPLATE_SHARE) if templates is None else templates
    marked = found.select("page_id", F.explode("keys").alias("key")).join(small_or_shuffled(template), "key").groupBy("page_id").agg(F.collect_set("key").alias("keys"))
    marked = small_or_shuffled(saved(marked, "marked"))
    return map_batches(
        pages.join(marked, "page_id", "left"), _extract, "page_id long, url string, text string, n_chars long"
    )


def page_text_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of a corpus folder's pages, one row per page."""
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet"))

"""The main text of web pages, without what their site puts on every page.

Every element of a page is hashed with all that it holds. Spark counts, per
host, on how many different pages each such subtree occurs; subtrees on many
pages are the site's template and are deleted. Elements whose name or class
says that they are no content (menus, adverts, comments, scripts) go as well.
If a page marks its article, only the article is kept, and the article's own
parts never count as template: copies of an article are content.
"""

from __future__ import annotations

import html
import re
from collections.abc import Container, Iterator
from hashlib import md5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import saved
from cohortlens.llm.text_arrays import slices

#: Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = set("script style textarea title noscript iframe xmp".split())
#: Elements that never hold article text.
NOT_TEXT = RAW | set("head nav footer aside form template svg math button select dialog object canvas audio video".split())
#: Elements inside a line of text; all others separate blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Words in a class, id or role that mark menus, adverts, notices, comments and the like.
NOT_CONTENT = set(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice popup promo related replies share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
#: Start tags that end an open element of the same group.
ENDS_ITSELF = {tag: tag for tag in ("p", "li", "tr", "option")} | dict.fromkeys(("td", "th"), "cell") | dict.fromkeys(("dt", "dd"), "term")
#: Blocks whose start ends an open paragraph.
ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol pre section table ul".split()
)

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""", re.DOTALL
)
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
#: The first word of each name: ``cookie-notice`` marks a notice, ``with-sidebar`` no sidebar.
_FIRST_WORD = re.compile(r"""(?<![^\s"'])[a-z]+""")


class _Element:
    """An open element: where its text starts among the page's pieces, and what
    it holds so far, for its hash."""

    __slots__ = ("tag", "start", "before", "parts", "dropped")

    def __init__(self, tag: str, start: int, before: tuple[int, int], name: str, dropped: bool):
        self.tag, self.start, self.before, self.dropped = tag, start, before, dropped
        self.parts = [name.encode("utf-8", "replace")]


def _says_not_content(attributes: str) -> bool:
    return any(not NOT_CONTENT.isdisjoint(_FIRST_WORD.findall(value.lower())) for value in _NAMING.findall(attributes))


class _HostTemplate:
    """The template subtrees of one host, among the keys of many hosts."""

    def __init__(self, host: str, keys: frozenset[bytes]):
        self.host, self.keys = host, keys

    def __contains__(self, subtree: bytes) -> bool:
        return bool(self.keys) and _site_key(self.host, subtree) in self.keys


class PageReader:
    """Reads one page. ``subtrees`` are the hashes of all elements with text
    outside articles, ``text`` is the main text. Elements whose hash is in
    ``template`` are deleted."""

    def __init__(self, page: str, template: Container[bytes] = ()):
        self.template = template
        self.subtrees: set[bytes] = set()
        self.pieces: list[str] = []
        self.articles: list[str] = []
        self.mains: list[str] = []
        self.open = [_Element("", 0, (0, 0), "", False)]
        self.depth = 0  # of articles
        self._read(page)
        while len(self.open) > 1:
            self._close()
        found = self.articles or self.mains or self.pieces
        self.text = " ".join("".join(found).split())

    def _read(self, page: str) -> None:
        at = 0
        while at < len(page):
            found = _TAG.search(page, at)
            self._add_text(page[at : found.start() if found else len(page)])
            if not found:
                return
            at, tag = found.end(), (found[2] or "").lower()
            if tag and found[1]:
                self._end(tag)
            elif tag:
                self._start(tag, found[3])
                if tag in RAW:
                    end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(page, at)
                    self.open[-1].parts.append(page[at : end.start() if end else len(page)].encode("utf-8", "replace"))
                    at = end.start() if end else len(page)

    def _add_text(self, text: str) -> None:
        if text:
            text = html.unescape(text)
            self.pieces.append(text)
            self.open[-1].parts.append(text.encode("utf-8", "replace"))

    def _start(self, tag: str, attributes: str) -> None:
        group = ENDS_ITSELF.get(tag)
        if tag in ENDS_PARAGRAPH:
            self._end("p", within=ENDS_PARAGRAPH)
        elif group:
            for other in [name for name, g in ENDS_ITSELF.items() if g == group]:
                self._end(other, within={"table", "ul", "ol", "dl", "select", *(ENDS_PARAGRAPH if tag == "p" else ())})
        if tag not in INLINE:
            self.pieces.append(" ")
        if tag in EMPTY:
            self.open[-1].parts.append(tag.encode("utf-8", "replace"))
            return
        header = tag == "header" and not self.depth  # an article's own header has its title
        dropped = tag in NOT_TEXT or header or (tag not in ("html", "body") and _says_not_content(attributes))
        before = len(self.articles), len(self.mains)
        self.open.append(_Element(tag, len(self.pieces), before, tag + attributes, dropped or self.open[-1].dropped))
        self.depth += tag == "article"

    def _end(self, tag: str, within: set[str] | None = None) -> None:
        """Close the innermost open ``tag`` and all in it; with ``within``, only
        if none of those elements lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                while len(self.open) > i:
                    self._close()
                return
            if within and self.open[i].tag in within:
                return

    def _close(self) -> None:
        element = self.open.pop()
        digest = md5(b"\0".join(element.parts)).digest()
        self.open[-1].parts.append(digest)
        self.depth -= element.tag == "article"
        outside = self.depth == 0 and element.tag not in ("article", "main", "body", "html")
        if outside and not all(map(str.isspace, self.pieces[element.start :])):
            self.subtrees.add(digest)
        if self.open[-1].dropped:
            pass  # goes with its parent
        elif element.dropped or (outside and digest in self.template):
            del self.pieces[element.start :], self.articles[element.before[0] :], self.mains[element.before[1] :]
        elif element.tag == "article" and self.depth == 0:
            self.articles += [" ", *self.pieces[element.start :]]
        elif element.tag == "main":
            self.mains += [" ", *self.pieces[element.start :]]
        if element.tag not in INLINE:
            self.pieces.append(" ")


def _site_key(host: str, subtree: bytes) -> bytes:
    return md5(subtree + host.encode("utf-8", "replace")).digest()


def _page_rows(pages: DataFrame, id_column: str, url_column: str, html_column: str) -> DataFrame:
    url = F.col(url_column).cast("string")
    return pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        url.alias("url"),
        F.coalesce(F.lower(F.regexp_extract(url, "^[^/?#]*//([^/?#]*)", 1)), F.lit("")).alias("host"),
        F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html"),
    )


def _subtree_keys(rows: DataFrame) -> DataFrame:
    """Per page and subtree with text: page_id, key (of host and subtree) and
    page, a digest of the whole page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            ids, keys, digests = [], [], []
            for page_id, host, page in zip(*[part.column(c).to_pylist() for c in ("page_id", "host", "html")]):
                found = PageReader(page).subtrees
                keys += [_site_key(host, subtree) for subtree in found]
                ids += [page_id] * len(found)
                digests += [md5(page.encode("utf-8", "replace")).digest()] * len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(digests, pa.binary())], names=["page_id", "key", "page"]
            )

    return rows.select("page_id", "host", "html").mapInArrow(read, "page_id long, key binary, page binary")


def site_templates(rows: DataFrame, min_pages: int) -> DataFrame:
    """Keys of the subtrees that occur on at least ``min_pages`` different pages
    of a host. Copies of a page count once. Pages are spread by subtree and
    page first, so a host with most of the pages does not fill one task."""
    on_pages = _subtree_keys(rows).select("key", "page").distinct()
    return on_pages.groupBy("key").count().where(F.col("count") >= min_pages).select("key")


def extract_text(
    pages: DataFrame,
    folder: str,
    min_pages: int = 10,
    broadcast_limit: int = 1_000_000,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Per row: page_id, url and text, the page's main text in page order with
    single spaces. ``folder`` is a new folder for the sites' templates.

    Up to ``broadcast_limit`` template subtrees are sent to all tasks; with
    more of them, each page gets its own by a join. Null and empty pages, and
    pages without text of their own, give an empty text. A null url is a host
    of its own. Repeated rows each give a row; other columns are not read.
    """
    rows = _page_rows(pages, id_column, url_column, html_column)
    templates = saved(site_templates(rows, min_pages), folder)
    known: frozenset[bytes] = frozenset()
    if templates.count() <= broadcast_limit:
        known = frozenset(bytes(row.key) for row in templates.collect())
        rows = rows.withColumn("own", F.lit(None).cast("array<binary>"))
    else:
        own = _subtree_keys(rows).join(templates, "key", "left_semi").groupBy(F.col("page_id").alias("id"))
        rows = rows.join(own.agg(F.collect_set("key").alias("own")), F.col("page_id").eqNullSafe(F.col("id")), "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = []
            for host, page, own in zip(*[part.column(c).to_pylist() for c in ("host", "html", "own")]):
                texts.append(PageReader(page, _HostTemplate(host, known if own is None else frozenset(own))).text)
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    return rows.select("page_id", "url", "host", "html", "own").mapInArrow(extract, "page_id long, url string, text string")

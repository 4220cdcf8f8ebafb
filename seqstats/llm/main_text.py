"""Main text of web pages, with the repeated templates of each site removed.

Elements that are never article text (menus, forms, scripts, comment sections
and the like) are recognized by tag, role, class or id.  Templates that no such
rule names are found by repetition: every element subtree is hashed, hashes are
counted per host over all pages, and subtrees that recur on many of a host's
pages are deleted: any on a large share of them, containers also on a fixed
number, so that a box on one section of a large site is found too.

The main text is that of the ``article`` and ``main`` elements, if these hold a fair
share of what is left, and otherwise all of it: a teaser or two in ``article``
elements are not the story beside them.  Reader comments never count as articles,
and a form is only a form if most of the text lies outside.

Pages are counted by their text, so an article published at many addresses is
one page and never becomes a template.  Inside an ``article`` or ``main``
element only containers (``div``, lists, tables and so on) can be templates: a
sentence that many articles share, such as a licence line, is their text.

Rows: NULL or empty html gives an empty text.  Pages whose address names no
host form one site.  Unclosed and stray tags are tolerated.  Repeated pages are
returned as often as they occur.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqstats.llm.batches import ship, slices, small
from seqstats.sources.paths import scratch_root

ship(__name__)

#: A subtree is a template from this share of a host's different pages on, if there are at least so many.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.3, 5
#: A container outside articles is one from so many different pages on, whatever the share.  Short cells and sentences recur that often in real text.
BOX_PAGES = 100
#: Articles are the main text from this share of the text on.
MAIN_SHARE = 1 / 3

#: Elements that hold no article text.
DROPPED = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe object svg canvas audio video dialog menu".split()
)
#: Whole class names and ids, and roles, that mark such elements.  One word of a longer name tells nothing: ``related-work``, ``category-social``.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle google-ad sponsored promo banner "
    "nav navbar nav-bar nav-menu nav-links navigation main-nav main-navigation site-nav site-navigation post-navigation menu main-menu "
    "breadcrumb breadcrumbs sidebar side-bar left-sidebar right-sidebar sidebar-left sidebar-right widget-area "
    "footer site-footer page-footer footer-links cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice consent consent-banner notice notices "
    "newsletter newsletter-signup newsletter-form subscribe subscribe-form signup sign-up signup-form popup pop-up modal overlay "
    "share sharing share-bar share-buttons share-links sharedaddy social social-bar social-buttons social-icons social-links social-media social-share "
    "related related-articles related-posts related-stories "
    "search search-bar search-box search-form login login-form".split()
)
#: Names of reader comments; these are dropped even if each comment is an ``article``.
COMMENTS = frozenset("comment comments comment-list comment-form comments-area comments-section respond disqus disqus-thread".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr img".split()
)
MAIN = frozenset(["article", "main"])
#: Elements that are not dropped for their own name; an article can be a comment.
NEVER_NAMED = MAIN | frozenset("html body h1 h2 h3 h4 h5 h6".split())
NEVER_COMMENTS = NEVER_NAMED - {"article"}
#: An element around one of these is not dropped for its name, unless an article came before it, as with comments.
CONTENT = MAIN | {"h1"}
CONTAINERS = frozenset("div section ul ol dl table figure details center".split())
#: An opening tag closes an open element of the first kind unless one of the second kind lies between.
CLOSES = {
    tag: (frozenset(kinds.split()), frozenset(bounds.split()))
    for tag, kinds, bounds in (
        ("li", "li", "ul ol menu"), ("dt", "dt dd", "dl"), ("dd", "dt dd", "dl"), ("option", "option", "select"),
        ("tr", "tr td th", "table"), ("td", "td th", "tr table"), ("th", "td th", "tr table"),
    )
}
_PARAGRAPH, _KEEPS_PARAGRAPH = frozenset(["p"]), frozenset(["table", "button", "object"]) | MAIN
_BREAK = "\n\n"


def _names(value: str) -> set[str]:
    return set(value.lower().replace("_", "-").split())


class _Open:
    __slots__ = ("tag", "start", "drop", "named", "main", "label", "inner", "content", "after", "filled")

    def __init__(self, tag: str, start: int, drop: bool, named: bool, main: bool, label: str, after: bool):
        self.tag, self.start, self.drop, self.named, self.main, self.label, self.after = tag, start, drop, named, main, label, after
        self.content = tag in CONTENT
        self.filled = False
        self.inner = xxhash.xxh3_64()


class PageText(HTMLParser):
    """Collects the kept text of one page while its elements close, and the hashes of subtrees that could be templates."""

    def __init__(self, templates: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.templates = templates
        self.subtrees: set[int] = set()
        #: Text with whether it lies in an article or main element, and whether in a form.
        self.parts: list[tuple[str, bool, bool]] = []
        self.in_form = False
        #: Places in the stack of the open elements of each tag, so that deep pages need no searching.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.stack = [_Open("", 0, False, False, False, "", False)]
        self.after_article = False

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed, so lines are not counted."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag not in INLINE:
                self.parts.append((" " if tag == "br" else _BREAK, self.stack[-1].main, self.in_form))
            return
        if tag in CLOSES:
            self._close_open(*CLOSES[tag])
        if tag not in INLINE:
            self._close_open(_PARAGRAPH, _KEEPS_PARAGRAPH)
        above = self.stack[-1]
        drop, named, kind = tag in DROPPED or (tag == "header" and not above.main), False, ""
        if attrs:
            given = {k: v or "" for k, v in attrs}
            kind = given.get("class", "")
            names = _names(f"{kind} {given.get('id', '')}")
            drop = (
                drop or given.get("role", "").lower() in DROPPED_ROLES
                or "hidden" in given or (not names.isdisjoint(COMMENTS) and tag not in NEVER_COMMENTS)
            )
            named = not names.isdisjoint(DROPPED_NAMES) and tag not in NEVER_NAMED
        label = f"<{tag} {kind}>"
        self.in_form |= tag == "form"
        self.places[tag].append(len(self.stack))
        self.stack.append(_Open(tag, len(self.parts), drop, named, above.main or tag in MAIN, label, self.after_article))
        if tag not in INLINE:
            self.parts.append((_BREAK, self.stack[-1].main, self.in_form))

    def _innermost(self, tags: frozenset[str]) -> int:
        """Place of the last opened of these elements that is still open, or 0."""
        last = 0
        for tag in tags:
            places = self.places.get(tag)
            if places and places[-1] > last:
                last = places[-1]
        return last

    def _close_open(self, kinds: frozenset[str], bounds: frozenset[str]) -> None:
        at = self._innermost(kinds)
        if at and at > self._innermost(bounds):
            self._close(at)

    def handle_endtag(self, tag: str) -> None:
        places = self.places.get(tag)
        if places:
            self._close(places[-1])

    def _close(self, at: int) -> None:
        """Close the elements of the stack from place ``at`` on."""
        while len(self.stack) > at:
            ended = self.stack.pop()
            self.places[ended.tag].pop()
            above = self.stack[-1]
            digest = ended.inner.copy()
            digest.update(ended.label)
            # The lowest bits tell containers and what lies in an article.
            value = digest.intdigest() & ~3 | (ended.tag in CONTAINERS) | above.main << 1
            above.inner.update(value.to_bytes(8, "little"))
            free = ended.tag in CONTAINERS if above.main else ended.tag not in MAIN and ended.tag not in ("html", "body")
            named = ended.named and (ended.after or not ended.content)
            if ended.drop or named or (free and value in self.templates):
                del self.parts[ended.start :]
                self.after_article, ended.content = ended.after, False
            elif ended.filled:
                above.filled = True
                if free:
                    self.subtrees.add(value)
            above.content |= ended.content
            self.after_article |= ended.tag == "article" and ended.content
            if ended.tag not in INLINE:
                self.parts.append((_BREAK, above.main, self.in_form))
            if ended.tag == "form":
                self.in_form = bool(self.places["form"])

    def handle_data(self, data: str) -> None:
        words = " ".join(data.split())
        self.stack[-1].inner.update(words)
        self.stack[-1].filled |= words != ""
        self.parts.append((data.replace(_BREAK, " "), self.stack[-1].main, self.in_form))

    def text(self) -> str:
        """Blocks in page order, joined by a blank."""
        self._close(1)
        plain = _joined(t for t, _, form in self.parts if not form)
        text = _joined(t for t, _, _ in self.parts)
        forms = 2 * len(plain) < len(text)
        main = _joined(t for t, inside, form in self.parts if inside and (forms or not form))
        text = text if forms else plain
        return main if main and len(main) >= MAIN_SHARE * len(text) else text


def _joined(parts: Iterable[str]) -> str:
    return " ".join("".join(parts).split())


def page_text(html: str, templates: frozenset[int] = frozenset()) -> tuple[str, set[int]]:
    """(main text, hashes of its subtrees)."""
    parser = PageText(templates)
    parser.feed(html)
    parser.close()
    return parser.text(), parser.subtrees


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        rows = []
        for site, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            text, found = page_text(html)
            page = _signed(xxhash.xxh3_64_intdigest(text))
            rows += [(site, page, None), *((site, page, _signed(s)) for s in found)]
        columns = zip(*rows, strict=True)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], names=["host", "page", "subtree"])


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, templates) of pages (host, html): hashes of the subtrees that recur on many different pages of the host."""
    seen = pages.select("host", "html").mapInArrow(_subtrees, "host string, page bigint, subtree bigint").distinct()
    # Read twice below; without the checkpoint all pages would be parsed twice.
    counts = seen.groupBy("host", "subtree").agg(F.count("*").alias("n")).checkpoint()
    sizes = counts.filter("subtree IS NULL").select("host", F.col("n").alias("pages"))
    often = (F.col("n") >= TEMPLATE_PAGES) & (F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    often |= (F.col("n") >= BOX_PAGES) & (F.col("subtree").bitwiseAND(3) == 1)
    # Each template covers many pages, so a host has far fewer templates than pages.
    return counts.filter("subtree IS NOT NULL").join(sizes, "host").filter(often).groupBy("host").agg(F.collect_list("subtree").alias("templates"))


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text) of every page."""
    scratch_root(pages.sparkSession)
    known = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host(F.col(url)).alias("host"), F.col(html).alias("html"))
    templates = site_templates(known).checkpoint()
    n = templates.agg(F.sum(F.size("templates"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            lists = batch.column("templates").to_pylist()
            texts = [page_text(h, frozenset(s % (1 << 64) for s in t or ()))[0] for h, t in zip(batch.column("html").to_pylist(), lists, strict=True)]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    id_type = known.schema["page_id"].dataType.simpleString()
    joined = known.join(small(templates, n), "host", "left").select("page_id", "url", "html", "templates")
    return joined.mapInArrow(run, f"page_id {id_type}, url string, text string")

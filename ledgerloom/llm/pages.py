"""Main text of web pages, by differencing pages with near URLs.

Pages of a site share menus, notices and footers.  Pages are put in order of host and URL
path, and each is compared with the nearest pages of its host that have a different text.
Copies of the page are passed over, as they share its main text too.  Text lines are
aligned by a common subsequence, and lines that two other texts share are deleted; with a
single other text, those that it shares.  Where the lines left stand in an ``article``
element, the main text is that element with all its lines, as an article may quote what
others say too; an article of which no line is left, like a teaser that the site repeats, goes.
Elements that never hold main text are left out whether or not a neighbour repeats them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import shuffle_partitions

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|<[!?][^>]*>", re.S | re.I)
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements, and whole names in class, id or role, that hold no main text.
_ASIDE_TAGS = frozenset("nav header footer aside menu dialog button iframe".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "menu nav navigation navbar newsletter notice popup promo related share sidebar social sponsored subscribe "
    "ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-consent cookie-notice "
    "footer-menu main-menu main-nav nav-bar nav-menu newsletter-signup related-articles related-posts "
    "share-buttons site-footer site-nav site-navigation social-links social-share top-nav".split())
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

ARTICLE, OTHER, ASIDE = "article", "other", "aside"
# A text block, the part of the page it stands in, and the number of the innermost article
# element around it (0: none).
Line = tuple[str, str, int]
# Places that only the whole page decides: forms by what they stand in, elements left out
# for their name, and articles in those.
_FORMS = {ARTICLE: "form in article", OTHER: "form"}
_NAMED_ASIDE, _INNER_ARTICLE = "named aside", "inner article"

# Different texts before and after a page that it is compared with.
SIDE_TEXTS = 2
# Pages are copies if they share this part of the longer one's text outside menus.
COPY_PERCENT = 80


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    lines: list[Line]


def text_lines(html: str) -> list[Line]:
    """Text blocks of a page in order, each with the part of the page it stands in.

    An element left open ends with the element around it.  A form that holds most of the
    text is a wrapper of the page.  So is an element with the name of a menu or the like
    if the page's only articles are in it and hold most of the text.
    """
    lines: list[Line] = []
    words: list[str] = []
    stack: list[tuple[str, str, int]] = []
    place, article, articles = OTHER, 0, 0

    def end_line() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            lines.append((text, place, article))

    at = 0
    for token in _TOKEN.finditer(html):
        words.append(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            end_line()
        if tag in _VOID:
            continue
        if token[2]:
            if any(name == tag for name, *_ in stack):
                if tag in _INLINE and any(name not in _INLINE for name, *_ in
                                          stack[max(k for k, x in enumerate(stack) if x[0] == tag):]):
                    continue
                while stack:
                    name, before, around = stack.pop()
                    if before != place:
                        end_line()
                    place, article = before, around
                    if name == tag:
                        break
            continue
        if tag in ("p", "li") and stack and stack[-1][0] == tag:
            place = stack.pop()[1]
        stack.append((tag, place, article))
        if tag == "article":
            articles += 1
            article = articles
        names = {name for m in _NAMED.finditer(token[4] or "") for name in
                 (m[1] or m[2] or m[3] or "").lower().replace("_", "-").split()}
        inner = place
        if tag == "main":
            inner = ARTICLE
        elif place == _NAMED_ASIDE:
            inner = _INNER_ARTICLE if tag == "article" else ASIDE if tag in _ASIDE_TAGS else place
        elif place != ASIDE:
            if tag in _ASIDE_TAGS and not (place in (ARTICLE, _INNER_ARTICLE) and tag == "header"):
                inner = ASIDE
            elif names & _ASIDE_NAMES and tag not in ("html", "body", "article"):
                inner = _NAMED_ASIDE
            elif tag == "form":
                inner = _FORMS.get(place, place)
            elif tag == "article" and place != _INNER_ARTICLE:
                inner = ARTICLE
        if inner != place:
            end_line()
            place = inner
    words.append(html[at:])
    end_line()
    size = Counter()
    for text, place, _ in lines:
        size[place] += len(text)
    decided = {_NAMED_ASIDE: ASIDE}
    for around, form in _FORMS.items():
        decided[form] = around if size[form] > size[around] else ASIDE
        size[around] += size[form] * (decided[form] == around)
    decided[_INNER_ARTICLE] = ARTICLE if not size[ARTICLE] and size[_INNER_ARTICLE] > size[OTHER] else ASIDE
    return [(text, decided.get(place, place), article) for text, place, article in lines]


def common_lines(a: list, b: list) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``."""
    where: dict = {}
    for j, line in enumerate(b):
        where.setdefault(line, []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(where.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def has_article(lines: list[Line]) -> bool:
    return any(place == ARTICLE for _, place, _ in lines)


def are_copies(a: list[Line], b: list[Line], places: tuple[str, ...]) -> bool:
    """Whether the text in these parts of two pages is mostly the same."""
    first, second = ({text for text, place, _ in lines if place in places} for lines in (a, b))
    longer = max(sum(map(len, first)), sum(map(len, second)))
    return 100 * sum(map(len, first & second)) >= COPY_PERCENT * longer


def repeats_numbered(lines: list[Line]) -> list[tuple[str, bool, int]]:
    """Lines to align, each different: a repeated one meets the same repeat in another page.

    So long tables of equal cells are aligned in one pass.  Articles meet only articles.
    """
    seen = Counter()
    numbered = []
    for text, place, _ in lines:
        line = text, place == ARTICLE
        numbered.append((*line, seen[line]))
        seen[line] += 1
    return numbered


def main_text(lines: list[Line], others: list[list[Line]]) -> str:
    """Blocks that are the page's own, joined by an empty line.

    ``others`` are pages of the same site, each with a text of its own.
    """
    if has_article(lines):
        kept = own_articles(lines, others)
    else:
        kept = own_lines(lines, others)
    return "\n\n".join(lines[k][0] for k in kept)


def own_articles(lines: list[Line], others: list[list[Line]]) -> list[int]:
    """Positions of the articles that hold a line which no two other texts share.

    If there is none, the page's own text may stand outside its articles; the longer counts.
    """
    aligned = repeats_numbered(lines)
    sharing = Counter(k for other in others if not are_copies(lines, other, (ARTICLE, OTHER))
                      for k in common_lines(aligned, repeats_numbered(other)))
    own = [k for k in range(len(lines)) if sharing[k] < 2]
    articles = [k for k, (_, place, _) in enumerate(lines) if place == ARTICLE]
    holding = {lines[k][2] for k in own if lines[k][1] == ARTICLE}
    if holding:
        # Text of the main element around the articles belongs to them.
        return [k for k in articles if lines[k][2] in holding | {0}]
    outside = [k for k in own if lines[k][1] == OTHER]
    return max(articles, outside, key=lambda found: sum(len(lines[k][0]) for k in found))


def own_lines(lines: list[Line], others: list[list[Line]]) -> list[int]:
    """Positions of the lines outside menus that other texts do not share."""
    texts = [text for text, *_ in lines]
    others = [other for other in others if not are_copies(lines, other, (OTHER,))]
    found = [common_lines(texts, [text for text, place, _ in other if place != ARTICLE]) for other in others]
    sharing = Counter(text for places in found for text in {texts[k] for k in places})
    # Pages with nothing but articles and menus cannot tell whether a notice is shared.
    needed = min(2, max(1, sum(any(place == OTHER for _, place, _ in other) for other in others)))
    shared = {k for places in found for k in places if sharing[texts[k]] >= needed}
    return [k for k, (_, place, _) in enumerate(lines) if place == OTHER and k not in shared]


class Neighbours:
    """Pages of one host that wait until enough different texts have followed them.

    Texts differ by what stands in ``places``.  Lines that a waiting page shares with a
    held text are held once.
    """

    def __init__(self, places: tuple[str, ...]):
        self.places = places
        self.waiting: deque[tuple[int, Page]] = deque()
        self.recent: deque[list[Line]] = deque(maxlen=2 * SIDE_TEXTS + 1)
        self.seen = 0

    def add(self, page: Page, lines: list[Line], waits: bool) -> Iterator[tuple[Page, str]]:
        """Take in the ``lines`` of a page to compare others with; yields pages that are done."""
        like = next((held for held in self.recent if are_copies(held, lines, self.places)), None)
        if like is None and lines:
            self.recent.append(lines)
            self.seen += 1
            while self.waiting and self.waiting[0][0] + SIDE_TEXTS <= self.seen:
                yield self.done()
        if waits:
            held = {line: line for line in like or ()}
            self.waiting.append((self.seen, page._replace(lines=[held.get(line, line) for line in page.lines])))

    def done(self) -> tuple[Page, str]:
        page = self.waiting.popleft()[1]
        return page, main_text(page.lines, list(self.recent))

    def rest(self) -> Iterator[tuple[Page, str]]:
        while self.waiting:
            yield self.done()


def page_texts(pages: Iterator[Page]) -> Iterator[tuple[Page, str]]:
    """Main texts of pages that come in order of host and path.

    Pages with an article are compared by their whole text outside menus.  The others are
    compared by the text around articles, so that near articles do not hide a shared notice.
    """
    near: list[Neighbours] = []
    host = None
    for page in pages:
        if not near or page.host != host:
            for neighbours in near:
                yield from neighbours.rest()
            whole, around = near = [Neighbours((ARTICLE, OTHER)), Neighbours((OTHER,))]
            host = page.host
        article = has_article(page.lines)
        yield from whole.add(page, page.lines, article)
        yield from around.add(page, [line for line in page.lines if line[1] != ARTICLE], not article)
    for neighbours in near:
        yield from neighbours.rest()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text) for every row of ``pages``.

    Null html gives an empty text.  Pages without url count as one host.  A page alone on
    its host keeps all lines outside menus and the like.  Pages are dealt into ranges of
    host and path and compared within their range; a range has at least 64 pages or so.
    """
    ranges = max(1, min(shuffle_partitions(pages), pages.count() // 64))
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*://[^/?#]*)?([^?#]*)", 1), F.lit(""))
    ordered = (
        pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                     F.lower(host).alias("host"), path.alias("path"))
        .repartitionByRange(ranges, "host", "path", "page_id")
        .sortWithinPartitions("host", "path", "page_id")
    )

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[Page]:
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "host", "html"))):
                page_id, url, host, html = (value.as_py() for value in row)
                yield Page(page_id, url, host, text_lines(html))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.int64(), pa.string(), pa.string()))], ["page_id", "url", "text"])

        rows, size = [], 0
        for page, text in page_texts(parsed(batches)):
            rows.append((page.page_id, page.url, text))
            size += len(text)
            if size > 4 << 20:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    return ordered.mapInArrow(extract, "page_id long, url string, text string")

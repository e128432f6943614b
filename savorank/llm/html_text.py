"""The main text of web pages: the contiguous region with the highest score.

A page is a sequence of words and tags. Words score positive and tags negative; how much a tag costs is learned
from pages that mark their article, by how seldom it stands inside one. One linear scan (Kadane's) finds the
best region. Parts that aren't article text, such as menus or scripts, score nothing and are left out, unless they
wrap the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A whole tag. A quote opens a value only right after "=", and nothing is read twice.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>""")
#: The same up to the first ">", for pages in which a quote is never closed.
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
#: Elements whose content isn't markup, or no text of the page.
SKIPPED = frozenset("script style noscript template textarea title iframe svg".split())
#: Those of them that end with the page if they have no end tag.
SKIPPED_TO_END = frozenset("script style textarea title iframe".split())
ATTRIBUTES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements that only stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never article text, and those that seldom are: some pages wrap their whole content in a form.
NEVER_TEXT = frozenset("button footer head menu nav select".split())
SELDOM_TEXT = frozenset("aside dialog form object".split())
COMMENT_NAMES = frozenset("comment comments comment-body comment-list commentlist comments-area disqus disqus-thread".split())
#: Whole names in a class, id or role that mark what seldom is article text.
UNWANTED_IDS = COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement ad-container ad-slot breadcrumb breadcrumbs contentinfo cookie-banner "
    "cookie-consent cookie-notice masthead nav navbar main-nav related-articles related-posts share-buttons sidebar "
    "site-footer site-nav social-share sponsored widget-area".split())
#: These can also be the topic of a part of an article, whose id then is a link target.
UNWANTED_NAMES = UNWANTED_IDS | frozenset(
    "advertising alert banner consent cookie cookies footer menu modal navigation newsletter notice notices notification "
    "popup promo promotion related replies reply search share sharing social sponsor subscribe toolbar widget".split())
LINK_TARGETS = frozenset("section h1 h2 h3 h4 h5 h6".split())
#: An unwanted element with more than this part of a page's words holds the page's text.
MOST_WORDS = 0.8

#: Elements that may lack an end tag.
OPEN_ENDED = frozenset("body caption dd dt head html li optgroup option p tbody td tfoot th thead tr".split())
_PARTS_OF_TABLE = ("caption", "thead", "tbody", "tfoot")
#: The open elements that a start tag ends; those in ``ENDS_PARAGRAPH`` also end a paragraph.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "optgroup": ("option", "optgroup"),
        "td": ("td", "th", "caption"), "th": ("td", "th", "caption"), "tr": ("tr", "td", "th", "caption"),
        **dict.fromkeys(_PARTS_OF_TABLE, (*_PARTS_OF_TABLE, "tr", "td", "th"))}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main menu nav ol p pre section summary table ul".split())
#: A tag ends no element outside the innermost of these.
SCOPES = {"li": ("ul", "ol", "menu", "td", "th"), "dt": ("dl", "td", "th"), "dd": ("dl", "td", "th"), "table": (),
          "option": ("select",), "optgroup": ("select",), **dict.fromkeys((*_PARTS_OF_TABLE, "tr", "td", "th"), ("table",))}
SCOPE = ("td", "th", "caption")
MARKS_ARTICLE = ("article", "main")
#: Elements whose cost is learned; any other costs the least.
LEARNED = INLINE | VOID | frozenset(
    "address audio blockquote body canvas caption center dd details div dl dt fieldset figcaption figure font h1 h2 h3 "
    "h4 h5 h6 header html legend li map ol optgroup option p picture pre section summary table tbody td tfoot th "
    "thead tr ul video".split())

#: What a tag costs, in words: one seen mostly inside articles, and one that never is.
LEAST_COST, MOST_COST = 0.01, 200.0
#: Added to a tag's share of all tags, so that one never seen inside an article costs alike in small and large corpora.
SMOOTHING = 5e-6


def _unwanted(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's tag, class, id or role says that it seldom is article text."""
    if name in NEVER_TEXT or name in SELDOM_TEXT or (name == "header" and not in_article):
        return True
    if "=" not in attributes or name in ("html", "body", "main"):
        return False
    for kind, *values in ATTRIBUTES.findall(attributes):
        names = UNWANTED_IDS if kind.lower() == "id" and (in_article or name in LINK_TARGETS) else UNWANTED_NAMES
        if not (COMMENT_NAMES if name == "article" else names).isdisjoint("".join(values).lower().replace("_", "-").split()):
            return True
    return False


def read_tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """(start, end, "" or "/", name, attributes) of each tag; the name is empty for what is no text: comments, scripts and the like.

    Reads forward only, so the time grows with the page's length also on broken markup. A "<" that starts no tag is text. A tag that the
    page ends in is left out.
    """
    at, tag, endless = 0, TAG, set()
    while (start := page.find("<", at)) >= 0:
        follows = page[start + 1:start + 3]
        if follows[:1] in ("!", "?") or follows[:1] == "/" and not follows[1:].isalpha():
            comment = page.startswith("<!--", start)
            end = page.find("-->" if comment else ">", start + (2 if comment else 1))
            at = len(page) if end < 0 else end + (3 if comment else 1)
            yield start, at, "", "", ""
            continue
        if not (follows[:1].isascii() and follows[:1].isalpha() or follows[:1] == "/" and follows[1:].isascii()):
            at = start + 1
            continue
        found = tag.match(page, start)
        if not found and tag is TAG:
            tag = PLAIN_TAG
            found = tag.match(page, start)
        if not found:
            yield start, len(page), "", "", ""
            return
        at, name = found.end(), found[2].lower()
        if name in SKIPPED and not found[1] and name not in endless and not (name == "svg" and found[3].endswith("/")):
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*+>", re.I).search(page, at)
            if end or name in SKIPPED_TO_END:
                at = end.end() if end else len(page)
            else:
                endless.add(name)
            yield start, at, "", "", ""
        else:
            yield start, at, found[1], "" if name in SKIPPED else name, found[3]


class _Page:
    """A page's texts and tags in order, with the extent of its unwanted elements."""

    def __init__(self, page: str):
        self.parts: list[tuple[str, str]] = []
        self.unwanted: list[tuple[int, int, str, bool]] = []  # first part, end, tag, whether an article is next to it
        self.first: dict[str, int] = {}  # the part where the first main, article and h1 start
        self._open: list[tuple[str, tuple[int, int, int] | None]] = []
        self._places: dict[str, list[int]] = {}
        self._blocks: list[int] = []
        self._articles = self._around = 0  # all so far, and those still open
        at = 0
        for start, end, slash, name, attributes in read_tags(page):
            self._text(page[at:start])
            at = end
            if name:
                (self._end_tag if slash else self._start_tag)(name, attributes)
        self._text(page[at:])
        self._close(0)
        self.unwanted = [(start, end, name, self._articles > known) for start, end, name, known in self.unwanted]

    def _text(self, text: str) -> None:
        if text:
            if self._places.get("head") and not text.isspace():
                self._close(self._places["head"][-1])
            self.parts.append(("text", text))

    def _innermost(self, names: tuple[str, ...]) -> int:
        return max((self._places[n][-1] for n in names if self._places.get(n)), default=-1)

    def _place(self, name: str) -> int:
        """Where the open element is that a tag can end, or -1."""
        places = self._places.get(name)
        if not places:
            return -1
        if name in INLINE:
            outer = self._blocks[-1] if self._blocks else -1
        else:
            outer = self._innermost(SCOPES.get(name, SCOPE))
        return places[-1] if places[-1] > outer else -1

    def _close(self, depth: int, tag: str = "") -> None:
        """End all open elements from ``depth`` on, the outermost of them by its end tag if ``tag`` is given."""
        while len(self._open) > depth:
            name, start = self._open.pop()
            self._places[name].pop()
            if name not in INLINE:
                self._blocks.pop()
            by_tag = tag and len(self._open) == depth
            if by_tag or name in MARKS_ARTICLE:
                self.parts.append((name, "/"))
            if name in MARKS_ARTICLE and not start:
                self._around -= 1
            if start and (by_tag or name in OPEN_ENDED):  # another one without its end tag could take in the whole page
                first, around, before = start
                self.unwanted.append((first, len(self.parts), name, around + self._articles - before))

    def _end_tag(self, name: str, _: str) -> None:
        at = self._place(name)
        if at >= 0:
            self._close(at, name)
        elif name not in MARKS_ARTICLE:
            self.parts.append((name, "/"))

    def _start_tag(self, name: str, attributes: str) -> None:
        if self._places.get("head") and name not in ("base", "link", "meta"):
            self._close(self._places["head"][-1])
        ended = [self._place(n) for n in ENDS.get(name, ())]
        if name in ENDS_PARAGRAPH:
            ended.append(self._place("p"))
        ended = [at for at in ended if at >= 0]
        if ended:
            self._close(min(ended))
        if name not in VOID:
            unwanted = _unwanted(name, attributes, self._around > 0)
            self._places.setdefault(name, []).append(len(self._open))
            if name not in INLINE:
                self._blocks.append(len(self._open))
            self._open.append((name, (len(self.parts), self._around, self._articles) if unwanted else None))
            if name in MARKS_ARTICLE and not unwanted:
                self._articles += 1
                self._around += 1
                self.first.setdefault(name, len(self.parts))
            elif name == "h1":
                self.first.setdefault(name, len(self.parts))
        self.parts.append((name, ""))


def _left_out(page: _Page) -> list[tuple[int, int]]:
    """The unwanted elements but those that hold the page's article: its first main, article or h1, or most words."""
    holds = lambda start, end, names: any(start <= page.first.get(n, -1) < end for n in names)
    article = MARKS_ARTICLE[-1:] if "main" in page.first else MARKS_ARTICLE
    gone = [(start, end) for start, end, name, _ in page.unwanted if name in NEVER_TEXT and not holds(start, end, article)]
    others = [(start, end, beside) for start, end, name, beside in page.unwanted
              if name not in NEVER_TEXT and not holds(start, end, (*MARKS_ARTICLE, "h1"))]
    if not all(beside for *_, beside in others):
        sizes = [len(text.split()) if name == "text" else 0 for name, text in page.parts]
        at = 0
        for start, end in sorted(gone):
            if start >= at:  # not inside the one before
                sizes[start:end] = [0] * (end - start)
                at = end
        sums = [0, *accumulate(sizes)]
        others = [(start, end, beside) for start, end, beside in others
                  if beside or sums[end] - sums[start] <= MOST_WORDS * sums[-1]]
    return sorted(gone + [(start, end) for start, end, _ in others])


def page_parts(page: str) -> Iterator[tuple[str, str]]:
    """("text", characters) and (tag name, "" or "/") in page order, without comments and elements that are left out.

    Every ``article`` and ``main`` has both tags. ("gap", "") stands for what was left out.
    """
    read = _Page(page)
    at = 0
    for start, end in _left_out(read):
        if start >= at:
            yield from read.parts[at:start]
            yield "gap", ""
        at = max(at, end)
    yield from read.parts[at:]


def _count_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(tag, inside, outside): how often each learned tag stands inside and outside the articles that pages mark."""
    inside, outside = Counter(), Counter()
    for batch in batches:
        for page in batch.column(0):
            depth = 0
            for name, closing in page_parts(page.as_py()):
                if name in MARKS_ARTICLE:
                    depth = max(0, depth + (-1 if closing else 1))
                elif name in LEARNED:
                    (inside if depth else outside)[name] += 1
    names = sorted(inside.keys() | outside.keys())
    yield pa.RecordBatch.from_pydict({"tag": pa.array(names, pa.string()),
                                      "inside": pa.array([inside[n] for n in names], pa.int64()),
                                      "outside": pa.array([outside[n] for n in names], pa.int64())})


def tag_costs(pages: DataFrame, html_column: str = "html") -> dict[str, float]:
    """The cost of each tag from all pages with an ``article`` or ``main`` element: high if it is rare inside one."""
    marked = pages.where(F.col(html_column).rlike("(?i)<(article|main)[ >]")).select(html_column)
    counts = (marked.mapInArrow(_count_tags, "tag string, inside long, outside long")
              .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect())
    least = SMOOTHING * sum(c.inside + c.outside for c in counts)
    costs = {}
    for tag, inside, outside in counts:
        odds = (outside + least) / (inside + least)
        costs[tag] = LEAST_COST if odds <= 1 else min(MOST_COST, LEAST_COST + math.log(odds) ** 2)
    return costs


def main_text(page: str, costs: dict[str, float]) -> str:
    """The blocks of the best region, one to a line; white space inside a block is one space. Empty if there are none.

    Going from text in an ``article`` or ``main`` element to text outside all of them, or back, costs the most. Tags of
    such elements inside another one, or between two with no text between them, cost the least.
    """
    blocks: list[tuple[float, str]] = []
    pieces: list[str] = []
    cost, articles, was_inside = 0.0, 0, False

    def close() -> None:
        nonlocal cost, was_inside
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            if was_inside != (articles > 0):
                cost += MOST_COST
                was_inside = not was_inside
            blocks.append((cost, text))
            cost = 0.0

    for name, value in page_parts(page):
        if name == "text":
            pieces.append(value)
            continue
        if name == "br":
            pieces.append(" ")
        elif name not in INLINE:
            close()
        if name in MARKS_ARTICLE:
            articles += -1 if value else 1
            cost += LEAST_COST
        else:
            cost += costs.get(name, LEAST_COST)
    close()

    best, span, total, first = 0.0, (0, 0), 0.0, 0
    for i, (before, text) in enumerate(blocks):
        total -= before
        if total <= 0:
            total, first = 0.0, i
        total += text.count(" ") + 1
        if total > best:
            best, span = total, (first, i + 1)
    return "\n".join(text for _, text in blocks[span[0]:span[1]])


def _extract(position: int, costs: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = [main_text(page or "", costs) for page in rows.column(position).to_pylist()]
                columns = [c for i, c in enumerate(rows.columns) if i != position]
                names = [n for i, n in enumerate(rows.schema.names) if i != position]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*names, "text"])
    return run


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Every row with its page replaced by ``text``, the page's main text; null counts as an empty page.

    Tag costs are learned from all pages that mark an article; without any, all tags cost the least. Existing columns named text are replaced, unless that is the page itself.
    """
    costs = tag_costs(pages, html_column)
    rows = pages if html_column == "text" else pages.drop("text")
    kept = [f for f in rows.schema.fields if f.name != html_column]
    schema = rows.select(*[F.col(f.name) for f in kept], F.lit("").alias("text")).schema
    return rows.mapInArrow(_extract(rows.columns.index(html_column), costs), schema)

"""Main text of web pages by the distribution of text over their lines.

The markup is stripped to lines: each block of the page with text is one, and
an empty one if the page itself marks it as something else than its article.
Navigation, sidebars and comments are if there is other text; forms, adverts and the like only
if they do not hold most of the page's text, and widgets if they are short or
mostly links.  Over sliding
windows of lines the lengths are summed, those within article elements with
more weight.  The sum surges where the main text begins and falls to nothing
where it ends; of these stretches the one with the most text is kept, with all
others in the same block of the page, since a box may part a story.  If it lies
in an article element, the whole element is kept, with the articles next to it
that run on like it; teasers of other stories do not.

A NULL, empty or text-free page gives an empty text.  Paragraphs, list items
and table cells end where HTML ends them without a tag; other unclosed and
crossed tags are tolerated.  Nothing is shortened, whatever the length of the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
# How much more a character counts within an article element.
ARTICLE_WEIGHT = 2

# Elements without running text.
_DROPPED = frozenset(
    "head title script style noscript template button select option datalist textarea label iframe object svg canvas "
    "audio video map".split()
)
# Elements beside the article; those that come before it may have been left open.
_BEFORE = frozenset("nav header menu".split())
_BESIDE = _BEFORE | frozenset("footer aside dialog".split())
# Elements that run on within a line.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark meter nobr output progress q "
    "ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = ("article", "main")
# Elements that are parts of a text.
_PARTS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption table thead tbody tfoot tr td th "
    "section details summary".split()
)
# What the start of an element ends without a tag, unless one of the last elements stands between them.
_ENDED_BY = {
    **dict.fromkeys(
        "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 "
        "h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split(),
        (("p",), ("table", "td", "th", "caption", "button", "object", "template")),
    ),
    "li": (("li",), ("ul", "ol", "menu", "table")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", "table"))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot"), ("table",))),
}
# Where a name like "commentList" has its second word.
_SECOND_WORD = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def _with_word(words: str) -> re.Pattern:
    """Class or id names with one of the words, but not "no-sidebar" or "has-sidebar"."""
    return re.compile(rf"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?:{words})(?:$|[\s_-])", re.IGNORECASE)


# Names of blocks that stand beside the article, however long they are.
_BESIDE_NAMES = _with_word(
    "nav|navbar|navigation|menu|breadcrumbs?|sidebar|side-bar|footer|related|recommended|comments?|comment-list|replies"
    "|discussions?|respond|disqus|pagination|pager|skip-link"
)
# Names that only hint at something else than the article: whole pages are wrapped in such blocks, too.
_HINT_NAMES = _with_word(
    "masthead|site-header|page-header|ads?|adverts?|advertisement|advertising|banner|promo|promotion|sponsor|sponsored"
    "|cookies?|consent|gdpr|notice|newsletter|subscribe|subscription|signup|sign-up|login|search|share|sharing|social"
    "|popup|modal|overlay|toolbar"
)
_WIDGET_NAMES = _with_word("widget")
_BESIDE_ROLES = frozenset("navigation contentinfo complementary dialog alertdialog alert menu menubar toolbar".split())
_HINT_ROLES = frozenset("banner search form".split())
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PLAIN, _HINT, _WIDGET, _NAMED, _OUT = range(5)
# A block with fewer characters outside links is short.
SHORT = 100


class _Lines(HTMLParser):
    """Collects a page's lines as pieces of text with the block each stands in.

    A block is an element that starts a line or has a mark.  Its number is higher than its parent's.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[list[tuple[int, str]]] = []
        self.parents, self.marks, self.tags = [0], [_PLAIN], [""]
        self.plain, self.linked = [0], [0]  # characters outside and inside links
        self._parts: list[tuple[int, str]] = []
        self._open: list[tuple[str, int, bool]] = []  # element, its block, whether its name sets it beside the article
        self._depths: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements, by name
        self._articles = self._links = self._besides = 0

    def _end_line(self) -> None:
        if self._parts:
            self.lines.append(self._parts)
            self._parts = []

    def _mark(self, tag: str, attributes: dict[str, str | None]) -> int:
        if tag in _DROPPED or (tag in _BESIDE and not (tag == "header" and self._articles)):
            return _OUT
        if tag in _ARTICLE or tag in ("html", "body"):
            return _PLAIN
        names = _SECOND_WORD.sub("-", f"{attributes.get('class') or ''} {attributes.get('id') or ''}")
        role = (attributes.get("role") or "").lower()
        if (
            role in _BESIDE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN.search(attributes.get("style") or "")
        ):
            return _OUT
        if names != " " and _BESIDE_NAMES.search(names):
            return _NAMED
        if tag in ("form", "fieldset") or role in _HINT_ROLES or (names != " " and _HINT_NAMES.search(names)):
            return _HINT
        return _WIDGET if names != " " and _WIDGET_NAMES.search(names) else _PLAIN

    def _close(self, depth: int) -> None:
        """Close the open elements from a depth on."""
        for name, _, beside in reversed(self._open[depth:]):
            self._depths[name].pop()
            self._articles -= name in _ARTICLE
            self._links -= name == "a"
            self._besides -= beside
        del self._open[depth:]

    def _innermost(self, names: tuple[str, ...]) -> int:
        """Depth of the last open element with one of the names, -1 if there is none."""
        return max(self._depths[name][-1] if self._depths[name] else -1 for name in names)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._parts.append((self._open[-1][1] if self._open else 0, " "))
        if tag not in _INLINE:
            self._end_line()
        if tag in _ENDED_BY:
            ended, around = _ENDED_BY[tag]
            depth = self._innermost(ended)
            if depth > self._innermost(around + _ARTICLE):
                self._close(depth)
        if tag in _VOID:
            return
        if tag in _ARTICLE and not self._articles and not self._besides:
            # A menu or header that was left open before the article does not hold it.
            left = (i for i, (name, _, _) in enumerate(self._open) if name in _BEFORE or name in _DROPPED)
            self._close(next(left, len(self._open)))
        mark, block = self._mark(tag, dict(attrs)), self._open[-1][1] if self._open else 0
        if mark or tag not in _INLINE:
            self.parents.append(block)
            self.marks.append(mark)
            self.tags.append(tag)
            self.plain.append(0)
            self.linked.append(0)
            block = len(self.parents) - 1
        beside = mark >= _NAMED and tag not in _BEFORE and tag not in _DROPPED
        self._depths[tag].append(len(self._open))
        self._open.append((tag, block, beside))
        self._articles += tag in _ARTICLE
        self._links += tag == "a"
        self._besides += beside

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag in ("svg", "iframe", "object"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_line()
        # Elements left open inside the closed one end with it; a stray end tag is ignored.
        depth = self._innermost((tag,))
        if depth >= 0 and depth >= self._innermost(_ARTICLE):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        name, block, _ = self._open[-1] if self._open else ("", 0, False)
        if name not in ("script", "style"):
            self._parts.append((block, data))
            if not data.isspace():
                (self.linked if self._links else self.plain)[block] += len(data)

    def close(self) -> None:
        super().close()
        self._end_line()

    def left_out(self) -> list[bool]:
        """Per block whether it is something else than the article, by its mark and by the text in it."""
        blocks = range(1, len(self.parents))
        out, in_widget = [False] * len(self.parents), [False] * len(self.parents)
        for i in blocks:
            out[i] = out[self.parents[i]] or self.marks[i] >= _NAMED
            in_widget[i] = in_widget[self.parents[i]] or self.marks[i] == _WIDGET
        plain = [0 if o else n for n, o in zip(self.plain, out)]
        linked = [0 if o else n for n, o in zip(self.linked, out)]
        if not any(plain) and _NAMED in self.marks:
            # Nothing stands beside these blocks, so their names are hints only.
            self.marks = [_HINT if mark == _NAMED else mark for mark in self.marks]
            return self.left_out()
        in_widgets = sum(n for n, inside in zip(plain, in_widget) if inside)
        for i in reversed(blocks):
            plain[self.parents[i]] += plain[i]
            linked[self.parents[i]] += linked[i]
        # Where most of the text stands in widgets, headings and short paragraphs do, too.
        shortest = 0 if 2 * in_widgets > plain[0] else SHORT
        for i in blocks:
            if self.marks[i] == _HINT:
                # A line of advert may be longer than a very short article.
                out[i] = 2 * plain[i] <= plain[0] or plain[i] < min(SHORT, plain[0])
            elif self.marks[i] == _WIDGET:
                out[i] = plain[i] < shortest or linked[i] > plain[i]
            out[i] = out[i] or out[self.parents[i]]
        return out


def _same_story(parser: _Lines, stretch: list[tuple[str, int]]) -> list[bool]:
    """Per block whether it belongs to the block that holds a stretch of lines."""
    blocks, parents = range(len(parser.parents)), parser.parents
    held = [0] * len(parents)
    for text, block in stretch:
        held[block] += len(text)
    # Lists, sections, widgets and blocks with text of their own are parts of the block around them.
    part = [
        i > 0 and (parser.tags[i] in _PARTS or parser.marks[i] == _WIDGET or parser.plain[i] > 0) for i in blocks
    ]
    whole = sum(held)
    for i in reversed(blocks[1:]):
        held[parents[i]] += held[i]
    home = max(i for i in blocks if 10 * held[i] >= 9 * whole)
    while part[home]:
        home = parents[home]
    # The page itself also holds blocks that are no part of the story.
    whole_page = parser.tags[home] in ("", "html", "body")
    within = [home == 0]
    for i in blocks[1:]:
        within.append(i == home or (within[parents[i]] and (part[i] or not whole_page)))
    return within


def _teasers(parser: _Lines, articles: list[int], lines: list[tuple[str, int]], story: int) -> set[int]:
    """The articles that only lead to another story than the one in article ``story``.

    They hold a link, less than half as much text, and at most one line that runs on like the story's.
    """
    lengths: dict[int, list[int]] = {}
    for text, block in lines:
        if text:
            lengths.setdefault(articles[block], []).append(len(text))
    linked = {articles[block] for block, n in enumerate(parser.linked) if n}
    whole = sum(lengths[story])
    usual = sum(n * n for n in lengths[story]) / whole  # the line that a character of the story is in
    return {
        article
        for article, own in lengths.items()
        if article != story and article in linked and 2 * sum(own) < whole and sum(2 * n >= usual for n in own) < 2
    }


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by line breaks."""
    parser, html = _Lines(), html or ""
    if html.rfind("<!--") > html.rfind("-->"):
        html += "-->"  # a comment that is never closed reaches to the end
    parser.feed(html)
    parser.close()
    out, articles = parser.left_out(), [0]  # the outermost article element around each block
    for block, tag in enumerate(parser.tags[1:], 1):
        articles.append(articles[parser.parents[block]] or (block if tag in _ARTICLE else 0))
    lines = []
    for parts in parser.lines:
        text = " ".join("".join(part for block, part in parts if not out[block]).split())
        if text or any(out[block] and not part.isspace() for block, part in parts):
            lines.append((text, parts[0][0]))
    inside = np.array([articles[block] > 0 for _, block in lines], bool)
    lengths = np.array([len(text) for text, _ in lines], np.int64) * np.where(inside, ARTICLE_WEIGHT, 1)
    if not lengths.any():
        return ""
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))[WINDOW - 1 :]  # of each line and those after it
    # A surge is a line with text after a window without any, a dive the first empty window after it.
    filled = np.concatenate([[0], (sums > 0).astype(np.int8), [0]])
    surges, dives = np.flatnonzero(np.diff(filled) > 0), np.flatnonzero(np.diff(filled) < 0)
    total = np.concatenate([[0], np.cumsum(lengths)])
    best = int(np.argmax(total[dives] - total[surges]))
    first, last = int(surges[best]), int(dives[best])
    if 2 * lengths[first:last][inside[first:last]].sum() > lengths[first:last].sum():
        # The text is that of an article element: all of it belongs, and so do articles next to it.
        longest = max(range(first, last), key=lambda i: lengths[i] * inside[i])
        story = articles[lines[longest][1]]
        other = _teasers(parser, articles, lines, story) | {0}
        home = parser.parents[story]
        return "\n".join(
            t for t, block in lines if t and articles[block] not in other and parser.parents[articles[block]] == home
        )
    within = _same_story(parser, lines[first:last])
    return "\n".join(t for i, (t, block) in enumerate(lines) if t and (first <= i < last or within[block]))


def extract_main_text(html: Column) -> Column:
    """The main text of an HTML column."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype="object")

    return texts(html)

"""Main text of web pages, from text density.

Parser events turn a page into lines, one per block of text. Lines with much
text for their tags form the content: the ratio is smoothed along the page
with a Gaussian and split from the rest by a threshold. The element that
holds these lines leads to the article, and all its text is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as text.
IGNORED = frozenset("head title script style noscript template button select textarea iframe object svg canvas".split())
#: Elements that hold what stands around an article.
ASIDE = frozenset("nav header footer aside menu dialog".split())
#: Elements that begin a new block of text.
BLOCKS = frozenset(("address article blockquote body center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 "
                    "h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul").split()) | IGNORED | ASIDE
#: Elements that can hold an article.
CONTAINERS = frozenset("html body main article section div td".split())
#: Elements that say themselves that they hold it.
ARTICLES = frozenset(("article", "main"))
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_MARK = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|masthead|menu|"
         r"modal|nav[a-z]*|newsletter|notices?|pagination|popup|promo[a-z]*|related|replies|share|sharing|sidebar|social|"
         r"sponsor[a-z]*|subscribe|toolbar|widget)")
_PLACE = r"(?:site|page|main|top|bottom|left|right|area|bar|block|box|container|links?|list|section|wrapper|\d+)"
#: Names in class, id or role that mark menus, notices, adverts and comments. Names such as
#: ``no-sidebar`` or ``comments-open`` tell about something else than the element's own text.
MARKS = re.compile(rf"(?<!\S)(?:{_PLACE}[-_])*{_MARK}(?:[-_](?:{_MARK}|{_PLACE}))*(?!\S)", re.I)

#: Parts of names that say what an element is whatever else the name says, as in ``post-comments`` or ``ad-slot``,
#: and those that make a name tell about the layout instead.
TELLING = re.compile(r"(?:ads?|adsby\w*|advert\w*|comments?|cookies?|newsletters?|sponsor\w*|promos?|promotion|disqus|breadcrumbs?|popup|subscribe)", re.I)
LAYOUT = frozenset("no not has have with without open opened closed enabled disabled allowed hidden count layout".split())


def mark_of(names: str) -> str:
    """The first name that marks an element as something beside the article; empty if there is none."""
    for name in names.split():
        parts = re.split("[-_]+", name)
        if LAYOUT.isdisjoint(map(str.lower, parts)) and any(TELLING.fullmatch(part) for part in parts):
            return name
    found = MARKS.search(names)
    return found[0] if found else ""


#: Marks of what readers wrote, which can be longer than the article.
REPLIES = re.compile("comment|disqus|replies", re.I)


class _Lines(HTMLParser):
    """Collects ``lines``: pieces of text with the marked elements around each, tags seen, and the containers around."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[list[tuple[str, tuple[int, ...]]], int, tuple[int, ...]]] = []
        self.open: list[tuple[str, bool, int, int]] = []  # tag, ignored, numbers of the container and the mark or 0
        self.text: list[tuple[str, tuple[int, ...]]] = []
        self.around: dict[int, tuple[int, ...]] = {0: ()}  # containers from the outermost to each one itself
        self.articles: dict[int, tuple[int, ...]] = {}  # marked elements around each article or main element
        self.certain: set[int] = set()  # marked elements that never hold the article
        self.marks: tuple[int, ...] = ()
        self.tags = self.containers = self.marked = self.skipped = 0

    def end_line(self) -> None:
        if self.text:
            self.lines.append((self.text, max(self.tags, 1), tuple(n for _, _, n, _ in self.open if n)))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_line()
            if self.open and self.open[-1][0] == "p":  # a paragraph ends where the next block begins
                self.handle_endtag("p")
        elif tag == "br":
            self.text.append((" ", self.marks))
        self.tags += 1
        if tag in VOID:
            return
        if tag == "body":  # also ends a head that was left open
            self.open, self.skipped, self.marks = [], 0, ()
        aside = tag in ASIDE and not (tag == "header" and any(x[0] == "article" for x in self.open))
        names = "" if tag in ("html", "body", "article", "main") else " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        mark = mark_of(names)
        marked = aside or tag == "form" or bool(mark)
        if marked or tag in IGNORED or tag in CONTAINERS:
            self.containers += tag in CONTAINERS
            self.marked += marked
            self.open.append((tag, tag in IGNORED, self.containers if tag in CONTAINERS else 0, self.marked if marked else 0))
            self.skipped += tag in IGNORED
            if marked:
                self.marks += (self.marked,)
            if aside or REPLIES.search(mark):
                self.certain.add(self.marked)
            if tag in CONTAINERS:
                self.around[self.containers] = tuple(n for _, _, n, _ in self.open if n)
            if tag in ARTICLES:
                self.articles[self.containers] = self.marks
        elif self.open and tag == self.open[-1][0]:
            self.open.append((tag, False, 0, 0))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if any(x[0] == tag for x in self.open):
            while True:
                name, ignored, _, mark = self.open.pop()
                self.skipped -= ignored
                if mark:
                    self.marks = self.marks[:-1]
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append((data, self.marks))

    def left_out(self, share: float) -> set[int]:
        """The marked elements whose text is no part of the article.

        A mark says nothing where the element holds the largest article or
        main element, or at least ``share`` of the text in it, or of the page
        if there is none: then it is about the layout of the page.
        """
        shown = [(len(text.strip()), marks, around) for pieces, _, around in self.lines for text, marks in pieces
                 if self.certain.isdisjoint(marks)]
        inside: Counter[int] = Counter()
        for size, _, around in shown:
            inside.update({n: size for n in around if n in self.articles})
        largest = max(inside, key=inside.get, default=0)
        held: Counter[int] = Counter()
        for size, marks, around in shown:
            if not largest or largest in around:
                held.update(dict.fromkeys(marks, size))
        total = inside[largest] or sum(size for size, _, _ in shown)
        layout = {mark for mark, size in held.items() if size and size >= share * total}
        return set(range(1, self.marked + 1)) - layout.union(self.articles.get(largest, ())) | self.certain


def content_lines(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines belong to content: smoothed text-to-tag ratios above the threshold between two clusters.

    The threshold starts at the mean and moves to the middle between the
    means of both sides until it rests. Equal ratios are all content.
    """
    reach = np.arange(-3, 4)
    kernel = np.exp(-reach ** 2 / (2 * sigma ** 2))
    weight = np.convolve(np.ones(len(ratios)), kernel)[3:-3]
    smooth = np.convolve(ratios, kernel)[3:-3] / weight
    threshold = smooth.mean()
    for _ in range(20):
        high = smooth >= threshold
        if high.all():
            break
        moved = (smooth[high].mean() + smooth[~high].mean()) / 2
        if abs(moved - threshold) < 1e-9:
            break
        threshold = moved
    return smooth >= min(threshold, smooth.max())


def main_text(html: str | None, share: float = 0.7) -> str:
    """Text of the article in ``html``, one line per block.

    The innermost element that holds at least ``share`` of the text in
    content lines is the body of the article. The article is the article or
    main element around it; without one, the outermost element that adds no
    marked text to it. Nothing inside it is dropped for being short.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    left_out, lines, dropped = parser.left_out(share), [], Counter()
    for pieces, tags, around in parser.lines:
        text = " ".join("".join(text for text, marks in pieces if left_out.isdisjoint(marks)).split())
        if text:
            lines.append((text, tags, around))
        if any(text.strip() and not left_out.isdisjoint(marks) for text, marks in pieces):
            dropped.update(around)
    if not lines:
        return ""
    sizes = np.array([len(text) for text, _, _ in lines])
    content = content_lines(sizes / np.array([tags for _, tags, _ in lines]))
    held: dict[int, int] = {}
    for size, (_, _, around) in zip(sizes[content].tolist(), (x for x, c in zip(lines, content) if c)):
        for container in around:
            held[container] = held.get(container, 0) + size
    # Containers are numbered as they open, so of those that hold enough the last is the innermost.
    body = max((n for n, size in held.items() if size >= share * sizes[content].sum()), default=0)
    around = parser.around[body]
    article = next((n for n in reversed(around) if n in parser.articles), 0) or next((n for n in around if dropped[n] == dropped[body]), 0)
    return "\n".join(text for text, _, around in lines if not article or article in around)


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in ``text_col`` and its code points in ``n_chars``.

    Null, empty or text-free pages give empty text. The whole page is read,
    whatever its length. Columns of the two new names are replaced, and
    repeated rows get equal texts.
    """
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    kept = [pages[c] for c in pages.columns if c not in (text_col, "n_chars")]
    return pages.select(*kept, texts(pages[html_col]).alias(text_col)).withColumn("n_chars", F.length(text_col).cast("long"))

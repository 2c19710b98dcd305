"""Main text of web pages by the maximum-scoring subsequence of words and tags.

Every word of a page scores positive and every tag negative, the more so the
more often labelled pages have it outside their article.  One linear scan finds
the contiguous region with the highest sum, which then grows to the whole article
or container that it lies in, so links, lists and tables don't cut a text short.
Menus, adverts, comments and the like score nothing and are left out, wherever
they stand.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import sampled, table, text_function

#: Pages to learn from.
SAMPLE_PAGES = 1000

LEAST_PENALTY, GREATEST_PENALTY = 0.02, 8.0

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|</?[a-zA-Z!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)

#: Elements that never belong to an article.
OUTSIDE = {"head", "nav", "aside", "footer", "form", "button", "menu", "dialog"}

#: Words in a class, id or role that say the same.
OUTSIDE_MARKS = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice
popup promo promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())

#: Those that mark what readers wrote, which may be longer than the article.
COMMENT_MARKS = {"comment", "comments", "disqus", "respond"}

ARTICLE = {"article", "main"}

#: Elements that hold text themselves.
TEXT = {"p", "blockquote", "pre", "h2", "h3", "h4", "h5", "h6"}

#: Elements that an opening tag ends, and those that it doesn't look beyond. Other blocks end a paragraph.
ENDS_BEFORE = {
    "li": ({"li", "p"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"}),
}

#: Elements that hold a text where no article is marked.
CONTAINERS = {"div", "section", "td", "body"}
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp
small span strike strong sub sup time tt u var wbr""".split())
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Element(NamedTuple):
    """An element by its place in the order of opening tags."""

    number: int
    tag: str
    parent: Element | None
    left_out: bool


class Tree:
    """The elements of a page, in the order of their opening tags, and what stands between the tags."""

    def __init__(self, page: str):
        self.tags, self.attributes, self.parents = [], [], []
        self.words, self.titled, self.closed = [], [], []
        #: (tag, text, the element opened or closed here or around the text, the one around what follows)
        self.parts: list[tuple[str, str, int, int]] = []
        self.open, self.many = [-1], Counter()
        at = 0
        for match in TAG.finditer(page):
            if match.start() > at:
                self.add_text(page[at:match.start()])
            at = match.end()
            tag = (match[3] or "").lower()
            if tag:
                own = self.end(tag) if match[2] else self.start(tag, match[4])
                self.parts.append((tag, "", own, self.open[-1]))
        if at < len(page):
            self.add_text(page[at:])
        for number in range(len(self.tags) - 1, -1, -1):
            if (parent := self.parents[number]) >= 0:
                self.words[parent] += self.words[number]
                self.titled[parent] |= self.titled[number]
        self.words_of_page = sum(words for words, parent in zip(self.words, self.parents, strict=True) if parent < 0)

    def add_text(self, text: str) -> None:
        around = self.open[-1]
        self.parts.append(("", text, around, around))
        if around >= 0:
            self.words[around] += len(text.split())

    def start(self, tag: str, attributes: str) -> int:
        closes, within = ENDS_BEFORE.get(tag, ({"p"}, None) if tag not in INLINE else ((), None))
        if any(self.many[name] for name in closes):
            for number in reversed(self.open):
                if number < 0:
                    break
                if self.tags[number] in closes:
                    self.leave(number)
                    break
                # A paragraph holds nothing but inline elements.
                if self.tags[number] in within if within else self.tags[number] not in INLINE:
                    break
        if tag in VOID or attributes.endswith("/"):
            return self.open[-1]
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.parents.append(self.open[-1])
        self.words.append(0)
        self.titled.append(tag == "h1")
        self.closed.append(False)
        self.open.append(len(self.tags) - 1)
        self.many[tag] += 1
        return self.open[-1]

    def leave(self, number: int) -> None:
        while True:
            last = self.open.pop()
            self.many[self.tags[last]] -= 1
            if last == number:
                return

    def end(self, tag: str) -> int:
        if not self.many[tag]:
            return self.open[-1]
        number = next(n for n in reversed(self.open) if self.tags[n] == tag)
        self.leave(number)
        self.closed[number] = True
        return number

    def is_outside(self, number: int, in_article: bool) -> bool:
        """Whether an element is by itself no part of an article."""
        tag = self.tags[number]
        if tag in ARTICLE or tag in ("html", "body", "h1"):
            return False
        if tag in OUTSIDE and tag != "form" or tag == "header" and not in_article:
            return True
        names = [name for value in MARKS.findall(self.attributes[number]) for name in value.lower().strip("\"'").split()]
        # One word of a long name says little about a paragraph, so there the whole name must be listed.
        words = set(names) if tag in TEXT else {word for name in names for word in re.split(r"[^a-z]+", name)}
        marks = words & OUTSIDE_MARKS
        if not marks and tag != "form":
            return False
        # What holds most of a page's words is a wrapper around its article, or a long list of comments.
        most = 2 * self.words[number] > self.words_of_page
        return not (most and (self.titled[number] or not marks & COMMENT_MARKS))


def tokens(page: str) -> Iterator[tuple[str, str, bool, bool, Element | None]]:
    """(tag, text, left out, in article, element) for every tag, or for every text with an empty tag.

    Unclosed elements end with the one around them, and an article ends
    whatever was left open before it.  An article inside a closed part that is left out,
    such as a comment or a teaser, is left out with it.
    """
    tree = Tree(page)
    elements: list[Element] = []
    ended, inside = [], []  # left out by a part that has an end; in an article
    for number, (tag, parent) in enumerate(zip(tree.tags, tree.parents, strict=True)):
        around = elements[parent] if parent >= 0 else None
        in_article = around is not None and inside[parent]
        ends = around is not None and ended[parent] and tag != "body"
        own = tree.is_outside(number, in_article)
        left_out = own or ends or (around is not None and around.left_out and tag not in ARTICLE and tag != "body")
        ended.append(ends or own and tree.closed[number])
        inside.append(not left_out and (in_article or tag in ARTICLE))
        elements.append(Element(number, tag, around, left_out))
    for tag, text, own, after in tree.parts:
        left_out = own >= 0 and elements[own].left_out
        in_article = after >= 0 and inside[after] and tag not in ARTICLE
        yield tag, text, left_out, in_article, elements[after] if after >= 0 else None


def whole_region(parts: list[tuple], scores: list[float], start: int, end: int) -> tuple[int, int]:
    """The region from ``start`` to ``end``, grown to the article or container that it lies in.

    Every article that it touches is taken whole.  Without one that is the
    innermost container around the region.  A text that stands in the body
    itself reaches from the first to the last of the body's blocks that the
    region touches or whose words outweigh their tags.
    """
    elements: dict[int, Element] = {}
    extents: dict[int, list[int]] = {}
    for i, part in enumerate(parts):
        if element := part[4]:
            elements[element.number] = element
            extents.setdefault(element.number, [i, i + 1])[1] = i + 1
    for number in sorted(elements, reverse=True):
        if parent := elements[number].parent:
            extents[parent.number][1] = max(extents[parent.number][1], extents[number][1])
    for tag in ("article", "main"):
        touched = [extents[n] for n, e in elements.items() if e.tag == tag and not e.left_out and extents[n][0] < end and extents[n][1] > start]
        if touched:
            return min(start, *(t[0] for t in touched)), max(end, *(t[1] for t in touched))
    around = parts[start][4]
    while around and (around.tag not in CONTAINERS or extents[around.number][1] < end):
        around = around.parent
    first, last = extents[around.number] if around else (0, len(parts))
    if around and around.tag != "body":
        return first, last
    inner = sorted(extents[n] for n, e in elements.items() if e.parent is around and e.tag not in INLINE)
    edges = sorted({first, last, *(edge for extent in inner for edge in extent)})
    sums = [0.0, *accumulate(scores)]
    blocks = [(a, b) for a, b in zip(edges, edges[1:]) if a < end and b > start or sums[b] - sums[a] > 0]
    return blocks[0][0], blocks[-1][1]


def best_region(scores: list[float]) -> tuple[int, int] | None:
    """Start and end of the contiguous run with the highest sum; None if no sum is positive."""
    total = best = 0.0
    start, region = 0, None
    for i, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    return region


def main_text(page: str, penalties: dict[str, float]) -> str:
    """The blocks of the text around a page's best region, one to a line."""
    parts = list(tokens(page))
    unknown = max(penalties.values(), default=LEAST_PENALTY)
    scores = [0.0 if left_out else -penalties.get(tag, unknown) if tag else float(len(text.split()))
              for tag, text, left_out, *_ in parts]
    region = best_region(scores)
    if not region:
        return ""
    blocks = [[]]
    for tag, text, left_out, *_ in parts[slice(*whole_region(parts, scores, *region))]:
        if tag == "br":
            blocks[-1].append(" ")
        elif tag and tag not in INLINE:
            blocks.append([])
        elif not tag and not left_out:
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def learn_penalties(pages: DataFrame, sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """What each tag costs, from up to ``sample`` pages that mark their article.

    A tag that is as frequent inside articles as outside costs LEAST_PENALTY;
    others cost the logarithm of how much more frequent they are outside.
    Without marked pages the result is empty and every tag costs the least.
    """
    kind = pa.list_(pa.struct([("tag", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())]))

    def count(texts: list) -> pa.Array:
        found = []
        for page in texts:
            seen = Counter((tag, inside) for tag, _, _, inside, _ in tokens(page or "") if tag)
            marked = any(inside for _, inside in seen)
            found.append([{"tag": t, "inside": seen[t, True], "outside": seen[t, False]}
                          for t in sorted({t for t, _ in seen})] if marked else [])
        return pa.array(found, kind)

    marked = sampled(pages.select("page_id", "html"), "page_id", sample)
    rows = marked.select(F.explode(text_function(lambda: count, kind)("html")).alias("t"))
    rows = rows.groupBy("t.tag").agg(F.sum("t.inside").alias("inside"), F.sum("t.outside").alias("outside"))
    return {r.tag: min(GREATEST_PENALTY, LEAST_PENALTY + max(0.0, math.log((r.outside + 1) / (r.inside + 1))))
            for r in rows.collect()}


def extract(pages: DataFrame, penalties: dict[str, float], source: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with a column of the main text of every whole page; empty if it is null or has none.

    The new column ``name`` replaces one of that name.  Character references
    are decoded and white space inside a block becomes one space.
    """
    def apply(texts: list) -> pa.Array:
        return pa.array([main_text(t, penalties) if t else "" for t in texts], pa.string())

    return pages.withColumn(name, text_function(lambda: apply, pa.string())(F.col(source)))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, base_dir, "pages").select("page_id", "url", "html")
    found = extract(pages, learn_penalties(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))

"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is read into its elements and the text blocks they hold.  Elements that
are page furniture by kind or by name are boilerplate with all their text, unless
they hold the article itself.  Every other block gets a cost for being called
content and one for boilerplate, from where it stands and what it looks like;
neighbouring blocks, even more so in the same container, cost something when
their labels differ.  The cheapest labelling of the whole page is a minimum cut,
found as a maximum flow from content to boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Never shown as text.
SILENT = frozenset("template svg object select button".split())
# Elements that hold page furniture, and words in class, id or role that say so.
FURNITURE = frozenset("nav header footer aside form menu dialog".split())
# Of these, some may hold a whole page's text where nothing marks the article.
ROOMY = frozenset("aside form".split())
HEADER_WORDS = frozenset("header masthead banner".split())
COMMENT_WORDS = frozenset("comment comments reply replies disqus".split())
FURNITURE_WORDS = HEADER_WORDS | COMMENT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs footer sidebar aside cookie "
    "cookies consent gdpr notice ad ads advert adverts advertisement sponsor sponsored promo "
    "related share sharing social newsletter subscribe subscription signup login search popup "
    "modal overlay widget pagination pager toolbar complementary contentinfo alert".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Names on these describe the page's layout, not what they hold.
WHOLE = frozenset("html body main article".split())

# Comments, elements that hold no markup, tags and declarations.  Quotes group
# an attribute's value only right after its equals sign.  Nothing is tried twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|iframe|noscript)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*+)"
    r"""((?>[^>=]++|=\s*+(?>"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>|<[!?/][^>]*+>""", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s>/=]++)(?:\s*+=\s*+(?>"([^"]*+)"|'([^']*+)'|([^\s>]++)))?+""")
UNDISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
NAME_PARTS = re.compile(r"[\s_-]+")

NEIGHBOUR = 0.8
SAME_PARENT = 0.6


@dataclass
class Element:
    """An element's container, whether it is hidden or furniture, and what it holds."""

    parent: int
    silent: bool = False
    furniture: bool = False
    roomy: bool = True
    article: bool = False
    inside: bool = False
    letters: int = 0
    articles: int = 0
    headings: int = 0


@dataclass
class Block:
    """A run of text, the letters of it in links, and its container."""

    text: str
    linked: int
    parent: int


def _element(tag: str, attributes: str, parent: int, inside: bool) -> Element:
    """Judge an element by its kind and names; ``inside`` an article, headers belong to it."""
    given = {found[1].lower(): (found[2] or found[3] or found[4] or "").lower()
             for found in ATTRIBUTE.finditer(attributes)} if attributes else {}
    silent = tag in SILENT or given.get("hidden", "false") != "false" \
        or bool(UNDISPLAYED.search(given.get("style", "")))
    names = {part for key in ("class", "id", "role") for part in NAME_PARTS.split(given.get(key, ""))}
    if tag in WHOLE:
        remark = tag == "article" and bool(names & COMMENT_WORDS) and not names & CONTENT_WORDS
        article = tag in ("article", "main") and not remark
        return Element(parent, silent, remark, True, article, inside or article)
    words = FURNITURE_WORDS - HEADER_WORDS if inside else FURNITURE_WORDS
    furniture = bool(names & words) or (tag in FURNITURE and not (inside and tag == "header"))
    return Element(parent, silent, furniture, tag in ROOMY or tag not in FURNITURE, False,
                   inside or (not furniture and bool(names & CONTENT_WORDS)))


def read_page(page: str) -> tuple[list[Element], list[Block]]:
    """The page's elements and its non-empty text blocks in order, white space reduced to single spaces."""
    elements, blocks = [Element(-1)], []
    # Open elements: tag, number of the block element around, its place here, and whether in a link.
    stack: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
    count: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, min(linked, len(text)), stack[-1][1]))
        parts.clear()
        linked = 0

    def close_from(depth: int) -> None:
        for tag, *_ in stack[depth:]:
            count[tag] -= 1
        del stack[depth:]

    for match in TOKEN.finditer(page):
        if match.start() > at:
            parts.append(page[at:match.start()])
            linked += stack[-1][3] * (match.start() - at)
        at = match.end()
        tag = (match.group(3) or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if match.group(2):
            if count[tag]:
                close_from(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
        elif tag not in VOID:
            if tag in INLINE:
                _, block, place, in_link = stack[-1]
                stack.append((tag, block, place, in_link or tag == "a"))
            else:
                # A new block ends an open paragraph, and list items each other.
                place = stack[-1][2]
                if stack[place][0] in (("p", "li") if tag == "li" else ("p",)):
                    close_from(place)
                around = stack[-1][1]
                elements.append(_element(tag, match.group(4), around, elements[around].inside))
                elements[-1].headings = int(tag == "h1")
                stack.append((tag, len(elements) - 1, len(stack), stack[-1][3]))
            count[tag] += 1
    parts.append(page[at:])
    close_block()
    return elements, blocks


def _kept_elements(elements: list[Element], blocks: list[Block]) -> list[int]:
    """For each element 2 in an article, 1 elsewhere, 0 in furniture.

    Furniture that holds the article is a container like others: a form around
    the page, say.  Without an article the main heading takes its place, and
    without both the larger part of the text outside links.
    """
    for block in blocks:
        elements[block.parent].letters += len(block.text) - block.linked
    for element in elements:
        element.articles = int(element.article)
    for element in reversed(elements[1:]):
        above = elements[element.parent]
        above.letters += element.letters
        if not element.silent:
            above.articles += element.articles
            above.headings += element.headings
    page = elements[0]
    kept = [1]
    for element in elements[1:]:
        holds = element.articles if page.articles else element.headings if page.headings \
            else element.roomy and 2 * element.letters > page.letters
        above = kept[element.parent]
        if not above or element.silent or (element.furniture and not holds):
            kept.append(0)
        else:
            kept.append(2 if above == 2 or (element.inside and not element.furniture) else 1)
    return kept


def content_side(worth: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The cheapest labelling: True for content.

    A block called content pays its negative worth, one called boilerplate its
    positive worth, and an edge pays when its ends differ.
    """
    if all(w >= 0 for w in worth) or all(w < 0 for w in worth):
        return [w >= 0 for w in worth]
    give, take = [max(w, 0.0) for w in worth], [max(-w, 0.0) for w in worth]
    room: list[dict[int, float]] = [{} for _ in worth]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    # Each boilerplate block draws from the nearest content that can still reach
    # it.  When none can, none can reach the blocks on the way either, so they
    # are settled and never searched again.
    settled = [False] * len(worth)
    for end in range(len(worth)):
        while take[end] > 1e-9 and not settled[end]:
            onward, queue, source = {end: -1}, deque([end]), -1
            while queue:
                node = queue.popleft()
                if give[node] > 1e-9:
                    source = node
                    break
                for other in room[node]:
                    if room[other][node] > 1e-9 and other not in onward and not settled[other]:
                        onward[other] = node
                        queue.append(other)
            if source < 0:
                for node in onward:
                    settled[node] = True
                break
            path = [source]
            while onward[path[-1]] >= 0:
                path.append(onward[path[-1]])
            steps = list(zip(path, path[1:], strict=False))
            flow = min([give[source], take[end], *(room[a][b] for a, b in steps)])
            give[source] -= flow
            take[end] -= flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    content = [g > 1e-9 for g in give]
    queue = deque(n for n, c in enumerate(content) if c)
    while queue:
        node = queue.popleft()
        for other, free in room[node].items():
            if free > 1e-9 and not content[other]:
                content[other] = True
                queue.append(other)
    return content


def page_text(page: str) -> str:
    """Content blocks of one page, one to a line.

    Where no block looks like content, all that is not furniture counts as such.
    """
    elements, blocks = read_page(page)
    kept = _kept_elements(elements, blocks)
    blocks = [b for b in blocks if kept[b.parent]]
    worth = [(3.0 if kept[b.parent] == 2 else 0.0) - 0.5 + min((len(b.text) - b.linked) / 80, 4.5)
             - 4.0 * b.linked / len(b.text) for b in blocks]
    edges = [(n, n + 1, NEIGHBOUR) for n in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for n, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], n, SAME_PARENT))
        last[block.parent] = n
    labels = content_side(worth, edges)
    if not any(labels):
        labels = [b.linked < len(b.text) for b in blocks]
    return "\n".join(b.text for b, content in zip(blocks, labels, strict=True) if content)


def main_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages' other columns with ``text`` in place of the html.

    Null and empty pages, and pages of furniture only, give an empty text; an
    input column named text is replaced; repeated rows come back as they are;
    an empty table gives no rows.
    """
    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(page_text)

    return pages.withColumn("text", extract(F.coalesce(F.col(html_col), F.lit("")))) \
        .drop(*({html_col} - {"text"}))

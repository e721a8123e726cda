"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered where links hold much of them. The
element whose children have the largest sum of densities holds the main text. The smallest
density on the way from it up to the body is the threshold: what hangs beside that way and is at
least as dense belongs to the text too, the rest (link lists, stray captions) does not.

Elements that are never main text are left out before any counting: by their tag, their role, or a
class or id that names such a part and nothing else ("share-buttons", but not "share-price"). Wrappers
that hold an article, a main element or a level-one heading stay.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
CLOSED_BY_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NEVER_TEXT = frozenset("head script style noscript template nav footer aside button select textarea "
                       "iframe svg object dialog menu canvas audio video title".split())
PAGE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert "
                       "alertdialog menu menubar form".split())
PAGE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored sponsors promo promotion "
    "banner sidebar aside menu nav navbar navigation breadcrumb breadcrumbs footer header masthead topbar "
    "cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe "
    "subscription signup login share sharing social comment comments reply replies disqus respond related "
    "recommended widget form search pagination pager copyright disclaimer hidden".split())
#: Words that say how or where a part is shown, not what it is about.
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box btn btns button buttons center col column container content count counts cta "
    "fixed float global group header icon icons inner item items label left link links list main middle message "
    "mobile outer page panel part placeholder post posts right row section site slot small space sticky stories "
    "strip tab tabs text thread title tools top unit units view widget wrap wrapper zone".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CONTENT_MARKS = frozenset(("article", "main", "h1"))


class _Tree(HTMLParser):
    """Elements in page order: tag, parent, whether left out, own pieces of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hinted = ["#page"], [-1], [False]
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]

    def handle_starttag(self, tag, attrs):
        stack = self.open
        if tag in CLOSED_BY_LIKE:
            like, keep = CLOSED_BY_LIKE[tag], {"ul", "ol", "dl", "table", "tbody", "thead", "select"}
            for depth in range(len(stack) - 1, 0, -1):
                name = self.tags[stack[depth]]
                if name in keep:
                    break
                if name in like:
                    del stack[depth:]
                    break
        elif tag not in INLINE and tag not in VOID:
            for depth in range(len(stack) - 1, 0, -1):
                name = self.tags[stack[depth]]
                if name == "p":
                    del stack[depth:]
                    break
                if name not in INLINE:
                    break
        self.tags.append(tag)
        self.parents.append(stack[-1])
        self.hinted.append(tag not in ("html", "body", "article", "main") and (tag == "form" or _hinted(attrs)))
        if tag == "wbr":  # a place where a word may break, not a space
            return
        if tag in VOID:
            self.pieces.append((len(self.tags) - 1, " "))
        else:
            stack.append(len(self.tags) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                del self.open[depth:]
                return

    def handle_data(self, data):
        self.pieces.append((self.open[-1], data))


def _names_page_part(token: str) -> bool:
    words = {w.lower() for w in WORDS.findall(token)}
    return not words.isdisjoint(PAGE_WORDS) and words <= PAGE_WORDS | LAYOUT_WORDS


def _hinted(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name in ("class", "id") and value:
            if any(_names_page_part(token) for token in value.split()):
                return True
        elif name == "hidden" or name == "role" and value in PAGE_ROLES or name == "aria-hidden" and value == "true":
            return True
        elif name == "style" and value and "display:none" in value.replace(" ", "").lower():
            return True
    return False


def main_text(html: str | None) -> str:
    """The main text of a page, empty if there is none.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by one space in page order. Nothing is cut. A null or empty page has no text.
    """
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    tags, parents = tree.tags, tree.parents
    n = len(tags)
    marked, out = [False] * n, [False] * n
    article, linked, block = [0] * n, [False] * n, list(range(n))
    for i in range(n - 1, 0, -1):
        if marked[i] or tags[i] in CONTENT_MARKS:
            marked[parents[i]] = True
    for i in range(1, n):
        p, tag = parents[i], tags[i]
        article[i] = article[p] or (i if tag in ("article", "main") else 0)
        linked[i] = linked[p] or tag == "a"
        block[i] = block[p] if tag in INLINE else i
        out[i] = (out[p] or tag in NEVER_TEXT or tag == "header" and not article[i]
                  or tree.hinted[i] and not marked[i] and tag not in CONTENT_MARKS)

    own = [[0, 1, 0, 0] for _ in range(n)]  # characters, tags, characters in links, links
    for i in range(1, n):
        if not out[i] and tags[i] in INLINE:
            own[block[i]][1] += 1
            own[block[i]][3] += tags[i] == "a"
    for i, text in tree.pieces:
        if not out[i]:
            own[block[i]][0] += len(text.strip())
            own[block[i]][2] += len(text.strip()) * linked[i]
    total = [list(x) for x in own]
    for i in range(n - 1, 0, -1):
        if not out[i] and block[i] == i:
            up = total[block[parents[i]]]
            up[:] = [x + y for x, y in zip(up, total[i])]
    if not total[0][0]:
        return ""
    share = total[0][2] / total[0][0]
    density = [0.0 if out[i] or block[i] != i else _density(*total[i], share) for i in range(n)]
    sums = [0.0 if out[i] or block[i] != i else _density(*own[i], share) for i in range(n)]
    for i in range(1, n):
        if block[i] == i:
            sums[block[parents[i]]] += density[i]
    best = max(range(n), key=lambda i: (sums[i], -i))
    best = article[best] or best

    way, i = {0}, best
    while i > 0:
        way.add(i)
        i = parents[i]
    threshold = min(density[i] for i in way if block[i] == i)
    kept = [False] * n
    for i in range(n):
        p = parents[i]
        kept[i] = not out[i] and (i == best or p >= 0 and kept[p]
                                  or i not in way and block[i] == i and density[i] >= threshold and p in way)
    return _joined(tree.pieces, block, kept)


def _density(chars: int, tags: int, link_chars: int, links: int, page_share: float) -> float:
    """Characters per tag, scaled by how few of the characters and tags are links."""
    if not chars:
        return 0.0
    linked, links = max(link_chars, 1), max(links, 1)
    base = math.log(chars / max(chars - link_chars, 1) * linked + page_share * chars + math.e)
    return chars / tags * max(0.0, math.log(chars / linked * max(tags / links, 1) + 1e-9) / math.log(base))


def _joined(pieces: list[tuple[int, str]], block: list[int], kept: list[bool]) -> str:
    parts, last = [], -1
    for i, text in pieces:
        if kept[i]:
            if block[i] != last:
                parts.append(" ")
                last = block[i]
            parts.append(text)
    return " ".join("".join(parts).split())


def main_text_column(html: Column) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(html)

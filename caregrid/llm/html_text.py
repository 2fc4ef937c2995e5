"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered the
more of them are links.  The element whose children have the largest sum of
densities holds the article; the thinnest element on the way from there to the
body sets the threshold for further parts beside it.  Tags only ever add text:
all of an <article> or <main> around the densest part belongs to it, and so does
every other <article> that is not mostly links.  On a page without them,
headings, paragraphs, list items and table rows on the way to the body belong to
the article however short they are, as does a block of text below its headline.

Comments, notices, adverts, menus and footers are always left out, even if they
are all that the page says.  A form, or an element with the name of a layout box
such as "sidebar" or "widget", is left out unless it holds the densest text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from caregrid.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section
    summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is not shown as text of the page.
UNREAD = frozenset("""applet audio button canvas datalist dialog embed frame frameset iframe input math noscript object
    script select style svg template textarea title video""".split())
#: Elements that stand beside the article.
ASIDE = frozenset("aside footer form menu nav".split())
#: Elements whose text belongs to an article of which they are a direct part.
PARTS = frozenset("""blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre section table tbody td
    tfoot th thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in a class or id that mark an element as something beside the article.
NEVER_READ = r"""ads?|advert\w*|sponsor(?:ed|s|ship)?|promo\w*|cookies?\w*|consent|gdpr|notices?|notification|alert|disclaimer|
    breadcrumbs?|comment(?!ar[iy]|ator)\w*|disqus|replies|respond|share|sharing|social|related|recommend\w*|newsletter|
    sign-?up|paginat\w*|pager|skip-?link"""
#: Words for layout boxes, which may also be wrapped around the article.
BOXES = r"""banner|side-?bar|menu|nav|navbar|navigation|footer|masthead|(?:site|page|top|main|global)[-_]?header|
    subscribe\w*|login|popup|pop-?up|modal|overlay|widget|toolbar"""
NEVER_READ_NAMES, ASIDE_NAMES = (
    re.compile(rf"(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!no[-_])(?:{words})(?![a-z])", re.I | re.X)
    for words in (NEVER_READ, f"{NEVER_READ}|{BOXES}"))
#: An element that is closed when one of these starts inside the same parent.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
             "td": {"td", "th", "tr", "tbody"}, "th": {"td", "th", "tr", "tbody"}, "option": {"option"}, "p": BLOCK}
#: For each tag the elements that its start closes.
CLOSES = {tag: [t for t, closers in CLOSED_BY.items() if tag in closers] for tag in {*BLOCK, "option"}}
SCOPE = frozenset("article aside blockquote body details div dl footer form header html main nav ol section table td th ul".split())


class Page(HTMLParser):
    """Element tree of a page in document order, with text sizes per element.

    Elements are numbered as they start; those below element ``i`` have the
    numbers up to ``last[i]``.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.last = ["html"], [0], [0]
        self.own_chars, self.own_links, self.is_link = [0], [0], [False]
        self.open, self.skipped = [0], 0
        self.asides: dict[int, set[str]] = {}
        self.never_read: set[int] = set()
        self.n_open: Counter[str] = Counter()
        self.pieces: list[tuple[int, str | None]] = []
        self.feed(html)
        self.close()
        self.close_to(0)
        self.last[0] = len(self.tag) - 1

    def close_to(self, depth: int) -> None:
        """Close open elements until ``depth`` of them, at least the root, are left."""
        while len(self.open) > max(depth, 1):
            node = self.open.pop()
            self.n_open[self.tag[node]] -= 1
            self.last[node] = len(self.tag) - 1
            if self.tag[node] in BLOCK:
                self.pieces.append((node, None))
            if node == self.skipped:
                self.skipped = 0

    def parse_html_declaration(self, i: int) -> int:
        """Skip ``<![...>`` whatever it holds; the parser accepts known section names only."""
        try:
            return super().parse_html_declaration(i)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment without an end takes up the rest of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def classify(self, node: int, tag: str, attrs: list) -> None:
        """Skip an element that is not shown; note one marked as an aside, with the names that mark it."""
        if tag in UNREAD:
            self.skipped = node
            return
        named = {} if tag in ("html", "body", "main") else {k: v or "" for k, v in attrs}
        if ("hidden" in named or named.get("aria-hidden") == "true"
                or "display:none" in named.get("style", "").replace(" ", "").lower()):
            self.skipped = node
            return
        names = f"{named.get('class', '')} {named.get('id', '')}"
        if ASIDE_NAMES.search(names):
            self.asides[node] = {name for name in names.split() if ASIDE_NAMES.search(name)}
            if tag in ASIDE - {"form"} or NEVER_READ_NAMES.search(names):
                self.never_read.add(node)
        elif (tag in ASIDE or tag == "header" and not (self.n_open["article"] or self.n_open["main"])
              or named.get("role", "").lower() in ASIDE_ROLES):
            self.asides[node] = set()
            if tag != "form" and named.get("role", "").lower() != "form":
                self.never_read.add(node)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if not self.skipped:
                self.pieces.append((self.open[-1], None if tag == "hr" else " " if tag == "br" else ""))
            return
        closable = any(self.n_open[t] for t in CLOSES.get(tag, ()))
        for depth in range(len(self.open) - 1 if closable else 0, 0, -1):
            around = self.tag[self.open[depth]]
            if tag in CLOSED_BY.get(around, ()):
                self.close_to(depth)
                break
            if around in SCOPE:
                break
        if tag == "main":  # what is around it cannot be a comment or a notice
            self.never_read.difference_update(self.open)
        node = len(self.tag)
        self.tag.append(tag)
        self.parent.append(self.open[-1])
        self.last.append(node)
        self.own_chars.append(0)
        self.own_links.append(0)
        self.is_link.append(tag == "a" or self.is_link[self.open[-1]])
        if tag in BLOCK:
            self.pieces.append((node, None))
        self.open.append(node)
        self.n_open[tag] += 1
        if not self.skipped:
            self.classify(node, tag, attrs)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1 if self.n_open[tag] else 0, 0, -1):
            around = self.tag[self.open[depth]]
            if around == tag:
                return self.close_to(depth)
            if around in SCOPE and tag not in SCOPE:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if self.skipped:
            return
        node = self.open[-1]
        self.pieces.append((node, data))
        size = len(data) - data.count(" ")
        self.own_chars[node] += size
        if self.is_link[node]:
            self.own_links[node] += size

    def left_out(self, opened: set[int]) -> bytearray:
        """1 for every element inside an aside that is not ``opened``."""
        out = bytearray(len(self.tag))
        for node in self.asides.keys() - opened:
            out[node] = 1
        for node in range(1, len(out)):
            out[node] |= out[self.parent[node]]
        return out

    def wrappers(self) -> set[int]:
        """Forms and boxes around the densest text of the page, and those that share a marking name with them."""
        boxes = self.asides.keys() - self.never_read
        if not boxes:
            return set()
        _, total, chars, _ = self.densities(self.left_out(boxes))
        node = tip = max(range(len(total)), key=total.__getitem__)
        path = {node}
        while node:
            node = self.parent[node]
            path.add(node)
        for node in range(tip + 1, self.last[tip] + 1):  # down to where most of the text stands
            if self.parent[node] == tip and 2 * chars[node] > chars[tip]:
                tip = node
                path.add(node)
        opened = path & boxes
        names = set().union(*(self.asides[n] for n in opened))
        return opened | {n for n in boxes if self.asides[n] & names}

    def densities(self, left_out: bytearray) -> tuple[list[float], list[float], list[int], list[int]]:
        """Composite density of every element, the sum of its children's, its characters and those in links."""
        n = len(self.tag)
        chars, links = ([0 if out else size for size, out in zip(own, left_out)] for own in (self.own_chars, self.own_links))
        tags, link_tags = [1] * n, [int(x) for x in self.is_link]
        for i in range(n - 1, 0, -1):
            up = self.parent[i]
            chars[up] += chars[i]
            links[up] += links[i]
            tags[up] += tags[i]
            link_tags[up] += link_tags[i]
        density, total = [0.0] * n, [0.0] * n
        page_links = links[0] / max(chars[0], 1)
        for i in range(n - 1, -1, -1):
            if chars[i]:
                base = log(chars[i] / max(chars[i] - links[i], 1) * links[i] + page_links * chars[i] + e)
                ratio = chars[i] / max(links[i], 1) * tags[i] / max(link_tags[i], 1)
                density[i] = chars[i] / tags[i] * max(log(max(ratio, 1)) / max(log(base), 1), 0)
            if i:
                total[self.parent[i]] += density[i]
        return density, total, chars, links

    def article(self, left_out: bytearray) -> list[tuple[int, int]]:
        """Ranges of element numbers that hold the main text."""
        density, total, chars, links = self.densities(left_out)
        best = max(range(len(total)), key=total.__getitem__)
        if not total[best]:
            return [(0, self.last[0])]
        path = [best]
        while path[-1]:
            path.append(self.parent[path[-1]])
        least = min(density[n] for n in path if n or len(path) == 1)
        whole = max((i for i, n in enumerate(path) if self.tag[n] in ("article", "main")), default=0)
        on_path, above = set(path), set(path[whole + 1:])
        beside = [n for n in range(1, len(total)) if n not in on_path and density[n]
                  and (self.parent[n] in above and density[n] >= least or self.tag[n] == "article" and 2 * links[n] <= chars[n])]
        if self.tag[path[whole]] not in ("article", "main"):
            beside += self.parts_beside(path, least, chars, links)
        return [(n, self.last[n]) if n not in above else (n, n) for n in (path[whole], *beside)]

    def parts_beside(self, path: list[int], least: float, chars: list[int], links: list[int]) -> list[int]:
        """Parts of the article that stand beside the way from its densest element, ``path[0]``, to the body.

        An element of ``path`` itself stands for the text directly inside it.
        """
        step = {up: node for node, up in zip(path, path[1:])}
        holds_part = bytearray(len(chars))
        for n in range(len(chars) - 1, 0, -1):
            holds_part[n] |= self.tag[n] in PARTS and chars[n] > 0
            holds_part[self.parent[n]] |= holds_part[n]
        own = {n: self.own_chars[n] - self.own_links[n] for n in step if chars[n]}
        loose = {n for n, size in own.items() if size and size * log(size) >= least}  # as if it stood in an element
        found, headed = list(loose), set()
        for n in range(1, len(chars)):
            up = self.parent[n]
            if up not in step or n in step or n == path[0] or not chars[n]:
                continue
            below_headline = up in headed and (n < step[up] or self.tag[up] not in ("html", "body"))
            if self.tag[n] not in BLOCK and up in loose or 2 * links[n] <= chars[n] and (holds_part[n] or below_headline):
                found.append(n)
            if self.tag[n] in HEADINGS:
                headed.add(up)
        return found

    def text(self) -> str:
        """The article's blocks, one per line."""
        inside, blocks, run = bytearray(len(self.tag)), [], []
        opened = self.wrappers()
        for left_out in [self.left_out(set()), *([self.left_out(opened)] if opened else [])]:
            done = 0
            for first, last in sorted(self.article(left_out)):
                for node in range(max(first, done), last + 1):
                    inside[node] |= not left_out[node]
                done = max(done, last + 1)
        for node, piece in [*self.pieces, (0, None)]:
            if piece is None:
                if run and (block := " ".join("".join(run).split())):
                    blocks.append(block)
                run = []
            elif inside[node]:
                run.append(piece)
        return "\n".join(blocks)


def page_text(html: str | None) -> str:
    """Main text of one page; empty for a null or blank page or one without an article."""
    return Page(html).text() if html else ""


def main_text(spark, html: Column) -> Column:
    """Main text of an HTML column; see :func:`page_text`."""
    ship_package(spark)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([page_text(p) for p in pages], dtype=object)

    return extract(html)

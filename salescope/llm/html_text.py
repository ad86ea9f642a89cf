"""Extract the main text of web pages.

A streaming parser turns a page into lines, one for each block of text, with the number of
tags each line took.  Lines of running text have many characters for each tag; menus and
link lists have few.  The ratios are smoothed over neighbouring lines and split into two
clusters; lines of the upper cluster are running text, and the page regions around them are the
content.  Articles and main elements with running text are taken whole.  On a page without them
the content is the region around all running text with everything that stands beside it, such as
headings and short sections, but for lists of links.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import in_small_batches

# Elements that start a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
SKIPPED = frozenset(
    "applet aside audio button canvas datalist dialog footer form head iframe math menu nav noscript object script select "
    "style svg template textarea title video".split()
)
REGIONS = frozenset("article body div main section table".split())
# Words in a class, id or role that mark an element as something other than main text.
BESIDE = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promoted related replies respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# Those of them that name a part of the text itself inside an article or main element.
OWN_PARTS = frozenset("banner header masthead".split())
# Elements that are never left out for their class, id or role, nor is what stands around the main ones.
PAGE = frozenset("html body main article".split())
LARGE = 0.75  # share of a page's running text from which a marked element may be the main text
# Weights of the lines two before to two after, by the normal curve.
KERNEL = (0.0545, 0.2442, 0.4026, 0.2442, 0.0545)


class _Open(NamedTuple):
    """An open element."""

    tag: str
    never: bool  # never main text
    skipped: bool
    region: int
    mark: int  # number of the nearest marked element


class _Page(HTMLParser):
    """Collects lines as [text pieces, tags, characters outside links, region, top heading].

    Elements are numbered as they begin.  Those marked by a class, id or role as something
    other than main text are skipped, except the numbers in ``wanted``.
    """

    def __init__(self, wanted: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[list] = []
        self.open = [_Open("", False, False, 0, 0)]
        # The place of each open block in ``open``, with the inline elements open directly in it.
        self.blocks: list[tuple[int, Counter]] = [(0, Counter())]
        self.open_blocks: Counter = Counter()
        self.around: dict[int, int] = {}  # the region around each region
        self.main_regions: set[int] = set()
        self.fresh = True
        self.tags = self.links = self.regions = self.begun = 0
        self.wanted = wanted
        # By number, the next marked element around it and the characters outside links in it alone.
        self.marked: dict[int, list[int]] = {0: [0, 0]}
        self.around_main: set[int] = set()
        self.has_main = self.has_article = False

    def updatepos(self, i: int, j: int) -> int:
        """Line and column numbers are not needed."""
        return j

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.fresh = True
            self._close("p")
            if tag == "body":
                self._close("head")
        if tag in VOID:
            if tag == "br" and not self.fresh:
                self.lines[-1][0].append(" ")
            return
        self.begun += 1
        _, never, skipped, region, mark = self.open[-1]
        if not never:
            inside = self.open_blocks["article"] + self.open_blocks["main"] > 0
            never = tag in SKIPPED or (tag == "header" and not inside)
            if tag == "main" or (tag == "article" and not self.has_article):
                self._hold_main(tag, mark)
            elif not never and tag not in PAGE and any(_marks_beside(k, v, inside) for k, v in attrs):
                self.marked[self.begun] = [mark, 0]
                mark = self.begun
                skipped |= mark not in self.wanted
            skipped |= never
            if tag in REGIONS and not inside:
                self.regions += 1
                self.around[self.regions] = region
                region = self.regions
                if tag in ("article", "main"):
                    self.main_regions.add(region)
        self.links += tag == "a"
        if tag in BLOCKS:
            self.blocks.append((len(self.open), Counter()))
            self.open_blocks[tag] += 1
        else:
            self.blocks[-1][1][tag] += 1
        self.open.append(_Open(tag, never, skipped, region, mark))

    def _hold_main(self, tag: str, mark: int) -> None:
        """Note that the marked elements around a main element hold it.

        Only the first article counts: later ones in marked elements are comments or other stories.
        """
        self.has_main = True
        self.has_article |= tag == "article"
        while mark and mark not in self.around_main:
            self.around_main.add(mark)
            mark = self.marked[mark][0]

    def misjudged(self) -> frozenset[int]:
        """Marked elements that hold the main element or, on a page without one, most of the running text."""
        if self.has_main:
            return frozenset(self.around_main)
        held = {number: chars for number, (_, chars) in self.marked.items()}
        for number in sorted(held, reverse=True)[:-1]:
            held[self.marked[number][0]] += held[number]
        return frozenset(number for number, chars in held.items() if number and chars >= LARGE * held[0] > 0)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        self.fresh |= tag in BLOCKS
        self._close(tag)

    def _close(self, tag: str) -> None:
        """End the innermost open ``tag`` and all in it, if there is one within reach.

        The end of an inline element or a paragraph does not reach out of the innermost block.
        Only elements that are removed are looked at, so unclosed tags cost no time.
        """
        at, inline = self.blocks[-1]
        within = self.open[at].tag == "p" if tag == "p" else self.open_blocks[tag] if tag in BLOCKS else inline[tag]
        while within:
            ended = self.open.pop().tag
            self.links -= ended == "a"
            if ended in BLOCKS:
                self.blocks.pop()
                self.open_blocks[ended] -= 1
            else:
                self.blocks[-1][1][ended] -= 1
            within = ended != tag

    def handle_data(self, data: str) -> None:
        _, never, skipped, region, mark = self.open[-1]
        if not never and not self.links:
            self.marked[mark][1] += len(data.strip())
        if skipped:
            return
        if self.fresh:
            if data.isspace():
                return
            self.lines.append([[], 1, 0, region, self.open_blocks["h1"] > 0])
            self.fresh, self.tags = False, 0
        line = self.lines[-1]
        line[0].append(data)
        line[1] += self.tags
        line[2] += 0 if self.links else len(data)
        self.tags = 0


def _marks_beside(name: str, value: str | None, inside: bool) -> bool:
    if not value or name not in ("class", "id", "role"):
        return False
    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))
    return not BESIDE.isdisjoint(words - OWN_PARTS if inside else words)


def _read(html: str, wanted: frozenset[int] = frozenset()) -> _Page:
    page = _Page(wanted)
    page.feed(html)
    page.close()
    return page


def main_text(html: str | None) -> str:
    """The blocks of a page's main text, separated by an empty line; "" if there is none."""
    page = _read(html or "")
    if wanted := page.misjudged():
        page = _read(html or "", wanted)
    lines = [_Line(" ".join("".join(pieces).split()), *rest) for pieces, *rest in page.lines]
    lines = [line for line in lines if line.text]
    if not lines:
        return ""
    ratios = [line.chars / line.tags for line in lines]
    around = [0.0, 0.0, *ratios, 0.0, 0.0]
    smooth = [sum(w * r for w, r in zip(KERNEL, around[i : i + 5])) for i in range(len(lines))]
    cut = _between_clusters(smooth)
    running = {line.region for line, s in zip(lines, smooth) if s >= cut and line.chars}
    regions = running & page.main_regions or _beside(running, page, lines)
    return "\n\n".join(line.text for line in lines if line.region in regions or line.heading)


class _Line(NamedTuple):
    """A block of text."""

    text: str
    tags: int
    chars: int  # outside links
    region: int
    heading: bool  # in an h1


def _beside(running: set[int], page: _Page, lines: list[_Line]) -> set[int]:
    """The region around all ``running`` ones, with those beside it that are no lists of links."""
    # Regions are numbered as they begin, so the one around another has a smaller number.
    while len(running) > 1:
        last = max(running)
        running = running - {last} | {page.around[last]}
    within = {page.around.get(region, region) for region in running}
    text, outside = Counter(), Counter()
    for line in lines:
        text[line.region] += len(line.text)
        outside[line.region] += line.chars
    for region, around in page.around.items():
        if around in within:
            within.add(region)
    return {region for region in within if 2 * outside[region] >= text[region]}


def _between_clusters(values: list[float]) -> float:
    """The point midway between the means of the two clusters that the values form."""
    cut = sum(values) / len(values)
    for _ in range(20):
        lower, upper = [v for v in values if v < cut], [v for v in values if v >= cut]
        if not lower or not upper:
            break
        new = (sum(lower) / len(lower) + sum(upper) / len(upper)) / 2
        if new == cut:
            break
        cut = new
    return min(cut, max(values))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the column ``text`` in place of ``html``: the page's main text.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles, markup
    and reader comments are left out.  Character references are decoded and white space
    inside a block is one space.  Null and empty pages give an empty text, and damaged
    markup is read as far as it makes sense.  A column ``text`` of the input is replaced.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return in_small_batches(pages).withColumn("text", extract("html")).drop("html")

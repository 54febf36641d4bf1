"""The main text of a web page by its line-block distribution.

The page's markup is stripped into lines, one per block of text, and larger containers
are set apart by empty lines. Reader comments and links to related pages leave no lines,
nor do elements that declare themselves as menus, forms, adverts and so on. Only one that
holds most of the page's text, with the article in it, is a frame around the page, named
after its layout.

The text lengths in a window that slides over the lines surge where a body of text begins
and dive to nothing where it ends. The stretches between surge and dive that stand
directly in one article or main element belong together, whatever parts them. Of these and
of the stretches elsewhere, the one with the most text is kept, with any other that has at
least a third as much. What stands in the main element around the kept article stays too.
Where there is no article, so do titles, and other text between stretches that are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

WINDOW = 3
LEAST_SHARE = 1 / 3
#: The share of the page's text that a frame holds at least.
FRAME_SHARE = 3 / 4

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
#: Elements without text of the page go as a whole; one that closes itself is only its tag.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)(?=[\s/>])"
    rf"{_ATTRIBUTES}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_OTHER = re.compile(
    r"^(?:(?:site|page|top|global|main|bottom)[-_]?(?:header|footer|nav|menu|bar)|header|footer|banner|masthead|"
    r"nav|navbar|navigation|menu|breadcrumbs?|ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|side-?bar|aside|"
    r"complementary|contentinfo|widgets?|cookies?|consent|gdpr|notices?|alert|"
    r"newsletter|subscribe|signup|login|search|share|sharing|social|popup|modal|overlay|dialog|"
    r"disclaimer|copyright)(?:[-_].*)?$",
    re.I,
)
_REPLIES = re.compile(r"^(?:comments?|respond|replies|discussion|disqus|related|recommended)(?:[-_].*)?$", re.I)
_OTHER_TAGS = frozenset("nav header footer aside form button dialog menu".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data dfn em font i img ins del kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_PARTS = frozenset("article main body html nav header footer aside form".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_GROUPS = frozenset("div section table ul ol dl".split())


def _named(pattern: re.Pattern, attributes: str) -> bool:
    return any(pattern.match(name) for found in _NAMES.findall(attributes) for name in "".join(found).split())


@dataclass
class Line:
    """A line of text, empty between containers, and where it stands.

    ``plain`` is the length of its text outside links. ``article`` is the number of the
    innermost article or main element around it and ``region`` that of the innermost
    element that declares itself as something other than main text, 0 for none.
    """

    text: str
    plain: int
    article: int
    region: int
    heading: str


@dataclass
class Region:
    """What an article, a main element or an element other than main text holds, nested ones included."""

    parent: int
    tag: str = ""
    plain: int = 0
    articles: int = 0
    titles: int = 0


def page_lines(page: str) -> tuple[list[Line], list[Region], list[Region]]:
    """The page's lines, its articles and main elements, and the elements other than main text."""
    lines: list[Line] = []
    articles, regions = [Region(0)], [Region(0)]
    text: list[str] = []
    linked, plain, heading, at = 0, 0, "", 0
    opened: list[str] = []
    still_open: Counter[str] = Counter()
    around = [(0, 0)]
    skipped = None

    def end_line(gap: int) -> None:
        nonlocal plain, heading
        line = " ".join(unescape("".join(text)).split())
        text.clear()
        if line:
            plain = min(plain, len(line))
            lines.append(Line(line, plain, *around[-1], heading))
            regions[around[-1][1]].plain += plain
        plain, heading = 0, ""
        lines.extend(Line("", 0, *around[-1], "") for _ in range(gap))

    def add(part: str) -> None:
        nonlocal plain
        if skipped is None and part:
            text.append(part)
            plain += 0 if linked else len(part.strip())

    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        closing = bool(token[2])
        if skipped is None and tag not in _INLINE:
            end_line(WINDOW if tag in _PARTS else tag in _GROUPS)
        if tag in _EMPTY:
            continue
        if closing:
            if still_open[tag]:
                while (last := opened.pop()) != tag:
                    still_open[last] -= 1
                still_open[tag] -= 1
                del around[len(opened) + 1 :]
                if skipped is not None and len(opened) <= skipped:
                    skipped = None
        else:
            article, region = around[-1]
            if skipped is None and tag not in ("main", "body", "html"):
                other = tag != "article" and (tag in _OTHER_TAGS and not (tag == "header" and article) or _named(_OTHER, token[4]))
                if _named(_REPLIES, token[4]) or (other and tag in _INLINE):
                    skipped = len(opened)
                elif other:
                    regions.append(Region(region, tag))
                    region = len(regions) - 1
            if skipped is None and tag in ("article", "main"):
                articles.append(Region(article, tag))
                article = len(articles) - 1
                regions[region].articles += 1
            if skipped is None and tag in _HEADINGS:
                heading = tag
                regions[region].titles += tag == "h1"
            opened.append(tag)
            still_open[tag] += 1
            around.append((article, region))
        if tag == "a":
            linked = not closing
        elif tag not in _INLINE:
            linked = False
    add(page[at:])
    end_line(0)
    return lines, articles, regions


def _frames(regions: list[Region]) -> list[bool]:
    """Whether each region, and all around it, only frame the page. The first stands for the page itself."""
    outside = regions[0].plain
    for region in regions[:0:-1]:
        parent = regions[region.parent]
        parent.plain += region.plain
        parent.articles += region.articles
        parent.titles += region.titles
    page, frames = regions[0], [True]
    for region in regions[1:]:
        most = region.plain > 0 and region.plain >= FRAME_SHARE * page.plain and region.articles == page.articles
        frames.append(frames[region.parent] and most and (region.articles + region.titles > 0 or not outside))
    return frames


def main_text(page: str | None) -> str:
    """The main text of ``page``: its blocks in order, joined by spaces; empty if there is none."""
    lines, articles, regions = page_lines(page or "")
    frames = _frames(regions)
    lines = [line for line in lines if frames[line.region]]
    if not lines:
        return ""
    blocks = np.convolve(np.array([len(line.text) for line in lines]), np.ones(WINDOW))[WINDOW - 1 :] > 0
    surges = np.flatnonzero(blocks & ~np.concatenate(([False], blocks[:-1])))
    dives = np.flatnonzero(blocks & ~np.concatenate((blocks[1:], [False]))) + 1
    stretches = [lines[a:b] for a, b in zip(surges, dives)]
    # A stretch ends with a line of text, which tells the article; outside of any, it stands for itself.
    owners = [stretch[-1].article or -b for stretch, b in zip(stretches, dives)]
    masses: Counter[int] = Counter()
    for owner, stretch in zip(owners, stretches):
        masses[owner] += sum(line.plain for line in stretch)
    best = max(masses, key=masses.__getitem__, default=0)
    if not masses[best]:
        return ""
    stay = {owner for owner, mass in masses.items() if mass >= LEAST_SHARE * masses[best]}
    if best > 0:
        around = articles[best].parent
        while around:
            stay |= {around} if articles[around].tag == "main" else set()
            around = articles[around].parent
    else:
        first, last = (pick(k for k, owner in enumerate(owners) if owner in stay) for pick in (min, max))
        for k, (owner, stretch) in enumerate(zip(owners, stretches)):
            headings = {line.heading for line in stretch} - {""}
            prose = 2 * masses[owner] >= sum(len(line.text) for line in stretch)
            if "h1" in headings or (prose and (headings or first < k < last)):
                stay.add(owner)
    return " ".join(line.text for owner, stretch in zip(owners, stretches) if owner in stay for line in stretch if line.text)


def extracted(html: Column) -> Column:
    """The main text of each page; nulls give empty texts."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html.cast("string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))

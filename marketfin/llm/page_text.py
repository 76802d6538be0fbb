"""The main text of web pages.

Pages are told from their site by page differencing.  A page is split into
blocks (paragraphs, headings, list items and the like), the pages of a host are
sorted by URL path, and every page is aligned with its nearest neighbour by
longest common subsequence: blocks that both have are the site's own.

Markup corrects what a comparison cannot know.  Menus, footers, forms, adverts
and so on go even if they differ from page to page, and so does all text beside
an ``article`` or ``main`` element.  Its paragraphs and headings stay even if
another page quotes them.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfin.llm.shared import ordered_parts
from marketfin.llm.url_filter import reversed_host, url_host, url_path

TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>"'<]*+)|!--|[!?])""")
MARK = re.compile("[\"'>]")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title noscript iframe template svg".split())
MAIN = {"article", "main"}
WHOLE = {"html", "body"}
#: Elements that may hold anything: text right at their start may be a notice as well as a paragraph.
BOXES = {"div", "section"}
#: Elements, and whole names in class, id or role, whose text is not the page's own.
APART = set("nav header footer aside form menu dialog button select head".split())
APART_NAMES = set("ad ads advert advertisement sponsored promo banner cookie cookies consent notice popup modal newsletter nav "
                  "navigation menu breadcrumb breadcrumbs sidebar footer comment comments share social related "
                  "ad-slot ad-container ad-banner cookie-banner cookie-notice cookie-consent newsletter-signup site-nav main-nav nav-menu "
                  "main-menu site-footer page-footer comment-list comments-area share-buttons social-share social-links related-posts "
                  "related-articles adsbygoogle".split())
#: Boxes of comments and adverts are often named with one of these words behind.
APART_NAMES |= {f"{kind}-{box}" for kind in ("ad", "ads", "advert", "comment", "comments", "user-comments", "reader-comments")
                for box in ("area", "block", "box", "container", "form", "list", "section", "slot", "thread", "unit", "wrapper")}
APART_NAMES |= {"user-comments", "reader-comments"}


class Markup:
    """Finds tags, comments and declarations from left to right, in time that grows with the page.

    Attributes may hold ``>`` in quotes, and a tag that never ends is text.  ``dead``
    holds the quotes from which no tag ends, so a broken one is followed once and
    not again for every ``<`` before it."""

    def __init__(self, page: str):
        self.page, self.last, self.dead = page, page.rfind(">"), set()
        self.near = (0, -1)  # a place, and the next quote or ">" from there

    def _mark(self, at: int) -> int:
        if not self.near[0] <= at <= self.near[1]:
            found = MARK.search(self.page, at)
            self.near = at, found.start() if found else len(self.page)
        return self.near[1]

    def _tag_end(self, at: int) -> int:
        """The place after the tag's ``>``, or 0."""
        passed = []
        while (mark := self._mark(at)) < len(self.page) and mark not in self.dead:
            if self.page[mark] == ">":
                return mark + 1
            passed.append(mark)
            at = self.page.find(self.page[mark], mark + 1) + 1
            if not at:
                break
        self.dead.update(passed)
        return 0

    def next(self, at: int) -> tuple[int, int, str, str, str] | None:
        """The first one from ``at``: its start and end, ``/`` if it closes, name and attributes."""
        while (found := TAG.search(self.page, at)) and found.start() < self.last:
            start, at = found.start(), found.end()
            if self.page.startswith("<!--", start):
                end = self.page.find("-->", at)
                return start, end + 3 if end >= 0 else len(self.page), "", "", ""
            if found.group(2) is None:
                return start, self.page.find(">", at) + 1, "", "", ""
            if end := self._tag_end(at):
                return start, end, found.group(1), found.group(2).lower(), self.page[at:end - 1]
        return None


#: What markup says of a block: it goes, the comparison with other pages decides, or it stays.
GOES, COMPARED, STAYS = range(3)


def page_blocks(page: str | None) -> tuple[list[str], list[str]]:
    """The blocks inside an article, and those of the page that no element explains."""
    blocks = zoned_blocks(page)
    return [text for text, zone, _ in blocks if zone == article_zone(blocks)], [text for text, zone, _ in blocks if zone == "open"]


def article_zone(blocks: list[tuple[str, str, bool]]) -> str | None:
    """The zone that holds the page's article.

    An article in an element whose name sets it apart (a comment or teaser, or
    the page's own in an oddly named frame) counts if there is no other."""
    zones = {zone for _, zone, _ in blocks}
    return next((zone for zone in ("main", "framed") if zone in zones), None)


def marked_blocks(page: str | None) -> tuple[list[str], list[int]]:
    """All blocks of the page in order, and what markup says of each."""
    blocks = zoned_blocks(page)
    article = article_zone(blocks)
    return [text for text, _, _ in blocks], [
        GOES if zone != (article or "open") else COMPARED if boxed or not article else STAYS for _, zone, boxed in blocks]


def zoned_blocks(page: str | None) -> list[tuple[str, str, bool]]:
    """Each block's text, its zone (in an article: main or framed; explained by no element: open;
    else apart or named) and whether it stands right at the start of a box."""
    page = page or ""
    blocks: list[tuple[str, str, bool]] = []
    text: list[str] = []
    boxed = False
    stack: list[tuple[str, str]] = []  # open elements that set a zone, with the zone around them
    zone, at = "open", 0

    def end_block() -> None:
        if block := " ".join(html.unescape("".join(text)).split()):
            blocks.append((block, zone, boxed))
        text.clear()

    marks = Markup(page)
    while found := marks.next(at):
        start, end, closing, tag, rest = found
        text.append(page[at:start])
        at = end
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        end_block()
        boxed = not closing and tag in BOXES
        if closing:
            if any(tag == name for name, _ in stack):
                while True:
                    name, zone = stack.pop()
                    if name == tag:
                        break
        elif tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif tag not in VOID and not rest.endswith("/"):
            names = {w for m in NAMES.finditer(rest) for w in (m[1] or m[2] or m[3] or "").lower().replace("_", "-").split()}
            named = tag not in WHOLE and not names.isdisjoint(APART_NAMES)
            inside = zone
            if zone == "apart" or tag in APART and not (tag == "header" and zone in ("main", "framed")):
                inside = "apart"
            elif tag in MAIN:
                inside = "framed" if named or zone in ("named", "framed") else "main"
            elif named:
                inside = "named"
            if inside in ("apart", "named") or tag in MAIN or any(tag == name for name, _ in stack):
                stack.append((tag, zone))
                zone = inside
    cut = re.compile("<[!/?a-zA-Z]").search(page, max(at, marks.last + 1))  # a tag that the page's end cuts off
    text.append(page[at:cut.start() if cut else len(page)])
    end_block()
    return blocks


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Indexes in ``a`` of a longest common subsequence with ``b``.

    A row of the usual table is one number with a bit for each line of ``b``, so
    pages that repeat a line thousands of times (table cells) take no longer."""
    start = end = 0
    shortest = min(len(a), len(b))
    while start < shortest and a[start] == b[start]:
        start += 1
    while end < shortest - start and a[-1 - end] == b[-1 - end]:
        end += 1
    shared = {*range(start), *range(len(a) - end, len(a))}
    known = set(a[start:len(a) - end])
    places: dict[str, int] = defaultdict(int)
    width = 0
    for line in b[start:len(b) - end]:
        if line in known:
            places[line] |= 1 << width
            width += 1
    lines = [i for i in range(start, len(a) - end) if a[i] in places]
    full = (1 << width) - 1
    rows = [full]  # a cleared bit: the subsequence grows by one at this line of b
    for i in lines:
        hits = rows[-1] & places[a[i]]
        rows.append((rows[-1] + hits | rows[-1] - hits) & full)
    row, column = len(lines), width
    while row and column:
        if rows[row] >> column - 1 & 1:
            column -= 1
        else:
            row -= 1
            if rows[row] >> column - 1 & 1:
                shared.add(lines[row])
                column -= 1
    return shared


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per row of ``pages``: its id and URL, ``text`` and ``n_chars`` (code points).

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by ``\\n`` in page order.  Every page is compared with
    the neighbour (previous or next in path order, on the same host) whose path
    agrees longest; of two such neighbours, the previous.  Blocks that both have
    in the same order go, unless they are paragraphs, headings or the like of the
    page's article.  Of a page with an article only the article is kept, of any
    other all that is not marked as menu, advert and so on.  A page that would
    have no block of its own, such as a repeated row, keeps the shared ones.
    NULL and empty pages give an empty text; a NULL URL is a host of its own.
    """
    chosen = (pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.col(page).alias("page"))
              .withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url"))))
    placed = F.concat(reversed_host(F.col("host")), "path", F.lit(" "), F.hex(F.xxhash64("id")))
    places = chosen.select(placed.alias("place"))
    part, cuts = ordered_parts(places, "place")
    # The first and the last page of each part also go to the part beside it, for comparison only.
    firsts = set(cuts)
    lasts = {r["last"] for r in places.groupBy(part("place").alias("part")).agg(F.max("place").alias("last")).collect()}
    kind = chosen.schema["id"].dataType.simpleString()

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [marked_blocks(p) for p in batch["page"]]
            own = batch.drop(columns="page").assign(blocks=[b for b, _ in found], marks=[m for _, m in found], guest=False)
            yield own
            for ends, step in ((firsts, -1), (lasts, 1)):
                if len(end := own[own["place"].isin(ends)]):
                    yield end.assign(part=end["part"] + step, guest=True)

    blocks = (chosen.withColumn("place", placed).withColumn("part", part("place"))
              .select("id", "url", "host", "path", "place", "part", "page")
              .mapInPandas(split, f"id {kind}, url string, host string, path string, place string, part int, "
                                  "blocks array<string>, marks array<int>, guest boolean"))
    order = blocks.repartition("part").sortWithinPartitions("part", "place", "id")

    def difference(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        before, here, done = None, next(rows, None), []
        while here is not None:
            after = next(rows, None)
            if not here.guest:
                done.append((here.id, here.url, "\n".join(_own_blocks(before, here, after))))
            before, here = here, after
            if len(done) == 1000 or done and here is None:
                yield pd.DataFrame(done, columns=["id", "url", "text"])
                done = []

    return (order.mapInPandas(difference, f"id {kind}, url string, text string")
            .select(F.col("id").alias(page_id), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars")))


def _own_blocks(before, page, after) -> list[str]:
    """The blocks of ``page`` that its nearest neighbour does not have or that markup keeps."""
    blocks, marks = list(page.blocks), list(page.marks)
    near = [n for n in (before, after) if n is not None and (n.part, n.host) == (page.part, page.host)]
    partner = max(near, key=lambda n: len(os.path.commonprefix([n.path, page.path])), default=None)
    shared = common_lines(blocks, list(partner.blocks)) if partner else set()
    kept = [i for i, mark in enumerate(marks) if mark != GOES]
    if shared.issuperset(kept):
        return [blocks[i] for i in kept]
    return [blocks[i] for i in kept if marks[i] == STAYS or i not in shared]

"""Main text of web pages, chosen by tag-path ratios.

Text of one kind stands under one path of tags from the root of a page.  A
path's ratio tells how much unlinked text and how many punctuation marks its
blocks hold on average; menus and notices hold little of both.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.texts import per_text

#: Paths below this part of the main path's ratio are left out.
LEAST_RATIO = 0.25

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # Elements whose content is no markup.
    r"|<(?P<raw>script|style|title|textarea|iframe|noembed|noframes|xmp)\b[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+|[^<>]*)>"""
    r"|<[!?/][^<>]*>", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""(?<![^\s"'])(class|id|role|hidden|aria-hidden|style)(?=[\s=/]|\Z)"""
                       r"""(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،]")


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


#: Elements that start and end a block of text.
BLOCKS = _words("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup
    option p pre search section summary table tbody td tfoot th thead tr ul""")
HEADINGS = _words("h1 h2 h3 h4 h5 h6")
VOID = _words("area base br col embed hr img input link meta param source track wbr")
#: Elements that never hold an article's text.
DROPPED = _words("""aside audio button canvas datalist dialog footer form head menu nav noscript object search select
    svg template video""")
#: Names in class, id and role of menus, sidebars, notices, adverts, forms and reader comments.
DROPPED_NAMES = _words("""ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus
    footer form gdpr masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup
    promo promotion recommended related replies reply respond search share sharing sidebar social sponsor sponsored
    subscribe subscription toolbar topbar trending widget widgets""")
#: Before such a name they say what surrounds the article, as in "has-sidebar".
QUALIFIERS = _words("has is no not show with without")
#: What may hold an article and other things as well.
CONTAINERS = _words("article body div html main section")
#: An element that the start of another one ends, and what keeps it open.
ENDED_BY = {**{tag: (_words("p"), _words("button caption object table td th")) for tag in BLOCKS},
            "li": (_words("li"), _words("menu ol ul")), "dt": (_words("dd dt"), _words("dl")),
            "dd": (_words("dd dt"), _words("dl")), "tr": (_words("tr"), _words("table")),
            "td": (_words("td th"), _words("table tr")), "th": (_words("td th"), _words("table tr")),
            "body": (_words("head"), _words(""))}


class Element(NamedTuple):
    """An open element: ``path`` and ``unit`` (its container's path) are numbers of paths."""
    tag: str
    path: int
    unit: int
    dropped: bool
    article: bool


class Block(NamedTuple):
    text: str
    linked: int
    heading: bool
    place: Element


@lru_cache(maxsize=20_000)
def _described(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """The step that a tag adds to a path, whether its text is dropped, and whether it names a page header."""
    step, dropped, header = tag, tag in DROPPED, tag == "header"
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("hidden", "aria-hidden"):
            dropped |= value.lower() != "false"
        elif name == "style":
            dropped |= "display:none" in value.replace(" ", "").lower()
        else:
            if step == tag and value.split():
                step = f"{tag}.{value.split()[0].rstrip('0123456789')}"
            for label in value.split():
                words = [w.lower() for w in WORD.findall(label)]
                dropped |= bool(DROPPED_NAMES.intersection(words)) and not QUALIFIERS.intersection(words)
                header |= words in (["header"], ["site", "header"], ["page", "header"])
    return step, dropped and tag not in ("html", "body", "main", "article"), header


def _blocks(html: str) -> tuple[list[Block], list[int]]:
    """The blocks of text of a page outside dropped elements, and the parent of every path."""
    parents, numbers = [-1], {}
    stack = [Element("", 0, 0, False, False)]
    still_open = Counter()
    blocks: list[Block] = []
    pieces: list[str] = []
    linked = 0

    def finish():
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            place = next(e for e in reversed(stack) if e.tag in BLOCKS or not e.tag)
            blocks.append(Block(text, linked, place.tag in HEADINGS, place))
        pieces.clear()
        linked = 0

    def close(count: int):
        for element in stack[count:]:
            still_open[element.tag] -= 1
        del stack[count:]

    def ended(tags: frozenset, kept_by: frozenset) -> int | None:
        """How many elements stay open if the innermost one of ``tags`` ends."""
        if any(still_open[t] > 0 for t in tags):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in tags:
                    return i
                if stack[i].tag in kept_by:
                    return None
        return None

    position = 0
    for token in TOKEN.finditer(html):
        if token.start() > position and not stack[-1].dropped:
            text = unescape(html[position:token.start()])
            pieces.append(text)
            if still_open["a"] > 0:
                linked += len(text)
        position = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        block = tag in BLOCKS
        if block:
            finish()
        elif tag == "br":
            pieces.append(" ")
        if tag in VOID:
            continue
        if token["end"]:
            count = ended(frozenset((tag,)), frozenset() if block else BLOCKS)
            if count:
                close(count)
            continue
        if tag in ENDED_BY:
            for rule in {ENDED_BY[tag], ENDED_BY["p"]}:
                count = ended(*rule)
                if count:
                    close(count)
        step, dropped, header = _described(tag, token["attributes"].strip())
        above = stack[-1]
        if block:
            path = numbers.setdefault((above.path, step), len(parents))
            if path == len(parents):
                parents.append(above.path)
        else:
            path = above.path
        article = above.article or tag in ("article", "main")
        starts_unit = tag in ("article", "main") or (tag in CONTAINERS and not above.article)
        stack.append(Element(tag, path, path if starts_unit else above.unit,
                             above.dropped or dropped or (header and not above.article), article))
        still_open[tag] += 1
    if not stack[-1].dropped:
        pieces.append(unescape(html[position:]))
    finish()
    return blocks, parents


def _ratios(blocks: list[Block], key: str) -> dict[int, tuple[float, float]]:
    """Per path, the average unlinked text and punctuation of a block, fused, and the same for all its text."""
    sums = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        total = sums[getattr(b.place, key)]
        total[0] += 1
        total[1] += len(b.text) - min(b.linked, len(b.text))
        total[2] += len(PUNCTUATION.findall(b.text))
    return {path: (text / n * (1 + marks / n), text * (1 + marks / n)) for path, (n, text, marks) in sums.items()}


def main_text(html: str) -> str:
    """The article of a page, one line for each block; see ``extract_main_text``."""
    blocks, parents = _blocks(html)
    if any(b.place.article for b in blocks):
        blocks = [b for b in blocks if b.place.article]
    if not blocks:
        return ""
    own, around = _ratios(blocks, "path"), _ratios(blocks, "unit")
    main = max(around, key=lambda path: (around[path][1], -path))
    # A path is smoothed with its container, so short lines among long ones stay.
    text, links = Counter(), Counter()
    for b in blocks:
        text[b.place.path] += len(b.text)
        links[b.place.path] += b.linked
    kept = [(own[b.place.path][0] + around[b.place.unit][0]) / 2 >= LEAST_RATIO * around[main][0]
            and (b.place.article or 2 * links[b.place.path] < text[b.place.path]) for b in blocks]
    # A heading belongs to the text below it, which may stand in a container inside its own.
    below = None
    for i in range(len(blocks) - 1, -1, -1):
        place = blocks[i].place
        if not blocks[i].heading:
            below = place.unit if kept[i] else None
        elif below is not None and not kept[i]:
            unit = below
            while unit > place.unit:
                unit = parents[unit]
            kept[i] = unit == place.unit
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page's article.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out, by their tags and names.  Where a page marks its
    article or main part, only that part is judged.  Of the rest, paths of tags
    whose text and punctuation per block fall far below those of the main path
    are left out, too, and so are paths that mostly hold links.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a newline in the order of the page.  NULL or
    empty html gives the empty text.  Repeated rows stay; other columns are not
    read.
    """
    ids = F.struct("page_id", "url").alias("doc_id")
    found = per_text(pages.select(ids, F.col("html").alias("text")),
                     lambda texts: [(t, len(t)) for t in map(main_text, texts)], "main string, n_chars long")
    return found.select("doc_id.page_id", "doc_id.url", F.col("main").alias("text"), "n_chars")

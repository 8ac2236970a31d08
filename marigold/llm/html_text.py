"""Main text of web pages by two passes over their text blocks.

The first pass labels each block by what it is: blocks in navigation, forms,
adverts and the like are boilerplate (unless a form, or an element marked only by
its name, holds most of the page's prose), as are blocks made mostly of links and,
outside an article element, long blocks with hardly any stop words; long blocks
with enough stop words are main text. The second pass gives the remaining,
ambiguous blocks (headings, short lines) the label of the nearest decided
block of the same part of the page; without one, they are main text if
their article, or the page outside its articles, has text of some length.

Defined results: null, empty and text-free pages give an empty text; broken
markup is read as far as tags can be made out; nothing is cut short.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.sources.raw import read_records

#: Blocks of fewer characters say too little to be judged by their words.
SHORT_CHARS = 70
#: Share of stop words from which a block reads like prose, and below which it doesn't.
PROSE_STOP_WORDS = 0.15
ODD_STOP_WORDS = 0.05
#: Share of characters inside links from which a block is a list of links.
LINK_DENSITY = 0.5
#: How much text of an article outweighs prose in elements that look like boilerplate.
ARTICLE_WEIGHT = 4

#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their
    they this to was we were which will with you
    aber als auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit
    nach nicht noch nur oder sich sie sind so um und von war wie wird zu zum zur
    au aux avec ce cette dans des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que qui
    sa se ses son sont sur un une vous
    al como con de del el ella ha las lo los más me muy no o para pero por se si sin su sus también una y ya""".split()
)
#: Elements whose content is no markup and never shown as text; they end at their end tag or with the page.
RAW = "script|style|title|textarea"
#: Elements that hide their content. They end at their end tag or with the element around them, and
#: hide nothing if there is no end tag.
HIDDEN_TAGS = frozenset("noscript template svg math select iframe object canvas".split())
#: Of these, the ones that can close themselves, and those that end where a block of text starts.
SELF_CLOSING = frozenset("svg math".split())
BLOCKLESS = frozenset("svg math select".split())
TEXT_BLOCKS = frozenset("article blockquote center div dl footer h1 h2 h3 h4 h5 h6 header main nav ol p pre section table ul".split())
#: Uncertain marks on one another; elements further inside add nothing to them.
MOST_MARKS = 30
#: Elements that never hold main text.
BOILERPLATE_TAGS = frozenset("nav footer aside header menu dialog button".split())
#: Words in class, id or role that mark a part of the page as boilerplate, if its prose doesn't say otherwise.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus
    footer hidden masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo
    related reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
#: Those whose elements hold prose by nature: it counts only if there is none elsewhere.
DISCUSSION_NAMES = frozenset("comment comments disqus reply replies respond".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# A tag ends before the next '<' outside quotes, so that broken ones are not searched to the end of the page.
ATTRIBUTES = """(?:"[^"]*"|'[^']*'|[^'"<>])*+"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|$)|<(?P<raw>{RAW})\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|$)|<[!?][^<>]*>"""
    rf"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{ATTRIBUTES})>""",
    re.IGNORECASE | re.DOTALL,
)
END_OF_HIDDEN = re.compile(rf"</({'|'.join(sorted(HIDDEN_TAGS))})\b", re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


class Hidden:
    """Tells which tags lie inside an element that hides its content."""

    def __init__(self, html: str) -> None:
        self.last_end = {m[1].lower(): m.start() for m in END_OF_HIDDEN.finditer(html)}
        self.tag = ""
        self.inside: Counter[str] = Counter()

    def covers(self, token: re.Match[str], tag: str) -> bool:
        """Take the next tag of the page; false if it counts for the text."""
        closed = tag in SELF_CLOSING and token["attributes"].endswith("/")
        if not self.tag:
            if tag not in HIDDEN_TAGS:
                return False
            if not token["close"] and not closed and self.last_end.get(tag, -1) >= token.end():
                self.tag = tag
                self.inside.clear()
            return True
        if not token["close"]:
            if self.tag in BLOCKLESS and tag in TEXT_BLOCKS and not self.inside["foreignobject"]:
                self.tag = ""
                return False
            if tag not in VOID_TAGS and not token["attributes"].endswith("/"):
                self.inside[tag] += 1
            return True
        if self.inside[tag]:
            self.inside[tag] -= 1
            return True
        if tag == self.tag:
            self.tag = ""
            return True
        if tag in INLINE_TAGS or tag == "p":
            return True
        self.tag = ""  # the end of an element around the hidden one
        return False


class Mark(NamedTuple):
    """An element that looks like boilerplate."""

    number: int
    certain: bool
    discussion: bool


def boilerplate_mark(number: int, tag: str, attributes: str, in_article: bool) -> Mark | None:
    """The mark of an element that seems to start a part of the page without main text."""
    if tag in BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return Mark(number, True, False)
    if tag in ("html", "body", "header") or tag != "form" and "=" not in attributes:
        return None
    names = set(re.split(r"[^a-z]+", " ".join(NAMES.findall(attributes)).lower()))
    if tag != "form" and BOILERPLATE_NAMES.isdisjoint(names):
        return None
    return Mark(number, False, not DISCUSSION_NAMES.isdisjoint(names))


def blocks_of(html: str) -> list[tuple[str, int, int, tuple[Mark, ...], int]]:
    """(text, link characters, stretch, marks, article) per text block.
    Articles are numbered from 1; 0 is outside any.

    ``marks`` are those of the elements around the block. A stretch of the page
    has the same article and marks."""
    found: list[tuple[str, int, int, tuple[Mark, ...], int]] = []
    opened: list[tuple[str, tuple[Mark, ...], int]] = []  # tag, marks, article
    pieces: list[str] = []
    links, in_link, stretch, at = 0, 0, 0, 0
    marks, article, articles = (), 0, 0
    hidden, open_tags = Hidden(html), Counter[str]()

    def flush() -> None:
        nonlocal links
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append((text, links, stretch, marks, article))
        pieces.clear()
        links = 0

    for token in TOKEN.finditer(html):
        if token.start() > at and not hidden.tag:
            piece = html[at : token.start()]
            pieces.append(piece)
            links += len(piece) if in_link else 0
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or hidden.covers(token, tag):
            continue
        if tag == "a":
            in_link = not token["close"]
        if tag == "br":
            pieces.append(" ")
        if tag in INLINE_TAGS or tag in VOID_TAGS and tag != "hr":
            continue
        flush()
        in_link = False
        was = marks, article
        if token["close"]:
            while open_tags[tag]:
                last = opened.pop()[0]
                open_tags[last] -= 1
                if last == tag:
                    break
        elif tag not in ("p", "li", "hr", "dt", "dd", "tr", "td", "th", "option"):  # often left open
            inside = article
            if not article and tag in ("article", "main"):
                inside = articles = articles + 1
            # Nothing overrules a certain mark, so those inside it don't matter.
            mark = None if marks and (marks[-1].certain or len(marks) >= MOST_MARKS) else boilerplate_mark(at, tag, token["attributes"], article > 0)
            opened.append((tag, (*marks, mark) if mark else marks, inside))
            open_tags[tag] += 1
        marks, article = opened[-1][1:] if opened else ((), 0)
        stretch += was != (marks, article)
    pieces.append("" if hidden.tag else html[at:])
    flush()
    return found


def stop_words_in(text: str) -> tuple[int, int]:
    """Stop words and all words of a block."""
    words = text.lower().split()
    return sum(map(STOP_WORDS.__contains__, words)), len(words)


def overruled_marks(blocks: list[tuple[str, int, int, tuple[Mark, ...], int]]) -> set[Mark]:
    """Marks of elements that hold most of the page's prose. Unmarked text of an
    article counts as prose whatever its words, and ``ARTICLE_WEIGHT`` times."""
    open_to_doubt = [b for b in blocks if not (b[3] and b[3][-1].certain)]
    if not any(marks for *_, marks, _ in open_to_doubt):
        return set()
    told = [b for b in open_to_doubt if b[1] <= LINK_DENSITY * len(b[0])]
    in_article = [b for b in told if b[4] and not b[3]]
    long = [b for b in told if len(b[0]) >= SHORT_CHARS and (b[3] or not b[4])]
    stops = [stop_words_in(b[0]) for b in long]
    reading = [b for b, (n, of) in zip(long, stops) if n >= PROSE_STOP_WORDS * of]
    prose = in_article + (reading or long)  # the page's language may have none of the stop words
    inside: dict[Mark, int] = {}
    for text, _, _, marks, _ in prose:
        for mark in marks:
            inside[mark] = inside.get(mark, 0) + len(text)
    total = sum(len(b[0]) * (1 if b[3] or not b[4] else ARTICLE_WEIGHT) for b in prose)
    unmarked = any(not b[3] for b in prose)
    return {mark for mark, size in inside.items() if 2 * size > total and not (mark.discussion and unmarked)}


def judged_blocks(html: str) -> list[tuple[str, int, int, bool, int]]:
    """(text, link characters, part, boilerplate, article) per text block. A part
    is a stretch of the page in the same article, and in boilerplate or outside."""
    blocks = blocks_of(html)
    overruled = overruled_marks(blocks)
    judged: list[tuple[str, int, int, bool, int]] = []
    part, last = 0, (0, (), 0)
    for text, links, stretch, marks, article in blocks:
        valid = tuple(mark for mark in marks if mark not in overruled)
        # An overruled element doesn't part its blocks from those around it.
        if (valid, article) != last[1:] or stretch != last[0] and not overruled:
            part += 1
        last = stretch, valid, article
        judged.append((text, links, part, bool(valid), article))
    return judged


def main_text(html: str | None) -> str:
    """The main text of a page, blocks joined by single spaces."""
    blocks = judged_blocks(html or "")
    stops = [(0, 0) if boilerplate else stop_words_in(text) for text, _, _, boilerplate, _ in blocks]
    # Whether the page's language has the known stop words at all.
    known = sum(n for n, _ in stops) >= PROSE_STOP_WORDS * sum(n for _, n in stops)
    labels: list[bool | None] = []
    for (text, links, _, boilerplate, article), (n, of) in zip(blocks, stops):
        if boilerplate or links > LINK_DENSITY * len(text):
            labels.append(False)
        elif len(text) < SHORT_CHARS:
            labels.append(None)
        elif n >= PROSE_STOP_WORDS * of:
            labels.append(True)
        else:
            labels.append(False if known and not article and n < ODD_STOP_WORDS * of else None)
    # Nearest decided block of the same part on either side: (distance, label).
    nearest: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        seen: dict[int, tuple[int, bool]] = {}
        for i in order:
            if labels[i] is not None:
                seen[blocks[i][2]] = (i, labels[i])
            elif blocks[i][2] in seen:
                j, label = seen[blocks[i][2]]
                nearest[i].append((abs(i - j), not label))
    # Short lines add up inside an article, but not outside, where they are scattered.
    sizes: dict[int, int] = {}
    for (text, *_, article), label in zip(blocks, labels):
        if label is not False:
            before = sizes.get(article, 0)
            sizes[article] = before + len(text) if article else max(before, len(text))
    telling = {article for article, size in sizes.items() if size >= SHORT_CHARS}
    # Ties go to main text.
    kept = [not min(near)[1] if near else not telling or block[4] in telling for near, block in zip(nearest, blocks)]
    return " ".join(b[0] for b, label, keep in zip(blocks, labels, kept) if (keep if label is None else label))


def extract_text(html: Column) -> Column:
    """Main text of an HTML column."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return extract(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page: page_id, url, text and n_chars."""
    pages = read_records(spark, data_dir, "pages")
    found = pages.select("page_id", "url", extract_text(F.coalesce("html", F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))

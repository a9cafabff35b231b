"""Main text of web pages: blocks are classified by rules in two passes.

A page is cut into blocks at the tags that start a new paragraph. The first pass judges each
block by itself, by its length, the share of its characters inside links and the share of
frequent function words. Short blocks often can't be told apart that way: the second pass
gives them the class of the nearest blocks that are decided. Navigation bars and the like are
never main text. Articles are evidence: their blocks may hold more links and fewer function
words, and undecided ones count as text unless their neighbours speak against it. On a page that
has its text elsewhere, articles that are only teasers are left out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from had has have he her his in is it its not of on or she "
    "that the their they this to was we were which with you "
    "auf aus das dem den der des die ein eine einer er es für im ist mit nicht sich sie und von "
    "war wie zu zum zur "
    "au aux ce dans de du elle en est et il la le les leur mais ne par pas pour qui que se son "
    "sur un une "
    "al como con del el ella esta las lo los más no para pero por se su sus una y".split()
)
# Tags that start a new block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre "
    "section select summary table tbody td tfoot th thead title tr ul".split()
)
# Elements whose text nobody reads as text, and parts of a page that are not its article.
UNREAD = frozenset("head iframe noscript object script style svg template textarea title".split())
ASIDE = frozenset("aside button dialog footer form menu nav select".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in an element's class, id or role that name a part outside the article. Names such as
# "has-sidebar" tell what a layout has or lacks, not what the element is.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|"
    r"legal|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|respond|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])"
)
# Names of the parts that answer an article, which can be longer than the article itself.
REPLIES = re.compile(r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?:comments?|disqus|respond)(?:$|[\s_-])")
# Rules of the first pass: characters of short and long blocks, largest share of characters in
# links, and shares of stop words that are low and high.
SHORT, LONG = 70, 200
MAX_LINKS = 0.2
# The same for blocks in an article, whose text often cites others.
MAX_ARTICLE_LINKS = 0.5
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.10, 0.25

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
    re.DOTALL,
)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none""", re.IGNORECASE)


@dataclass
class Block:
    """Text between two block tags, with what the rules need to know about it."""

    article: int  # number of the outermost article around it, or 0
    in_main: bool
    aside: bool
    heading: bool
    named: tuple[int, ...] = ()  # numbers of the elements around it that are asides by name
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


@dataclass
class _Element:
    tag: str
    article: int
    main: bool
    aside: bool
    link: bool
    named: tuple[int, ...] = ()


def _opened(tag: str, attributes: str, parent: _Element, place: int) -> _Element:
    """The state inside an element that opens at ``place``: what it is itself, or inherits."""
    named = " ".join(m[1].strip("\"'").lower() for m in _NAMED.finditer(attributes))
    apart = tag in ASIDE or tag == "header" and not parent.article
    apart |= tag == "article" and named.startswith("comment")
    by_name = tag not in ("html", "body", "main", "article") and bool(ASIDE_NAMES.search(named))
    apart |= by_name and bool(REPLIES.search(named))
    apart |= bool(attributes and _HIDDEN.search(attributes))
    return _Element(
        tag,
        article=parent.article or (place if tag == "article" else 0),
        main=parent.main or tag == "main" or named == "main",
        aside=parent.aside or apart,
        link=parent.link or tag == "a",
        named=(*parent.named, place) if by_name else parent.named,
    )


def _judge_names(found: list[Block]) -> None:
    """Makes asides of the blocks in elements that are named so, but for wrappers of the page.

    A wrapper holds the page's articles or, on a page without any, most of its text.
    """
    read = [b for b in found if not b.aside]
    if not any(b.named for b in read):
        return
    marked = [b for b in read if b.article or b.in_main]
    # Without articles, links don't count: a menu can be longer than a short text.
    sizes = [(b, len(b.text) if marked else len(b.text) - b.link_chars) for b in marked or read]
    total = sum(size for _, size in sizes)
    held: dict[int, int] = {}
    for block, size in sizes:
        for number in block.named:
            if not block.article or number < block.article:  # it opened before the article
                held[number] = held.get(number, 0) + size
    wrappers = {number for number, size in held.items() if 2 * size > total}
    for block in read:
        block.aside = not wrappers.issuperset(block.named)


def _apart(element: _Element) -> tuple[bool, tuple[int, ...]]:
    """What must be the same for all text of a block."""
    return element.aside, element.named


def blocks(html: str) -> list[Block]:
    """The blocks of a page that have text, in page order, malformed markup included."""
    open_ = [_Element("", 0, False, False, False)]
    found: list[Block] = []
    block, breaks, at = None, 0, 0
    while at < len(html):
        part = _PART.match(html, at)
        at = part.end()
        tag = part[2]
        if tag is None:
            text = part[0]
            if text[:2] in ("<!", "<?"):
                continue
            if block is None:
                here = open_[-1]
                heading = any(e.tag in ("h1", "h2", "h3", "h4", "h5", "h6") for e in open_[-3:])
                block = Block(here.article, here.main, here.aside, heading, here.named)
                found.append(block)
            text = unescape(text) if "&" in text else text
            block.parts.append(text)
            if not text.isspace():
                breaks = 0
                block.link_chars += len(text.strip()) if open_[-1].link else 0
            continue
        tag, closing = tag.lower(), bool(part[1])
        if tag == "br":
            breaks += 1
            if breaks > 1:
                block = None
            elif block:
                block.parts.append(" ")
            continue
        if tag in BLOCK_TAGS:
            block, breaks = None, 0
        if closing:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), None)
            if depth:
                changed = _apart(open_[depth - 1]) != _apart(open_[-1])
                del open_[depth:]
                block = None if changed else block
        elif tag in UNREAD and tag != "head":
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not part[3].endswith("/"):
            element = _opened(tag, part[3], open_[-1], at)
            if tag in ("p", "li") and open_[-1].tag == tag:
                open_.pop()  # its end tag may be left out
                element = _opened(tag, part[3], open_[-1], at)
            block = None if _apart(element) != _apart(open_[-1]) else block
            open_.append(element)
    for one in found:
        one.text = " ".join("".join(one.parts).split())
    found = [one for one in found if one.text]
    _judge_names(found)
    return found


def _first_pass(block: Block, judge_words: bool) -> str:
    """Class of a block by itself: good, bad, or undecided as near-good, short or linked."""
    length = len(block.text)
    if block.aside:
        return "bad"
    if block.link_chars > (MAX_ARTICLE_LINKS if block.article else MAX_LINKS) * length:
        if block.article and block.heading:
            return "short"
        return "linked" if block.article and length <= LONG else "bad"
    if length < SHORT:
        return "short"
    if not judge_words:
        return "good" if length > LONG else "near-good"
    ws = block.text.lower().split()
    share = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in ws) / len(ws)
    if share >= MANY_STOP_WORDS:
        return "good" if length > LONG else "near-good"
    return "near-good" if share >= FEW_STOP_WORDS or block.article else "bad"


def _without_teasers(found: list[Block], classes: list[str]) -> list[str]:
    """Classes with the blocks of teasers as bad.

    A teaser is a short article that links to its story, on a page that has its text elsewhere.
    """
    if not any(c == "good" and not b.article for b, c in zip(found, classes)):
        return classes
    with_text = {b.article for b, c in zip(found, classes) if c == "good"}
    teasers = {b.article for b in found if b.article and b.link_chars and not b.aside} - with_text
    return ["bad" if b.article in teasers else c for b, c in zip(found, classes)]


def _last_decided(classes: list[str]) -> list[str]:
    """Class of the last decided block before each block, or nothing."""
    near, last = [], ""
    for kind in classes:
        near.append(last)
        last = kind if kind in ("good", "bad") else last
    return near


def _judge_articles(found: list[Block], classes: list[str]) -> list[str]:
    """Second pass inside articles: what is undecided becomes good or bad.

    An article is expected to be text: an undecided block goes only where the decided ones on
    both sides are bad, and a heading where the one below it is. Short blocks of links come last
    and stay only between good ones.
    """
    classes = list(classes)
    for article, blocks_ in groupby(range(len(found)), key=lambda i: found[i].article):
        places = [i for i in blocks_ if article and not found[i].aside]
        for linked in (False, True):
            before = _last_decided([classes[i] for i in places])
            after = _last_decided([classes[i] for i in reversed(places)])[::-1]
            for i, above, below in zip(places, before, after):
                if classes[i] in ("good", "bad") or (classes[i] == "linked") != linked:
                    continue
                if linked:
                    stays = above == below == "good"
                else:
                    stays = below != "bad" or not found[i].heading and above != "bad"
                classes[i] = "good" if stays else "bad"
    return classes


def _in_main(found: list[Block], classes: list[str]) -> list[str]:
    """Classes with what lies outside the main part of the page as bad, if that part has text."""
    good = [b for b, c in zip(found, classes) if c == "good"]
    in_main = any(b.in_main and not b.aside for b in found)
    if in_main and (any(b.in_main for b in good) or not good):
        return [c if b.in_main or b.article else "bad" for b, c in zip(found, classes)]
    return classes


def _nearest_decided(found: list[Block], classes: list[str], places: range) -> list[str]:
    """Class of the last decided block that ``places`` pass before each block.

    Blocks look no further than their own article or, outside, than the text between articles.
    Headings also belong to an article that follows them.
    """
    near = ["bad"] * len(found)
    last, article = "bad", 0
    for i in places:
        near[i] = last if found[i].heading or found[i].article == article else "bad"
        if classes[i] in ("good", "bad"):
            last, article = classes[i], found[i].article
    return near


def classify(found: list[Block]) -> list[bool]:
    """Whether each block belongs to the main text."""
    read = [b for b in found if not b.aside]
    ws = " ".join(b.text for b in [b for b in read if b.in_main or b.article] or read).lower().split()
    # Where hardly any listed word occurs, the page is in a language without a list.
    judge_words = sum(w in STOP_WORDS for w in ws) >= 0.03 * len(ws)
    classes = _without_teasers(found, [_first_pass(b, judge_words) for b in found])
    classes = _in_main(found, _judge_articles(found, classes))
    # A page without any good block has only short ones to offer.
    if "good" not in classes:
        return [c == "near-good" for c in classes]
    before = _nearest_decided(found, classes, range(len(found)))
    after = _nearest_decided(found, classes, range(len(found) - 1, -1, -1))
    main = []
    for i, kind in enumerate(classes):
        if kind == "near-good":
            main.append("good" in (before[i], after[i]))
        elif kind == "short":
            neighbours = (after[i],) if found[i].heading else (before[i], after[i])
            main.append(all(n == "good" for n in neighbours))
        else:
            main.append(kind == "good")
    return main


def main_text(html: str) -> str:
    """The blocks of the main text, joined by empty lines."""
    found = blocks(html)
    return "\n\n".join(b.text for b, keep in zip(found, classify(found)) if keep)


_RESULT = T.StructType([T.StructField("text", T.StringType())])


def extract_main_text(
    pages: DataFrame,
    keep: tuple[str, ...] = ("page_id", "url"),
    html_column: str = "html",
) -> DataFrame:
    """Columns ``keep`` of every page and its main ``text``, from the whole page.

    White space within a block becomes one space and character references are decoded.
    Null and empty pages, and pages without main text, have an empty text; repeated rows each
    get their own row.
    """

    def start():
        return lambda pages: ((main_text(page.decode()),) for page in pages)

    return map_texts(pages, list(keep), html_column, _RESULT, start)

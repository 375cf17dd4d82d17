"""Main text of web pages: blocks are classed in two passes by their words and links.

The markup is cut into text blocks. The first pass classes each block on its own: many links mean boilerplate, long
text with many stop words means content, and short blocks stay open. In the second pass open blocks take the class of
the nearest decided neighbours. Elements that never hold an article's text (menus, forms, scripts and so on) are left
out beforehand, and so are those named like a part beside the article, unless they wrap it. An ``article`` or ``main``
element counts as decided ground for the open blocks inside it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent function words of the languages that the pages are written in.
STOP_WORDS = frozenset("""
the of and to in is was for on that with as it by at from are this be an or have not had his her which were but
der die das und ist von mit den ein eine zu im nicht auf für dem des auch sich als an wird es bei einer aus
le la les de des et est un une en du que qui dans pour par sur au pas plus avec ce il ne se sont aux
el los las y es una por con para del al se no su lo como más pero sus ha fue son
""".split())

SKIPPED = frozenset("""script style noscript template head nav header footer aside form button select textarea iframe
object embed svg canvas audio video dialog menu""".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark meter output q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr br img""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？", "؟", "۔", "।")
# Characters that say as much as a few letters.
_WIDE = re.compile("[\u1100-\u11ff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")
# Elements whose text a browser doesn't parse as markup.
RAW = frozenset(("script", "style", "noscript", "textarea", "iframe", "template"))
# Words in class, id or role that name parts beside the article.
_ASIDE = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|
    newsletter|subscribe|subscription|comments?|commentlist|respond|replies|disqus|sidebar|side-bar|related|recommended|
    share|sharing|social|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|footer|header|masthead|toolbar|widget|
    search|login|signup|complementary|contentinfo|disclaimer|hidden)(?:$|[\s_-])""", re.I | re.X)
# Names that say what an element has or lacks, not what it is.
_STATES = re.compile(r"(?:^|(?<=[\s_-]))(?:with|has|no)[_-]\S*", re.I)
# Names of the readers' replies, which can be longer than the article.
_REPLIES = re.compile(r"(?:^|\s)(?:comments?|comment-?list|respond|replies|disqus\w*)(?:$|\s)", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[^<]+|<""", re.S)
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>")  # for tags with an odd number of quotes
_CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
           "th": ("td", "th"), "option": ("option",)}


@dataclass
class Block:
    text: str
    link_chars: int
    in_main: bool
    heading: bool = False


@dataclass
class Part:
    """Blocks ``start`` to ``end`` of one element: "main", "replies", or "beside" if its names point beside the article."""

    kind: str
    start: int
    end: int | None = None


@dataclass(frozen=True)
class Rules:
    """Limits of the first pass: characters of a short and a long block, and the shares of links and stop words."""

    short: int = 70
    long: int = 200
    max_links: float = 0.4
    stop_low: float = 0.1
    stop_high: float = 0.2


def _article_blocks(blocks: list[Block], parts: list[Part]) -> list[Block]:
    """Leave out replies and parts beside the article, but no part that holds the longest main element or most text."""

    def without(gone: list[Part]) -> list[bool]:
        change = [0] * (len(blocks) + 1)
        for part in gone:
            change[part.start] += 1
            change[part.end] -= 1
        return [depth == 0 for depth in accumulate(change[:-1])]

    replies = [part for part in parts if part.kind == "replies"]
    sizes = [0, *accumulate(len(block.text) * stays for block, stays in zip(blocks, without(replies), strict=True))]

    def size(part: Part) -> int:
        return sizes[part.end] - sizes[part.start]

    article = max((part for part in parts if part.kind == "main" and size(part)), key=size, default=None)
    beside = [part for part in parts if part.kind == "beside" and 2 * size(part) <= sizes[-1]
              and not (article and part.start <= article.start and article.end <= part.end)]
    return [block for block, stays in zip(blocks, without(replies + beside), strict=True) if stays]


def text_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without the parts that never belong to an article."""
    blocks: list[Block] = []
    pieces: list[str] = []
    linked = 0
    parts: list[Part] = []
    stack: list[tuple[str, bool, Part | None]] = []  # open elements, whether each is left out at once, and its part
    skipped = main = anchors = 0
    opened: Counter[str] = Counter()
    pos, size, last_end = 0, len(page), page.rfind(">")

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, linked, main > 0, any(opened[name] for name in HEADINGS)))
        pieces.clear()
        linked = 0

    while pos < size:
        if page[pos] == "<" and pos > last_end:
            break  # an unclosed tag: nothing readable follows
        found = _TOKEN.match(page, pos)
        if found[0] == "<":
            found = _PLAIN_TAG.match(page, pos) or found
        pos = found.end()
        name = found[2]
        if name is None:
            text = found[0]
            if text[0] != "<" or len(text) == 1:
                if not skipped:
                    pieces.append(text)
                    if anchors:
                        linked += len(text.strip())
            continue
        name = name.lower()
        if name == "br":
            pieces.append(" ")
            continue
        if name not in INLINE:
            close_block()
        if found[1]:
            if not opened[name]:
                continue
            depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name)
            gone = stack[depth:]
            del stack[depth:]
        elif name in VOID or found[3].endswith("/") and name not in RAW:
            continue
        else:
            gone = []
            while name in _CLOSES and stack and stack[-1][0] in _CLOSES[name]:
                gone.append(stack.pop())
            names = " ".join(filter(None, (part for match in _NAMES.findall(found[3]) for part in match))) if found[3] else ""
            names = _STATES.sub("", names)
            free = name not in ("html", "body", *MAIN)
            beside = free and bool(names and _ASIDE.search(names))
            aside = name in SKIPPED or free and bool(found[3] and _HIDDEN.search(found[3])) or beside and name in INLINE
            part = None
            if not skipped and not aside and (beside or name in MAIN):
                part = Part("main" if name in MAIN else "replies" if _REPLIES.search(names) else "beside", len(blocks))
                parts.append(part)
            stack.append((name, aside, part))
            opened[name] += 1
            skipped += aside
            main += name in MAIN
            anchors += name == "a"
            if name in RAW:
                end = re.compile(rf"</{name}\s*>", re.I).search(page, pos)
                pos = end.start() if end else size
        if any(part for _, _, part in gone):
            close_block()
        for old, aside, part in gone:
            if part:
                part.end = len(blocks)
            opened[old] -= 1
            skipped -= aside
            main -= old in MAIN
            anchors -= old == "a"
    close_block()
    for _, _, part in stack:
        if part:
            part.end = len(blocks)
    return _article_blocks(blocks, parts)


def _stop_share(blocks: list[Block]) -> float:
    words = [word for block in blocks for word in block.text.lower().split()]
    return sum(word.strip(".,;:!?") in STOP_WORDS for word in words) / max(1, len(words))


def first_class(block: Block, rules: Rules, known: bool = True) -> str:
    """Class of a block by itself: good, bad, near (probably good) or short (open).

    Stop words only count in a language whose stop words are ``known``; else the length of the text decides.
    """
    if block.link_chars > rules.max_links * len(block.text):
        return "bad"
    length = len(block.text) + 2 * len(_WIDE.findall(block.text))
    if length < rules.short:
        return "short"
    stops = _stop_share([block]) if known else 1.0
    if stops >= rules.stop_high:
        return "good" if length > rules.long else "near"
    if stops >= rules.stop_low:
        return "near"
    return "short" if block.in_main else "bad"


def main_blocks(blocks: list[Block], rules: Rules) -> list[Block]:
    """Keep the content blocks: open ones inherit the class of the nearest decided neighbours.

    The ends of the page decide nothing. A heading stays if content follows it, and a short sentence if content is on one
    side of it.
    """
    known = _stop_share([b for b in blocks if b.link_chars <= rules.max_links * len(b.text)]) >= rules.stop_high
    classes = [first_class(block, rules, known) for block in blocks]
    if any(block.in_main for block in blocks):  # the page names its main part, so all else is beside it
        classes = [c if b.in_main else "bad" for c, b in zip(classes, blocks, strict=True)]

    def decided(order: range) -> list[str | None]:
        out: list[str | None] = [None] * len(blocks)
        last, inside = None, None
        for i in order:
            if blocks[i].in_main != inside:  # neighbours count within the same part of the page
                last, inside = ("good" if blocks[i].in_main else None), blocks[i].in_main
            out[i] = last
            if classes[i] in ("good", "bad"):
                last = classes[i]
        return out

    before, after = decided(range(len(blocks))), decided(range(len(blocks) - 1, -1, -1))
    kept = []
    for block, own, left, right in zip(blocks, classes, before, after, strict=True):
        near = {left, right} - {None}
        if own == "good" or own != "bad" and (near <= {"good"} or "good" in near and (own == "near" or block.in_main or block.text.endswith(SENTENCE_ENDS))
                                              or block.heading and right == "good"):
            kept.append(block)
    return kept


def page_text(page: str | None, rules: Rules = Rules()) -> str:
    """Main text of a page, its blocks joined by line feeds; empty for null, an empty page or one without content.

    Pages of any length are read whole.
    """
    return "\n".join(block.text for block in main_blocks(text_blocks(page), rules)) if page else ""


def main_text(rules: Rules = Rules()) -> Callable[[Column | str], Column]:
    """A column function from html to the main text of the page."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([page_text(page.as_py(), rules) for page in pages], pa.string())

    return extract

"""Main text of web pages, by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass decides
blocks by their own features: boilerplate containers (menus, footers, forms,
adverts, comments, ...) are out, and other blocks are judged by their
length, their density of stop words and their share of linked text.  Short blocks
and middling ones stay undecided.  The second pass gives those the label of
their nearest decided neighbours; where the two sides disagree, a middling
block is kept, and a short one only if the main text is nearer.  Within an ``article`` or ``main``
element only blocks of links are out at first, and its edges count as main text.  On a page
without common stop words, in Chinese or Russian for example, length and links decide.

A class or id can name a part (``comments``) as well as a wrapper around the
main text (``has-sidebar``).  So such a mark does not reach into an ``article``
or ``main`` element, where only names made up of such words alone count: ``comment-list`` does,
``related-work`` does not.  It is void on a container that holds most of the page's
running text; the blocks in there are judged like all others.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame

#: Common function words of the supported languages.
STOP_WORDS = frozenset(
    # English
    "the of and to in a is that for it was on are as with be by at this from or an not have but "
    # French
    "le la les de des du et un une en que qui dans pour pas sur au aux ce il elle est avec par plus "
    # German
    "der die das den dem und ist nicht ein eine mit von zu auf im es sich auch als an wie bei sind "
    # Spanish
    "el los las del y una por con para no se su al lo como más pero sus le ya o este sí porque".split())

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold the main text.
BOILERPLATE = frozenset("nav footer aside form menu button select option head noscript template svg dialog "
                        "object video audio canvas".split()) | RAW
#: Words in a class or id that mark boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement adsense sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notification alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar aside "
    "widget related recommended share sharing social newsletter subscribe signup login footer masthead topbar "
    "comment comments disqus reply replies respondents pagination pager toolbar skip copyright legal gdpr".split())
#: Words that say nothing about what a named part holds.
NEUTRAL_NAMES = frozenset("area bar block box button buttons container content icons inner item items link links list "
                          "posts section slot unit wrap wrapper".split())
CONTENT = frozenset(("article", "main"))
HEADINGS = frozenset(f"h{n}" for n in range(1, 7))
#: Letters of scripts that need about a third as many of them.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")
#: Closing one of these is implied when another one opens.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>?|<[!?][^>]*+>?|[^<]++|<""",
    re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PARTS = re.compile(r"[a-z]+")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)


@dataclass
class Block:
    """A run of text between block-level tags."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    boilerplate: bool = False
    content: bool = False
    heading: bool = False
    #: Numbers of the containers around it that a class or id marks as boilerplate.
    marked: tuple[int, ...] = ()

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def is_boilerplate(tag: str, attributes: str, in_content: bool) -> bool:
    """Whether an element's name, or its being hidden, says that it holds no main text."""
    return tag in BOILERPLATE or tag == "header" and not in_content or bool(attributes and HIDDEN.search(attributes))


def marks(tag: str, attributes: str, in_content: bool) -> frozenset[str]:
    """The words in an element's class, id or role that mark boilerplate."""
    if not attributes or tag in ("html", "body") or in_content and tag in HEADINGS:
        return frozenset()
    names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).lower()
    if in_content:
        names = " ".join(n for n in names.split() if (BOILERPLATE_NAMES | NEUTRAL_NAMES).issuperset(re.split("[-_]+", n)))
    return BOILERPLATE_NAMES.intersection(PARTS.findall(names))


@dataclass(frozen=True)
class Element:
    """An open element and what the blocks in it inherit."""

    tag: str = ""
    boilerplate: bool = False
    content: bool = False
    marked: tuple[int, ...] = ()
    marks: frozenset[str] = frozenset()


def stems(names: frozenset[str]) -> frozenset[str]:
    return frozenset(name.rstrip("s") for name in names)


def blocks(page: str) -> Iterator[Block]:
    """The page's blocks in order, those without text left out.  Unclosed and stray tags are tolerated."""
    open_tags: list[Element] = []
    links, at, size = 0, 0, len(page)
    block = Block()

    def fresh(heading: bool = False) -> Block:
        around = open_tags[-1] if open_tags else Element()
        return Block(boilerplate=around.boilerplate, content=around.content, heading=heading, marked=around.marked)

    while at < size:
        token = TOKEN.match(page, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                block.parts.append(text)
                block.linked += len(text) if links else 0
            continue
        tag = tag.lower()
        if tag in INLINE or tag == "br":
            if tag == "a":
                links = 0 if token[1] else 1
            elif tag == "br":
                block.parts.append(" ")
            if token[1] or tag in VOID or tag == "a" or not (is_boilerplate(tag, token[3], True) or marks(tag, token[3], bool(open_tags) and open_tags[-1].content)):
                if token[1] and any(e.tag == tag and (e.boilerplate or e.marked) for e in open_tags[-1:]):
                    open_tags.pop()
                    yield block
                    block = fresh()
                continue
        yield block
        if token[1]:
            if any(e.tag == tag for e in open_tags):
                while open_tags.pop().tag != tag:
                    pass
        elif tag not in VOID:
            if tag in CLOSED_BY_NEXT and open_tags and open_tags[-1].tag == tag:
                open_tags.pop()
            around = open_tags[-1] if open_tags else Element()
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else size
            elif not token[3].endswith("/") or tag not in ("svg", "path"):
                boilerplate = around.boilerplate or is_boilerplate(tag, token[3], around.content)
                own, marked, named = marks(tag, token[3], around.content), around.marked, around.marks
                if tag not in CONTENT:
                    marked, named = (*marked, at) if own else marked, named | own
                elif stems(named).isdisjoint(stems(own)):
                    marked, named = (), frozenset()
                open_tags.append(Element(tag, boilerplate, around.content or tag in CONTENT, marked, named))
        if tag in CONTENT or not open_tags:
            links = 0
        block = fresh(heading=not token[1] and tag in HEADINGS)
    yield block


def stop_words(text: str) -> float:
    """The share of stop words."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / max(1, len(words))


def first_pass(block: Block, text: str, stops_known: bool = True, short: int = 70, long: int = 140,
               few_stops: float = 0.10, many_stops: float = 0.22, link_limit: float = 0.4) -> str:
    """``good``, ``bad``, or undecided: ``near`` (middling) or ``short``."""
    linked, size = block.linked / max(1, len(text)), len(text)
    if block.boilerplate:
        return "bad"
    if block.content:
        return "bad" if linked >= 0.9 else "good" if size > long or size >= short and stop_words(text) >= many_stops else "near"
    if linked > link_limit or size <= long and text.startswith("©"):
        return "bad"
    if not stops_known:
        size += 2 * len(DENSE.findall(text))
    if size < short:
        return "bad" if block.linked else "short"
    stops = stop_words(text) if stops_known else 1
    if stops >= many_stops:
        return "good" if size > long else "near"
    return "near" if stops >= few_stops else "bad"


def second_pass(labels: list[str], headings: list[bool], ends: str = "bad") -> list[bool]:
    """Which blocks to keep: undecided ones follow their nearest decided neighbours.

    ``ends`` is what the ends of the sequence count as.  A heading follows the text after it.
    """
    before, after = [], []
    last, apart = ends, 0
    for label in labels:
        last, apart = (label, 0) if label in ("good", "bad") else (last, apart + 1)
        before.append((last, apart))
    last, apart = ends, 0
    for label in reversed(labels):
        last, apart = (label, 0) if label in ("good", "bad") else (last, apart + 1)
        after.append((last, apart))
    keep = []
    for label, heading, (left, to_left), (right, to_right) in zip(labels, headings, before, reversed(after), strict=True):
        if label in ("good", "bad") or left == right:
            keep.append(left == "good" if label not in ("good", "bad") else label == "good")
        elif label == "near":
            keep.append(True)
        elif heading:
            keep.append(right == "good")
        else:
            keep.append(to_left < to_right if left == "good" else to_right < to_left)
    return keep


def wrappers(found: list[tuple[Block, str]], stops_known: bool = True) -> set[int]:
    """Marked containers that hold more than half of the page's running text."""
    running = [(b.marked, len(text)) for b, text in found
               if b.marked and first_pass(replace(b, content=False), text, stops_known) == "good"]
    if not running:
        return set()
    inside = Counter()
    for marked, size in running:
        inside.update(dict.fromkeys(marked, size))
    total = sum(size for _, size in running) + sum(
        len(text) for b, text in found if not b.marked and first_pass(replace(b, content=False), text, stops_known) == "good")
    return {number for number, size in inside.items() if 2 * size > total}


def main_text(page: str | None) -> str:
    """The page's main text: kept blocks in order, one space between them and for any white space within."""
    found = [(b, text) for b in blocks(page or "") if b.parts and (text := b.text)]
    stops_known = stop_words(" ".join(text for b, text in found if not b.boilerplate and not b.linked)) > 0.05
    void = wrappers(found, stops_known)
    for block, _ in found:
        block.boilerplate = block.boilerplate or not void.issuperset(block.marked)
    labels = [first_pass(b, text, stops_known) for b, text in found]
    for in_content, run in groupby(range(len(found)), key=lambda i: found[i][0].content):
        own = [i for i in run if in_content and not found[i][0].boilerplate]
        for i, kept in zip(own, second_pass([labels[i] for i in own], [found[i][0].heading for i in own], "good"), strict=True):
            labels[i] = "good" if kept else "bad"
    keep = second_pass(labels, [b.heading for b, _ in found])
    return " ".join(text for (_, text), kept in zip(found, keep, strict=True) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    A null, empty or text-free page gives an empty text.  Repeated rows come
    out as often as they went in.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text,
                                "n_chars": [len(t) for t in text]})

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")

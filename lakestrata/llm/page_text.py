"""Main text of web pages by block rules in two passes.

A page is cut into blocks at block-level tags.  The first pass decides each
block alone, by its place in the page, its length, the share of its text
inside links and the share of stop words.  Short blocks stay open; in the
second pass they take the label of the nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import slices, texts_of

# Comments, elements whose content is no text, and single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    # Quotes count after an equals sign only, and only if they close; a "<" outside them is no part of a tag.
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:=\s*(?:\"[^\"<>]*\"|'[^'<>]*'|(?:\"[^\"]*\"|'[^']*')(?=[\s/>]))|[^<>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = frozenset("nav footer aside form head button select dialog menu".split())
MAIN = frozenset("article main".split())
# Words in class, id and role attributes of what surrounds an article.
AROUND = re.compile(
    r"(?:^|[\s_=\"'-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|recommended|related|reply|replies|"
    r"search|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_\"'-])",
    re.I,
)
REMARKS = re.compile(r"comment|disqus|repl(?:y|ies)", re.I)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
NAMING = frozenset(("class", "id", "role"))
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is that it for was on are as with be by this from or an not have at "
    "der die das und ist in den von zu mit sich des auf für nicht ein eine als auch im dem "
    "le la les de des et un une en que qui dans pour par sur au avec est pas ce il "
    "el los las del y se por con no su para al lo como más o pero sus".split()
)

GOOD, BAD, OPEN = "good", "bad", "open"


@dataclass
class Mark:
    """An element whose tag or name says that it lies around the article, and the text in it.

    A name or a form can also belong to a wrapper of the whole page, or to the
    article itself; such a mark is ``loose``.
    """

    loose: bool
    size: int = 0
    main_size: int = 0


@dataclass
class Block:
    """Text between two block-level tags."""

    marks: tuple[Mark, ...]
    main: bool
    heading: bool
    paragraph: bool
    outside: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def mark_of(tag: str, attributes: str, main: bool) -> Mark | None:
    """The mark of an element, if it has one."""
    if tag in OUTSIDE or tag == "header" and not main:
        return Mark(loose=tag == "form")
    if tag in ("html", "body") or not AROUND.search(attributes):
        return None
    named = " ".join(" ".join(values) for name, *values in ATTRIBUTE.findall(attributes) if name.lower() in NAMING)
    return Mark(loose=not REMARKS.search(named)) if AROUND.search(named) else None


def settle(blocks: list[Block]) -> None:
    """Decide which blocks lie outside the article.

    A loose mark over more than half of the text (of article elements, where
    the page has any) can't be around the article and does not count.
    """
    for block in blocks:
        size = len(block.text)
        for mark in block.marks:
            mark.size += size
            mark.main_size += size * block.main
    firm = [block for block in blocks if all(mark.loose for mark in block.marks)]
    total, main = (sum(len(block.text) for block in chosen) for chosen in (firm, [block for block in firm if block.main]))
    for block in blocks:
        block.outside = any(
            not mark.loose or (2 * mark.main_size <= main if main else 2 * mark.size <= total) for mark in block.marks
        )


def blocks_of(html: str) -> list[Block]:
    """The non-empty blocks of a page, in order."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[Mark, ...], bool]] = []  # open block-level elements: tag, marks, main
    links, heading, fresh, at = 0, False, True, 0

    def add(text: str) -> None:
        nonlocal fresh
        if not text:
            return
        if fresh:
            tag, marks, main = stack[-1] if stack else ("", (), False)
            blocks.append(Block(marks, main, heading, tag == "p"))
            fresh = False
        blocks[-1].parts.append(text)
        if links:
            blocks[-1].linked += len(text.strip())

    for match in MARKUP.finditer(html):
        add(html[at : match.start()])
        at = match.end()
        if match["tag"] is None:
            continue
        tag, closing = match["tag"].lower(), bool(match["close"])
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                add(" ")
            continue
        fresh = True
        if tag in EMPTY:
            continue
        heading = not closing and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if tag == "p" and stack and stack[-1][0] == "p":
            stack.pop()
        _, marks, main = stack[-1] if stack else ("", (), False)
        mark = mark_of(tag, match["attributes"], main)
        stack.append((tag, (*marks, mark) if mark else marks, main or tag in MAIN))
    add(html[at:])
    blocks = [block for block in blocks if block.text]
    settle(blocks)
    return blocks


def decide(block: Block, has_main: bool) -> str:
    """First pass: the label of a block by its own features."""
    if block.outside or has_main and not block.main:
        return BAD
    text = block.text
    words = text.lower().split()
    if block.linked > 0.5 * len(text) and not (has_main and (block.heading or block.paragraph)):
        return BAD if len(words) < 30 or not has_main else OPEN
    stop_words = sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)
    if len(text) >= 70 and stop_words >= 0.2:
        return GOOD
    if len(text) >= 200:  # in any language, also those without known stop words
        return GOOD
    return OPEN


def labels_of(blocks: list[Block]) -> list[str]:
    """Both passes: ``good`` or ``bad`` for each block.

    An open block in the page's article element is good, and so is every open
    block of a page where the first pass found nothing good.  Others take the
    label on which the nearest decided neighbours agree, or that of the closer
    one.  Navigation, footers and the like are no neighbours of the text.
    """
    has_main = any(block.main and not block.outside for block in blocks)
    first = [decide(block, has_main) for block in blocks]
    before: list[tuple[str, int]] = []
    last = (OPEN, -1)
    for i, label in enumerate(first):
        before.append(last)
        last = (label, i) if label != OPEN and not blocks[i].outside else last
    labels, following = [""] * len(blocks), (OPEN, len(blocks))
    for i in range(len(blocks) - 1, -1, -1):
        if first[i] != OPEN:
            labels[i] = first[i]
            following = following if blocks[i].outside else (first[i], i)
            continue
        (left, at), (right, to) = before[i], following
        if has_main or GOOD not in first:  # with an article element, other places were decided in the first pass
            labels[i] = GOOD
        elif left == right:
            labels[i] = left if left != OPEN else GOOD
        elif OPEN in (left, right):
            labels[i] = right if left == OPEN else left
        else:
            labels[i] = left if i - at < to - i or i - at == to - i and not blocks[i].heading else right
    return labels


def main_text(html: str) -> str:
    """The article of a page: its blocks joined by one space."""
    blocks = blocks_of(html)
    return " ".join(block.text for block, label in zip(blocks, labels_of(blocks)) if label == GOOD)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the markup column by the main text; null, empty or textless pages give an empty text."""
    rows = pages.drop(text_col) if text_col != html_col else pages
    names = [name for name in rows.columns if name != html_col]
    schema = rows.select(*names, F.lit("").alias(text_col)).schema

    def extracted(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            texts = pa.array([main_text(html) for html in texts_of(batch, html_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), texts], [*names, text_col])

    return rows.mapInArrow(extracted, schema)

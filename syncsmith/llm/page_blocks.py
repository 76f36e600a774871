"""Leaf text blocks of HTML pages, with features of their place in the page and of their text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Comments and declarations, and tags with their attributes. Only a quote that begins a value encloses anything. What is
# not closed runs to the end of the page, so that no character is read twice.
TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/[^a-zA-Z])[^>]*+(?:>|\Z)|"""
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+)(>|\Z)""",
    re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[A-Za-z][a-z]+|[A-Z]+")

# Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template head title svg iframe object select textarea annotation annotation-xml".split())
# Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that say by themselves which part of a page they hold.
PARTS = frozenset("article aside body footer form header main nav".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math nobr q s samp small span strike strong sub sup time tt u var wbr".split()
)


@dataclass
class Block:
    text: str
    features: list[str]
    marked: bool  # inside an element that is marked as main text, in training pages


class _Reader:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open: list[tuple[str, list[str], list[str]]] = []  # tag, its features, those of the nearest that tells a part of the page
        self.count: Counter[str] = Counter()
        self.within: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = 0

    def add(self, raw: str) -> None:
        text = unescape(raw)
        self.text.append(text)
        if self.count["a"]:
            self.linked += len(text)

    def in_line(self, tag: str) -> bool:
        """Whether an element is part of a line of text, as all of a formula is."""
        return tag in INLINE or self.count["math"] > 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            place = [*self.within, *(f"near:{f}" for f in (self.open[-1][2] if self.open else []))]
            self.blocks.append(Block(text, place + text_features(text, self.linked), self.within["in:maintext"] > 0))
        self.text, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if not self.in_line(tag):
            self.end_block()
        if tag in EMPTY:
            return
        features = [f"in:{tag}"]
        if "=" in attributes:
            for values in NAMES.findall(attributes):
                features += {f"name:{part.lower()}" for part in NAME_PART.findall("".join(values))}
        outer = self.open[-1][2] if self.open else []
        self.open.append((tag, features, features if tag in PARTS or len(features) > 1 else outer))
        self.count[tag] += 1
        self.within.update(features)

    def end(self, tag: str) -> None:
        if not self.in_line(tag):
            self.end_block()
        if self.count[tag] > 0:  # closes all that was left open inside
            while True:
                closed, features, _ = self.open.pop()
                self.count[closed] -= 1
                for feature in features:
                    self.within[feature] -= 1
                    if not self.within[feature]:
                        del self.within[feature]
                if closed == tag:
                    return


def text_features(text: str, linked: int) -> list[str]:
    words = text.count(" ") + 1
    return [
        f"words:{min(words.bit_length(), 7)}",
        f"linked:{min(4, 4 * linked // len(text))}",
        "ends:" + ("stop" if text[-1] in ".!?…:\"'”»" else "open"),
        "sign:copyright" if "©" in text[:40] else "sign:none",
    ]


def leaf_blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order, white space reduced; none for NULL and pages without text.

    Malformed markup is read as far as it makes sense: a closing tag ends all that is open inside its
    element, one that fits nothing only ends the block, and a ``<`` that begins no tag is text. A tag that
    the page's end cuts off is left out.
    """
    reader, at, html, unclosed = _Reader(), 0, html or "", set()
    while found := TAG.search(html, at):
        reader.add(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag or not found[4]:
            continue
        if found[1]:
            reader.end(tag)
        elif tag in HIDDEN and not found[3].endswith("/"):
            if not reader.in_line(tag):
                reader.end_block()
            close = tag not in unclosed and re.compile(f"</{tag}[\\s/>]", re.I).search(html, at)
            if close:
                at = close.start()
            elif tag in ("head", "title", "svg", "annotation", "annotation-xml"):
                unclosed.add(tag)
            else:
                at = len(html)
        else:
            reader.start(tag, found[3])
    reader.add(html[at:])
    reader.end_block()
    return reader.blocks

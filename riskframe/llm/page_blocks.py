"""Cut a web page into its text blocks, and blocks into vectors."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template title".split())
# All that may stand in the head; anything else starts the body, whose tag may be left out.
HEAD_ONLY = frozenset("base head html link meta noscript script style template title".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end when the next one of the set begins.
SIBLINGS = {tag: group for group in (frozenset({"li"}), frozenset({"dt", "dd"}),
                                     frozenset({"td", "th"}), frozenset({"option"}))
            for tag in group}

PATH_SIZE, WORD_SIZE = 256, 256
VECTOR_SIZE = PATH_SIZE + WORD_SIZE + 2


@dataclass
class Block:
    """A run of text between block-level tags, and the names of the elements around it."""

    path: tuple[str, ...]
    text: str


@dataclass
class _Open:
    tag: str
    names: tuple[str, ...] = field(default=())


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[_Open] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.path: tuple[str, ...] = ()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self.path, text))
        self.parts, self.path = [], ()

    def close_to(self, at: int) -> None:
        del self.stack[at:]

    def end_head(self) -> None:
        self.stack = [x for x in self.stack if x.tag != "head"]

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_ONLY:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            ends = SIBLINGS.get(tag, frozenset()) | {"p"}
            for at in range(len(self.stack) - 1, -1, -1):
                if self.stack[at].tag in ends:
                    self.close_to(at)
                    break
                if self.stack[at].tag not in INLINE:
                    break
        if tag not in VOID:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            self.stack.append(_Open(tag, tuple(re.findall("[a-z]+", names.lower()))))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at].tag == tag:
                self.close_to(at)
                break

    def handle_data(self, data):
        if self.stack and self.stack[-1].tag == "head" and not data.isspace():
            self.end_head()
        if any(x.tag in HIDDEN for x in self.stack):
            return
        if not self.path and not data.isspace():
            self.path = tuple(n for x in self.stack for n in (f"<{x.tag}>", *x.names))
        self.parts.append(data)


def read_blocks(html: str | None) -> list[Block]:
    """Visible text blocks in page order; white space is one space, markup and comments are gone."""
    parser = _Parser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def _slot(word: str, size: int) -> int:
    return zlib.crc32(word.encode()) % size


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """Rows of hashed path names, hashed words, the length, and whether the text is in a link."""
    out = np.zeros((len(blocks), VECTOR_SIZE), np.float32)
    for row, block in zip(out, blocks, strict=True):
        row[[_slot(n, PATH_SIZE) for n in block.path]] = 1
        words = block.text.lower().split()
        slots = {PATH_SIZE + _slot(w, WORD_SIZE) for w in set(words)}
        row[list(slots)] = 1 / (len(slots) + 3)
        row[-2:] = np.log(len(words)) / 4, "<a>" in block.path
    return out

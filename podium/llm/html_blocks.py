"""Cuts a web page into its leaf blocks: pieces of text that no block-level tag interrupts."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Comments, elements whose content is no page text, declarations, and tags with their attributes.
# What is left open ends with the page, and a quote without a second one is an ordinary character,
# so every start of a tag is a match and a broken page is read once.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select)\b[^>]*+(?:(?<=/)>|>.*?(?:</\1\s*+>|\Z))"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORDS = re.compile(r"[a-z]+")
# Tags inside a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark output picture q ruby rp rt s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag that ends an open one of the same group, as its end tag may be left out.
SIBLINGS = {t: g for g in ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for t in g}


@dataclass(eq=False, repr=False)
class Tag:
    """An open block-level tag and the one around it, which all blocks inside share."""

    name: str
    outer: Tag | None
    # Filled by who reads the path, so that nested tags are described once.
    vector: object = None


@dataclass
class Block:
    """A piece of text, the innermost tag around it, and how much of it is links."""

    text: str
    inside: Tag | None
    linked: float

    @property
    def path(self) -> tuple[str, ...]:
        """The names of the tags around the block from the outside in."""
        names, tag = [], self.inside
        while tag:
            names.append(tag.name)
            tag = tag.outer
        return tuple(reversed(names))


def _describe(tag: str, attributes: str) -> str:
    """A tag with the words of its class, id and role, such as ``div.side.bar``."""
    if "=" not in attributes:
        return tag
    names = " ".join(x for found in NAMES.findall(attributes) for x in found).lower()
    return ".".join([tag, *WORDS.findall(names)])


def leaf_blocks(page: str | None) -> list[Block]:
    """The page's blocks in order, with character references decoded and white space made single spaces."""
    page = page or ""
    blocks: list[Block] = []
    # Each open tag with the innermost block-level tag that it leaves us in.
    open_tags: list[tuple[str, Tag | None]] = []
    counts: Counter[str] = Counter()
    parts: list[str] = []
    linked = position = 0

    def inside() -> Tag | None:
        return open_tags[-1][1] if open_tags else None

    def close_tag() -> str:
        tag = open_tags.pop()[0]
        counts[tag] -= 1
        return tag

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, inside(), min(linked / len(text), 1.0)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            if counts["a"]:
                linked += len(text)

    for token in TOKENS.finditer(page):
        add(page[position : token.start()])
        position = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            close_block()
        if token[2]:
            while counts[tag] and close_tag() != tag:
                pass
            continue
        if tag not in INLINE:
            # A new block ends an open paragraph and inline tags that were left open.
            while open_tags and (open_tags[-1][0] in INLINE or open_tags[-1][0] == "p" or open_tags[-1][0] in SIBLINGS.get(tag, ())):
                close_tag()
        if tag not in EMPTY:
            open_tags.append((tag, inside() if tag in INLINE else Tag(_describe(tag, token[4]), inside())))
            counts[tag] += 1
    add(page[position:])
    close_block()
    return blocks

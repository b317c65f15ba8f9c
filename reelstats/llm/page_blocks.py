"""Web pages as a sequence of text blocks, each with the elements around it."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

#: Elements that stand inside a line of text; all others end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = "script|style|noscript|template|title|textarea|iframe|svg|math|object|select"

# Quoted values may be of any length. Bad markup still takes time in proportion to the page: a quote swaps two of the
# states "outside", "in double quotes" and "in single quotes", so attempts from different "<" never come to share a state,
# and one that is outside at a "<" ends there. At most three attempts thus read any one character. That needs every
# attempt to heed every quote, so a tag's name has none, and a quote right after the name is no start of a value.
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <(?P<hidden>{HIDDEN})(?=[\s/>])[^<>]*+(?:(?<=/)>|>.*?(?:</(?P=hidden)(?=[\s/>])[^<>]*+>|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/<>"']*+)(?P<rest>(?!["'])(?:[^<>"']++|"[^"]*+"|'[^']*+')*+|[^<>]*+)> | <[!?/][^<>]*+>""",
    re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # tags from the outside in, each followed by the words of its class, id and role; none twice
    leaf: str
    link_chars: int


def blocks(html: str) -> list[Block]:
    """The visible text of a page, block by block, with white space made single. Bad markup never fails."""
    out, parts, links = [], [], 0
    open_tags: list[tuple[str, tuple[str, ...]]] = [("", ())]
    depth = Counter()
    in_link = False

    def close_block() -> None:
        nonlocal links
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                leaf, path = open_tags[-1]
                out.append(Block(text, path, leaf, min(links, len(text))))
            parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text:
            text = unescape(text)
            parts.append(text)
            if in_link:
                links += len(text)

    at = 0
    for found in _MARKUP.finditer(html):
        add(html[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not found["end"]
        elif tag and tag not in INLINE:
            close_block()
            in_link = False
            if found["end"]:
                while depth[tag]:
                    ended = open_tags.pop()[0]
                    depth[ended] -= 1
                    if ended == tag:
                        break
            elif tag not in EMPTY and not found["rest"].endswith("/"):
                if tag in ("p", "li") and open_tags[-1][0] == tag:
                    depth[open_tags.pop()[0]] -= 1  # a paragraph or item ends where the next one starts
                names = " ".join(x for groups in _NAMES.findall(found["rest"]) for x in groups).lower()
                outer = open_tags[-1][1]
                new = [name for name in dict.fromkeys((tag, *_PARTS.findall(names))) if name not in outer]
                open_tags.append((tag, (*outer, *new) if new else outer))
                depth[tag] += 1
    add(html[at:])
    close_block()
    return out

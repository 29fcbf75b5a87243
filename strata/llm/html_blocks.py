"""Leaf blocks of an HTML page: runs of text between block-level tags, with the path of tags above them."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")
#: Elements that begin a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary"
    " table tbody td tfoot th thead title tr ul".split()
)
#: Elements without content.
VOID = frozenset(["hr"])


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int


def leaf_blocks(html: str) -> list[Block]:
    """The page's blocks in order, each with its text (references decoded, white space single) and characters in links.

    A path holds, for each element above, its tag and the words of its class, id and role.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(tuple(names for _, names in stack), text, linked))
        parts.clear()
        linked = 0

    for found in _TOKEN.finditer(html):
        tag = found[3]
        if tag is None:
            whole = found[0]
            if whole[0] != "<" or whole == "<":
                parts.append(whole)
                linked += len(whole) * in_link
            continue
        tag = tag.lower()
        if tag not in BLOCKS:
            if tag == "a":
                in_link = not found[2]
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if found[2]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        if tag not in VOID:
            named = " ".join("".join(groups) for groups in _NAMES.findall(found[4])) if found[4] else ""
            stack.append((tag, " ".join([tag, *_NAME.findall(named.lower())])))
    close()
    return blocks

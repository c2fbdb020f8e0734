"""Text blocks of a web page, each with the path of elements around it."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# Elements whose content is never shown as text.
_HIDDEN = "script|style|noscript|template|textarea|title|svg|iframe|object"
# Elements that run on within a line of text; every other one starts a new block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An open element of these is closed by the next one of its kind, or of the named others.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[a-z/!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass(slots=True)
class Block:
    path: str  # elements around it, outermost first, as "div.name.other/p"
    text: str
    linked: int  # characters of it inside links


def _element(tag: str, attributes: str) -> str:
    if "=" not in attributes:
        return tag
    names = " ".join("".join(x) for x in _NAMES.findall(attributes)).lower()
    return ".".join([tag, *names.replace("/", " ").split()])


def page_blocks(page: str | None) -> list[Block]:
    """All text blocks in page order; white space is single and references are decoded."""
    page = page or ""
    blocks, parts, linked, in_link = [], [], 0, False
    stack: list[tuple[str, str]] = [("", "")]  # (tag, path) of every open block element
    at = 0

    def flush():
        nonlocal parts, linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(stack[-1][1], text, min(linked, len(text))))
            parts, linked = [], 0

    for match in _MARKUP.finditer(page):
        if match.start() > at:
            parts.append(page[at: match.start()])
            if in_link:
                linked += match.start() - at
        at = match.end()
        tag = match[3]
        if tag is None:
            continue
        tag, closes = tag.lower(), bool(match[2])
        if tag in _INLINE:
            if tag == "a":
                in_link = not closes
            continue
        flush()
        if closes:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in _VOID:
            in_link = False
            if stack[-1][0] == "p" or stack[-1][0] in _SIBLINGS.get(tag, ()):
                stack.pop()
            stack.append((tag, f"{stack[-1][1]}/{_element(tag, match[4])}"))
    parts.append(page[at:])
    flush()
    return blocks

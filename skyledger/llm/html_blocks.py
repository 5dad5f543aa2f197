"""The text blocks of a web page, with the elements that hold them."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements whose content isn't text of the page.  A head isn't one of them: its
#: end tag may be missing, and all that can stand in it is hidden or empty.
HIDDEN = "script|style|noscript|template|title|svg|iframe|object|select|textarea|button"
#: Elements that stand within a line of text; all others begin a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s
    samp small span strike strong sub sup time tt u var wbr br""".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of their group begins.
GROUPS = ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"})

_ATTRIBUTES = r"""(?:[^"'>]|"[^"]*+"|'[^']*+')*+"""
_DROPPED = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b{_ATTRIBUTES}>(?<=/>)|<({HIDDEN})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|</?head(?=[\s/>]){_ATTRIBUTES}>|<[!?][^>]*+>", re.I | re.S)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^\"'>]|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WHITE = re.compile(r"[ \t-\r]+")


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: float


def _label(tag: str, attributes: str) -> tuple[str, ...]:
    """The element's name and the words of its class, id and role."""
    if not attributes or "=" not in attributes:
        return (tag,)
    named = " ".join(next(filter(None, m), "") for m in _NAMES.findall(attributes))
    return (tag, *(w.lower() for w in re.findall(r"[A-Za-z][a-z]*|[A-Z]+", named)))


def blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order: the names of the elements around each,
    its text, and which share of it is links.  Empty blocks are left out."""
    page = _DROPPED.sub(" ", page or "")
    found: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = links = 0

    def close(at: int) -> None:
        nonlocal links
        links -= sum(tag == "a" for tag, _ in open_tags[at:])
        del open_tags[at:]

    def flush() -> None:
        nonlocal linked
        raw = "".join(parts)
        text = _WHITE.sub(" ", html.unescape(raw)).strip(" ")
        if text:
            found.append(Block(tuple(n for tag, names in open_tags if tag not in INLINE for n in names), text, linked / len(raw)))
        parts.clear()
        linked = 0

    at = 0
    for match in _TAG.finditer(page):
        if match.start() > at:
            parts.append(page[at:match.start()])
            linked += (match.start() - at) * (links > 0)
        at = match.end()
        ending, tag = match[1], match[2].lower()
        if tag not in INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if ending:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    close(i)
                    break
                if tag in INLINE and open_tags[i][0] not in INLINE:
                    break
        elif tag not in VOID:
            if tag not in INLINE:  # a paragraph and what is open in it end here
                for i, (name, _) in enumerate(open_tags):
                    if name == "p":
                        close(i)
                        break
                group = next((g for g in GROUPS if tag in g), None)
                if group:
                    for i in range(len(open_tags) - 1, -1, -1):
                        if open_tags[i][0] in group:
                            close(i)
                            break
                        if open_tags[i][0] in ("ul", "ol", "dl", "table", "select"):
                            break
            open_tags.append((tag, _label(tag, match[3])))
            links += tag == "a"
    parts.append(page[at:])
    flush()
    return found

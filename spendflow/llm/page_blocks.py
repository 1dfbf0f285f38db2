"""Leaf blocks of web pages, with what is known about each: enclosing tags, their names, and the text.

A leaf block is the text between two block-level tags.  Inline tags don't end a
block.  Scripts, styles, comments and other parts that a browser doesn't show
as text are left out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

#: Elements whose content is no text of the page.  Raw ones hold no tags, and a browser reads them to the page's end if unclosed.
RAW = ("script", "style", "iframe", "textarea", "title")
HIDDEN = ("noscript", "template", "svg", "object", "canvas", "select")
#: Elements that don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What stands in a tag behind its name.  A quote counts only directly after an equals sign.
ATTRIBUTES = r"(?:[^>=]++|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+"
#: A comment or a raw element with its content, the start of a hidden element, or any tag.
TOKEN = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?P<raw>{'|'.join(RAW)})(?=[\s/>]){ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<({'|'.join(HIDDEN)})(?=[\s/>]){ATTRIBUTES}>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({ATTRIBUTES})>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE)
EDGES = {tag: re.compile(rf"<(/?){tag}(?=[\s/>]){ATTRIBUTES}>", re.IGNORECASE) for tag in HIDDEN}
NAME = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")


@dataclass(slots=True)
class Block:
    """``path``: names of the enclosing elements with the words of their classes; ``linked``: characters within links."""

    text: str
    path: tuple[str, ...]
    linked: int


def names_of(tag: str, attributes: str) -> tuple[str, ...]:
    words = [w.lower() for m in NAME.finditer(attributes) for w in NAME_PART.findall(m[1] or m[2] or m[3] or "")]
    return (f"<{tag}>", *words)


def hidden_ends(html: str, tag: str) -> dict[int, int]:
    """Where the hidden elements ``tag`` end, by the end of their start tags; self-closed and unclosed ones are left out."""
    unclosed: list[int] = []
    ends = {}
    for m in EDGES[tag].finditer(html):
        if not m[1]:
            if tag != "svg" or not m[0].endswith("/>"):  # only svg can close itself
                unclosed.append(m.end())
        elif unclosed:
            ends[unclosed.pop()] = m.end()
    return ends


def blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in order; those without text are left out."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    ends: dict[str, dict[int, int]] = {}
    linked = links = at = 0

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = SPACE.sub(" ", unescape("".join(parts))).strip()
            if text:
                found.append(Block(text, tuple(n for _, names in stack for n in names), linked))
            parts.clear()
        linked = 0

    while m := TOKEN.search(html, at):
        if m.start() > at:
            parts.append(html[at:m.start()])
            linked += links and m.start() - at
        at = m.end()
        if m[2]:
            tag = m[2].lower()
            if tag not in ends:
                ends[tag] = hidden_ends(html, tag)
            at = ends[tag].get(at, at)
        if not m[4]:
            continue
        tag = m[4].lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if m[3] else 1
            continue
        close_block()
        links = 0
        if m[3]:
            # The end of an element also ends those within it that were left open; a stray end tag is ignored.
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID and tag != "head" and not m[5].endswith("/"):  # an open head would enclose the body
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack and stack[-1][0] == tag:
                stack.pop()  # such elements end where the next one begins
            stack.append((tag, names_of(tag, m[5])))
    parts.append(html[at:])
    close_block()
    return found

"""Split HTML into leaf blocks: runs of text between block-level tags, each with its path of tags."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# What follows a tag's name: a ">" inside a quoted attribute value does not end the tag.
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+"""
# A script runs to its closing tag. One written as <script/> may have none: then only the tag itself is dropped.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*(?:>|\Z)|<\?[^>]*(?:>|\Z)"
    rf"|<(?P<raw>script|style)(?=[\s/>]){_REST}(?:(?<!/)>.*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)"
    r"|(?<=/)>(?:(?!<(?P=raw)[\s/>]).)*?</(?P=raw)(?=[\s/>])[^>]*>)"
    rf"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>{_REST})(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+")
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is not part of the page's text.
SILENT_TAGS = frozenset("button iframe noscript select svg template textarea title".split())
# Tags that hold text inside a part of the page; without a name of their own they don't make up a part.
TEXT_TAGS = frozenset("blockquote caption center dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre table tbody "
                      "td tfoot th thead tr ul".split())
# An opening tag ends an unclosed one of these kinds.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}}


@dataclass
class Block:
    """Text of one leaf block, the tags and names around it, how much of it is link text, and the part it stands in."""

    text: str
    path: tuple[str, ...]
    linked: float
    part: int


def _labels(name: str, rest: str) -> tuple[str, ...]:
    found = (f".{part}" for m in _NAMES.finditer(rest) for part in _PARTS.findall((m[1] or m[2] or m[3] or "").lower()))
    return (name, *found) if "=" in rest else (name,)


def _silent_ends(tokens: list[re.Match]) -> dict[int, int]:
    """For each opening tag of a silent element that is closed, the closing tag; both by their place in ``tokens``."""
    opened: dict[str, list[int]] = {}
    ends = {}
    for at, token in enumerate(tokens):
        name = (token["name"] or "").lower()
        if name not in SILENT_TAGS:
            continue
        waiting = opened.setdefault(name, [])
        if token["close"]:
            if waiting:
                ends[waiting.pop()] = at
        elif name != "svg" or not token["rest"].endswith("/"):
            # Of these only drawings and templates can hold their own kind.
            if name not in ("svg", "template"):
                waiting.clear()
            waiting.append(at)
    return ends


def leaf_blocks(page: str) -> list[Block]:
    """Blocks with text, in page order; white space inside a block is one space, references are decoded.

    Comments, scripts, styles and form controls hold no text. A form control
    that is never closed ends at the next block-level tag. A tag that the page's
    end cuts off is dropped.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], int]] = []
    pieces: list[str] = []
    linked, links, silent = 0, 0, False

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                path = tuple(label for _, labels, _ in stack for label in labels)
                blocks.append(Block(text, path, min(1.0, linked / len(text)), stack[-1][2] if stack else -1))
            pieces.clear()
        linked = 0

    def close(at: int) -> None:
        nonlocal links
        links -= sum(name == "a" for name, *_ in stack[at:])
        del stack[at:]

    def text(start: int, end: int) -> None:
        nonlocal linked
        if start < end and not silent:
            pieces.append(page[start:end])
            linked += (end - start) * (links > 0)

    tokens = list(_TOKEN.finditer(page))
    silent_ends = _silent_ends(tokens)
    done, skipped = 0, -1
    for at, token in enumerate(tokens):
        if at <= skipped:
            continue
        text(done, token.start())
        done = token.end()
        if token["name"] is None:
            continue
        name = token["name"].lower()
        if name == "br":
            pieces.append(" ")
            continue
        if name in SILENT_TAGS:
            if at in silent_ends:
                skipped = silent_ends[at]
                done = tokens[skipped].end()
            elif not token["close"] and not token["rest"].endswith("/"):
                silent = True
            continue
        if name in BLOCK_TAGS:
            flush()
            silent = False
        if token["close"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    close(depth)
                    break
        elif name not in EMPTY_TAGS and not token["rest"].endswith("/"):
            if name in BLOCK_TAGS:
                ended = ENDED_BY.get(name, frozenset())
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] == "p" or stack[depth][0] in ended:
                        close(depth)
                        break
                    if stack[depth][0] in BLOCK_TAGS:
                        break
            labels, part = _labels(name, token["rest"]), stack[-1][2] if stack else -1
            if name in BLOCK_TAGS and (name not in TEXT_TAGS or len(labels) > 1):
                part = at
            stack.append((name, labels, part))
            links += name == "a"
    text(done, len(page))
    flush()
    return blocks

"""Cut web pages into text blocks with the path of elements around each."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Elements that start and end a block; all others run inside the text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = "script style noscript template textarea svg".split()
# Their content is plain characters, so without an end tag they take the rest of the page.
RAW = frozenset(("script", "style", "textarea"))
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(HIDDEN)})(?=[\s/>]|\Z)|<(/?)([a-z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|</?[a-z!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
TAG_REST = re.compile(r"(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+>|[^>]*>?")
HIDDEN_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in HIDDEN}
# A drawing also ends where the page's own elements go on, unless it embeds them.
HIDDEN_ENDS["svg"] = re.compile(
    r"<foreignobject\b.*?</svg\s*>|</svg\s*>|(?=<(?:blockquote|body|center|d[dlt]|div|h[1-6]|hr|li|menu|ol|p|pre|table|ul)[\s/>])", re.DOTALL | re.IGNORECASE
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
SPACES = re.compile(r"\s+")


@dataclass
class Block:
    """Text between two block boundaries, the names of the elements around it, and how much of it is links."""

    text: str
    path: tuple[str, ...]
    linked: int = 0


@dataclass
class _Open:
    tag: str
    names: tuple[str, ...] = field(default=())


def _after_hidden(page: str, tag: str, at: int, unclosed: set[str]) -> int:
    """Where the page goes on after a hidden element whose name ends at ``at``; ``unclosed`` collects tags without a further end."""
    inside = TAG_REST.match(page, at).end()
    if tag == "svg":
        if page.endswith("/>", at, inside):
            return inside
        at = inside
    if tag not in unclosed:
        end = HIDDEN_ENDS[tag].search(page, at)
        if end:
            return end.end()
        unclosed.add(tag)
    return len(page) if tag in RAW else inside


def blocks(page: str | None) -> list[Block]:
    """The non-empty text blocks of a page in order, with character references decoded and white space collapsed."""
    page, found, pieces, linked, in_link, at = page or "", [], [], 0, False, 0
    stack: list[_Open] = []
    unclosed: set[str] = set()

    def finish() -> None:
        nonlocal linked
        text = SPACES.sub(" ", "".join(pieces)).strip()
        if text:
            found.append(Block(text, tuple(n for e in stack for n in (e.tag, *e.names)), min(linked, len(text))))
        pieces.clear()
        linked = 0

    while mark := MARKUP.search(page, at):
        if mark.start() > at:
            text = html.unescape(page[at : mark.start()])
            pieces.append(text)
            linked += len(text) * in_link
        at = _after_hidden(page, mark[1].lower(), mark.end(), unclosed) if mark[1] else mark.end()
        closing, tag, attributes = mark[2], (mark[3] or "").lower(), mark[4] or ""
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            in_link = not closing
        elif tag in BLOCK_TAGS:
            finish()
            in_link = False
            if closing:
                inner = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
                if inner is not None:
                    del stack[inner:]
            elif tag not in VOID_TAGS:
                if stack and stack[-1].tag == "p" or stack and stack[-1].tag == tag == "li":
                    stack.pop()
                names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
                stack.append(_Open(tag, tuple("." + n for n in re.split(r"[\W_]+", names) if n)))
    pieces.append(html.unescape(page[at:]))
    finish()
    return found

"""Text blocks of web pages, with the part of the page they stand in.

Tags are read as HTML defines them: quotes matter only after an equals sign,
scripts end at their own end tag alone, and a new paragraph, list item or table
cell ends the one before it inside the same list or table.  Pages may be
malformed in any way.  The reader never goes back, so its time grows with the
length of the page.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from geotally.tasks import ship_by_value

ship_by_value(__name__)

#: Elements whose contents are characters up to their own end tag.
RAW = frozenset("script style textarea iframe noembed noframes xmp".split())
#: Elements that are never text of the page, with all that they contain.
HIDDEN = frozenset("template noscript select svg math object datalist".split())
#: Elements inside a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
                           "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary "
                           "table ul li dt dd".split())
#: Elements around which no tag inside them ends anything but the table itself.
ENCLOSING = frozenset("table td th caption".split())
#: An opening tag of the key ends the last open element of the value, unless a list or table began since.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
        "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "tbody": ("thead", "tbody"), "tfoot": ("thead", "tbody")}
LISTS = frozenset("ul ol dl menu table section article aside nav".split())
TABLE_PARTS = frozenset("td th tr tbody tfoot".split())

CONTENT_ELEMENTS = frozenset(("article", "main"))
BOILERPLATE_ELEMENTS = frozenset(("head", "nav", "header", "footer", "aside", "form", "menu", "button", "dialog"))
#: Boilerplate in class, id and role attributes whose entries are often marked up as articles themselves.
_ENTRIES = r"ads?|advert[a-z0-9]*|comments?|disqus|promo[a-z0-9]*|related|replies|sponsor[a-z0-9]*"
#: Boilerplate that an article is no part of: around one, such a name speaks of the page's layout.
_LAYOUT = (r"banner|breadcrumbs?|consent|contentinfo|cookies?|copyright|disclaimer|foot(?:er)?|head(?:er)?|login|masthead|"
           r"menu|modal|nav(?:bar|igation)?|newsletter|notices?|pagination|popup|search|share|sharing|side(?:bar)?|signup|"
           r"skip|social|subscribe|toolbar|widget")
_BEFORE = "article|blog|bottom|entry|global|google|left|main|mobile|page|post|posts|primary|right|secondary|site|top|user"
_AFTER = "area|bar|block|body|box|container|content|form|inner|item|items|links?|list|section|text|title|wrap|wrapper"


def _whole(names: str) -> re.Pattern[str]:
    """Whole names, also with known words before and after: ``site-header``, but not ``has-header``."""
    known = f"{_ENTRIES}|{_LAYOUT}"
    return re.compile(rf"(?<!\S)(?:(?:{_BEFORE}|{known})[-_]+)*(?:{names})(?:[-_]+(?:{_AFTER}|{known}|\d+))*(?!\S)")


ENTRY_NAMES, LAYOUT_NAMES = _whole(_ENTRIES), _whole(_LAYOUT)

_NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
_PLAIN_END = re.compile(r"[^>=]*+>")
_VALUE = re.compile(r"=\s*+([\"'])|>")
_NAMES = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    parent: int  # number of the enclosing element
    content: bool
    boilerplate: bool


class _Finder:
    """Searches of one page for fixed strings.  What is not found once is not
    searched for again further on."""

    def __init__(self, page: str):
        self.page = page
        self.missing: set[str] = set()

    def __call__(self, wanted: str, start: int) -> int:
        if wanted in self.missing:
            return -1
        at = self.page.find(wanted, start)
        if at < 0:
            self.missing.add(wanted)
        return at


def _tag_end(page: str, at: int, find: _Finder) -> int:
    """Where the tag whose attributes start at ``at`` ends, or -1."""
    if plain := _PLAIN_END.match(page, at):
        return plain.end()
    if find(">", at) < 0:
        return -1
    while step := _VALUE.search(page, at):
        at = step.end()
        if not step[1]:
            return at
        # A quote that is never closed is an ordinary character.
        closed = find(step[1], at)
        at = closed + 1 if closed >= 0 else at
    return -1


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Pieces of a page in order: ("", "", text), ("<", name, attributes) and
    ("/", name, "").  Comments, declarations and the contents of raw elements
    are left out."""
    find, at, shown = _Finder(page), 0, 0
    while (at := find("<", at)) >= 0:
        name = _NAME.match(page, at + 1)
        if name is None:
            if page[at + 1:at + 2] not in ("!", "?", "/"):
                at += 1  # an ordinary character
                continue
            yield "", "", page[shown:at]
            if page.startswith("<!--", at):
                end = at + 5 if page.startswith("<!-->", at) else find("-->", at + 4) + 3
                at = shown = end if end > 2 else len(page)
            else:
                at = shown = find(">", at) + 1 or len(page)
            continue
        end = _tag_end(page, name.end(), find)
        if end < 0:
            break  # no tag ends after this: all that is left is text
        yield "", "", page[shown:at]
        kind, at = name[2].lower(), end
        yield ("/" if name[1] else "<"), kind, page[name.end():end - 1]
        if kind in RAW and not name[1]:
            closing = re.compile(rf"</{kind}(?=[\s/>])", re.I).search(page, at)
            at = closing.start() if closing else len(page)
        shown = at
    yield "", "", page[shown:]


class _Open(NamedTuple):
    """An open element.  The places are those of the nearest open elements, itself included."""

    name: str
    hidden: bool
    content: bool
    boilerplate: bool
    layout: bool  # boilerplate by the name of a part of the layout
    number: int  # of the enclosing block, as are the three flags before
    block: int
    enclosing: int
    group: int  # list, table or section
    table: int


def blocks_of(page: str | None) -> list[Block]:
    """The text blocks of a page in order.  White space within a block is one
    space, character references are decoded, blocks without text are left out."""
    blocks: list[Block] = []
    stack = [_Open("", False, False, False, False, 0, 0, 0, 0, 0)]
    places: defaultdict[str, list[int]] = defaultdict(list)  # of open elements in the stack, by name
    parts: list[str] = []
    linked = elements = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            top = stack[-1]
            blocks.append(Block(text, min(linked, len(text)), top.number, top.content, top.boilerplate or top.layout))
        parts.clear()
        linked = 0

    def close(place: int) -> None:
        while len(stack) > place:
            places[stack.pop().name].pop()

    def close_last(names: tuple[str, ...], outside: int) -> None:
        """Ends the last of the open elements of these names, if it lies inside ``outside``."""
        place = max((places[name][-1] for name in names if places[name]), default=0)
        if place > outside:
            close(place)

    for kind, name, rest in tokens(page or ""):
        if not kind:
            if rest and not stack[-1].hidden:
                parts.append(rest)
                linked += len(rest) if places["a"] else 0
            continue
        inline = name in INLINE
        if not inline and not stack[-1].hidden:
            end_block()
        top = stack[-1]
        if kind == "/":
            outside = 0 if name == "table" else top.table if name in TABLE_PARTS else top.block if inline else top.enclosing
            close_last((name,), outside)
            continue
        if name in VOID:
            continue
        if name in ENDS_PARAGRAPH:
            if places["svg"] and not places["foreignobject"]:  # a drawing that was never closed
                close(places["svg"][0])
            close_last(("p",), stack[-1].enclosing)
        if name in ENDS:
            close_last(ENDS[name], stack[-1].table if name in TABLE_PARTS else stack[-1].group)
        top, place = stack[-1], len(stack)
        hidden = top.hidden or name in HIDDEN or name in RAW
        if name == "svg" and rest.endswith("/"):
            continue
        if inline:
            stack.append(top._replace(name=name, hidden=hidden))
        else:
            elements += 1
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(rest)).lower() \
                if "=" in rest and name != "body" else ""
            stack.append(_Open(
                name, hidden, top.content or name in CONTENT_ELEMENTS,
                top.boilerplate or name in BOILERPLATE_ELEMENTS or bool(names and ENTRY_NAMES.search(names)),
                name not in CONTENT_ELEMENTS and (top.layout or bool(names and LAYOUT_NAMES.search(names))),
                elements, place, place if name in ENCLOSING else top.enclosing,
                place if name in LISTS or name in ("td", "th") else top.group, place if name == "table" else top.table))
        places[name].append(place)
    end_block()
    return blocks

"""Visible text of HTML pages, laid out as a reader sees it.

A page is parsed into a tree that repairs what browsers repair: end tags that
may be left out are implied, stray ones are ignored.  Elements that are never
shown, or are hidden by an attribute or an inline style, are left out with
all they hold.  What remains is rendered with blocks on lines of their own,
blank lines between paragraphs, list items marked and indented, and table
cells aligned in columns.  Everything visible is kept, navigation and footers
too: choosing the main content is not this step's concern.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_left
from collections.abc import Generator, Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The renderer runs on executors; ship it by value so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title meta link object iframe canvas audio video datalist "
                   # parts of formulas and drawings that are not shown
                   "annotation annotation-xml mphantom defs desc metadata symbol clippath mask marker pattern".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCK = SPACED | frozenset("address article aside body caption center dd details dialog div dt fieldset figcaption footer "
                           "form header html legend li main nav section summary tbody tfoot thead tr".split())
# These have lines of their own too, but may stand in a paragraph.
OWN_LINES = BLOCK | frozenset("option text textarea".split())
# A start tag ends an open element of these kinds, unless one of the second kinds is nearer.
IMPLIED_ENDS = {
    "li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)),
    "tr": ("tr td th caption", ("table",)), "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table")),
    "tbody": ("tbody thead tfoot tr td th caption", ("table",)), "tfoot": ("tbody thead tr td th", ("table",)),
    "thead": ("caption", ("table",)), "option": ("option", ("select",)), "optgroup": ("option optgroup", ("select",)), "body": ("head", ()),
}
# Any other start tag, and any text, ends an open head.
IN_HEAD = frozenset("html head title meta link base style script noscript template".split())
HIDDEN_STYLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")


# Kinds of input whose value is not shown as text.
WORDLESS = frozenset("checkbox color file hidden image password radio range".split())
# More columns or rows than this a cell can't span.
MAX_SPAN = 1000
# Lines of lists nested deeper than this many columns are not indented further.
MAX_INDENT = 200
DEEP = " " * MAX_INDENT


class Element:
    __slots__ = ("tag", "children", "hidden", "foreign", "values")

    def __init__(self, tag: str, hidden: bool = False, foreign: bool = False, values: dict[str, str | None] | None = None):
        self.tag, self.children, self.hidden, self.values = tag, [], hidden, values or {}
        # In a formula or drawing, where any element may close itself.
        self.foreign = foreign

    def number(self, name: str) -> int | None:
        """A whole number given as an attribute."""
        value = (self.values.get(name) or "").strip()
        return int(value) if re.fullmatch("-?[0-9]{1,9}", value) else None

    @property
    def closed(self) -> bool:
        """Whether the element shows nothing but its summary."""
        return self.tag == "details" and "open" not in self.values


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        # Whether the last select shows one option only, and which.
        self.one_option, self.shown = False, None

    def _close(self, tags: tuple[str, ...], within: tuple[str, ...], implied: bool = True) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                # An implied end is that of the outermost of them: a new row also ends the last one's cell.
                while implied and i > 1 and self.open[i - 1].tag in tags:
                    i -= 1
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in IMPLIED_ENDS:
            ends, within = IMPLIED_ENDS[tag]
            self._close(tuple(ends.split()), within)
        if tag in BLOCK:
            self._close(("p",), ("td", "th", "li", "div", "table", "button"))
        values = dict(attrs)
        hidden = (tag in UNSEEN or "hidden" in values or bool(HIDDEN_STYLE.search(values.get("style") or ""))
                  or (tag == "dialog" and "open" not in values) or (self.open[-1].closed and tag != "summary"))
        parent = self.open[-1]
        foreign = tag in ("svg", "math") or (parent.foreign and parent.tag != "foreignobject")
        element = Element(tag, hidden, foreign, values)
        if tag == "input" and (values.get("type") or "").lower() not in WORDLESS:
            element.children.append(values.get("value") or "")
        if tag == "select":
            self.one_option, self.shown = "multiple" not in values and (values.get("size") or "1").strip() in ("0", "1"), None
        elif tag == "option" and self.one_option:
            self._choose(element, values)
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def _choose(self, option: Element, values: dict[str, str | None]) -> None:
        """A closed select shows its last selected option, or else the first that is not disabled."""
        option.hidden = not ("selected" in values or (self.shown is None and "disabled" not in values))
        if not option.hidden:
            if self.shown is not None:
                self.shown.hidden = True
            self.shown = option

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1].foreign:
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close((tag,), ("table",) if tag not in ("table", "html", "body", "div", "article") else (), implied=False)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and SPACE.sub("", data):
            self.open.pop()
        if not self.open[-1].closed:
            self.open[-1].children.append(data)


def _width(text: str) -> int:
    """Columns a text takes: wide characters take two, combining ones none."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class _Lines:
    """Collects text into lines; runs of white space count as one space, and lines have none at their ends."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.blank = False

    def text(self, data: str) -> None:
        self.parts.append(data)

    def end_line(self) -> None:
        line = SPACE.sub(" ", "".join(self.parts)).strip(" ")
        self.parts = []
        if line:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        self.blank = False
        self.lines += lines

    def end_block(self, spaced: bool) -> None:
        self.end_line()
        self.blank = self.blank or spaced


def _rows(table: Element) -> Iterator[Element]:
    for child in table.children:
        if isinstance(child, Element) and not child.hidden:
            if child.tag == "tr":
                yield child
            elif child.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(child)


# The functions below render nested parts by yielding them to :func:`_run`, not by
# calling each other: pages may nest deeper than Python's own calls.
Task = Generator["Task", list[str] | None, list[str] | None]


def _run(task: Task) -> list[str] | None:
    """The result of a task that yields the tasks whose results it needs."""
    waiting, result = [task], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as done:
            waiting.pop()
            result = done.value
    return result


def _table(element: Element, out: _Lines) -> Task:
    for child in element.children:  # captions and misplaced content come first, as browsers show them
        if isinstance(child, str) or (not child.hidden and child.tag not in ("tr", "thead", "tbody", "tfoot")):
            yield _render([child], out)
    out.end_line()
    # Rows of (first column, column after the last, lines); ``taken`` has the rows that cells from above still reach into.
    grid, taken = [], {}
    for row in _rows(element):
        yield _render([c for c in row.children if isinstance(c, str) or c.tag not in ("td", "th")], out)
        out.end_line()
        cells, column, below = [], 0, {}
        for cell in row.children:
            if isinstance(cell, str) or cell.tag not in ("td", "th") or cell.hidden:
                continue
            while taken.get(column):
                column += 1
            wide, high = (min(cell.number(name) or 1, MAX_SPAN) for name in ("colspan", "rowspan"))
            cells.append((column, column + max(wide, 1), (yield _lines_of(cell.children))))
            below.update(dict.fromkeys(range(*cells[-1][:2]), high - 1))
            column = cells[-1][1]
        taken = {c: n - 1 for c, n in taken.items() if n > 1} | {c: n for c, n in below.items() if n > 0}
        if any(lines for _, _, lines in cells):
            grid.append(cells)
    if grid:
        out.add(_aligned(grid))


def _aligned(grid: list[list[tuple[int, int, list[str]]]]) -> list[str]:
    """The lines of a table, each cell starting where its column does."""
    columns = sorted({first for row in grid for first, _, _ in row})
    widths = dict.fromkeys(columns, 0)
    # Cells over fewer columns first; wider ones then stretch their last column as far as needed.
    for first, end, lines in sorted((c for row in grid for c in row), key=lambda c: c[1] - c[0]):
        covered = columns[bisect_left(columns, first):bisect_left(columns, end)]
        room = sum(widths[c] + 2 for c in covered) - 2
        widths[covered[-1]] += max(0, max(map(_width, lines), default=0) - room)
    starts = dict(zip(columns, accumulate((widths[c] + 2 for c in columns), initial=0)))
    out = []
    for row in grid:
        for k in range(max(len(lines) for _, _, lines in row)):
            line, at = [], 0
            for first, _, lines in row:
                if k < len(lines):
                    line.append(" " * (starts[first] - at) + lines[k])
                    at = starts[first] + _width(lines[k])
            out.append("".join(line).rstrip(" "))
    return out


def _list(element: Element, out: _Lines) -> Task:
    items = [c for c in element.children if isinstance(c, Element) and c.tag == "li" and not c.hidden]
    step = -1 if "reversed" in element.values else 1
    number = element.number("start")
    if number is None:
        number = len(items) if step < 0 else 1
    for child in element.children:
        if isinstance(child, Element) and child.tag == "li":
            if child.hidden:
                continue
            lines = yield _lines_of(child.children)
            if child.number("value") is not None:
                number = child.number("value")
            mark = f"{number}. " if element.tag == "ol" else "- "
            number += step
            if lines:
                out.end_line()
                indent = " " * len(mark)
                out.add([mark + lines[0], *[indent + line if line and not line.startswith(DEEP) else line for line in lines[1:]]])
        else:
            yield _render([child], out)


def _render(children: list, out: _Lines) -> Task:
    work = list(reversed(children))
    while work:
        node = work.pop()
        if isinstance(node, str):
            out.text(node)
        elif callable(node):
            node()
        elif node.hidden:
            continue
        elif node.tag == "br":
            out.end_line()
        elif node.tag in OWN_LINES:
            spaced = node.tag in SPACED
            out.end_block(spaced)
            if node.tag in ("pre", "textarea"):
                text = "".join(_texts(node)).strip("\n")
                if text.strip():
                    out.add([line.rstrip() for line in text.split("\n")])
            elif node.tag == "table":
                yield _table(node, out)
            elif node.tag in ("ul", "ol"):
                yield _list(node, out)
            else:
                work.append(lambda spaced=spaced: out.end_block(spaced))
                work += reversed(node.children)
                continue
            out.end_block(spaced)
        else:
            work += reversed(node.children)


def _texts(element: Element) -> Iterator[str]:
    work = list(reversed(element.children))
    while work:
        node = work.pop()
        if isinstance(node, str):
            yield node
        elif node.tag == "br":
            yield "\n"
        elif not node.hidden:
            work += reversed(node.children)


def _lines_of(children: list) -> Task:
    out = _Lines()
    yield _render(children, out)
    out.end_line()
    return out.lines


def render(html: str | None) -> str:
    """The visible text of a page; empty for a null, empty or wholly hidden one."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(_run(_lines_of(builder.root.children)))


def extract_text(pages: DataFrame, *keep: str) -> DataFrame:
    """``text`` for each row of ``pages``, rendered from its ``html``; the columns named in ``keep`` stay.

    A null, empty or wholly hidden page has an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([render(h) for h in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in keep], text], names=[*keep, "text"])

    kept = pages.select(*keep, "html")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema if f.name in keep)
    return kept.mapInArrow(run, f"{fields}text string")

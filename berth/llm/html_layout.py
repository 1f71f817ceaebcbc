"""The visible text of HTML pages, laid out as a browser would show it in plain text.

A tree builder reads tags one by one, closes elements whose end tags are
implied, and lays every element out when it closes: blocks start new lines,
paragraphs keep a blank line around them, lists get bullets or numbers, and
table cells are aligned in columns.  Only open elements are kept, so depth and
length of a page are not limited.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                 r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr basefont bgsound".split())
#: What may stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("title meta link base basefont bgsound style script noscript noframes template".split())
UNSEEN = frozenset("head script style template noscript title iframe object audio video canvas datalist "
                   "defs symbol desc metadata".split())
RAW = frozenset("script style title textarea iframe noscript xmp".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset hr".split())
BLOCKS = SPACED | frozenset("html body div section article aside header footer nav main address form li dt dd figcaption "
                            "caption details summary legend option optgroup center menu tr td th thead tbody tfoot text".split())
#: What an opening tag closes, and the elements beyond which it does not look.
IMPLIED_ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th caption", "table"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select"),
    "optgroup": ("option optgroup", "select"), "body": ("head", "html"),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ("thead tbody tfoot tr td th caption", "table")),
}
IMPLIED_ENDS = {tag: (frozenset(ends.split()), frozenset(stops.split())) for tag, (ends, stops) in IMPLIED_ENDS.items()}
#: Where cells, rows and row groups belong; other elements open inside the nearest of these end before them.
SECTIONS = frozenset("table thead tbody tfoot".split())
PLACES = {"td": SECTIONS | {"tr", "template"}, "th": SECTIONS | {"tr", "template"}, "tr": SECTIONS | {"template"},
          **dict.fromkeys(("thead", "tbody", "tfoot"), frozenset(["table", "template"]))}
#: What opens between a tag and the element that it stands in directly.
IMPLIED_STARTS = {("tr", "table"): "tbody", **{(cell, place): "tr" for cell in ("td", "th") for place in SECTIONS}}
#: The most rows a cell can span; a span of 0 rows reaches to the end of the row group.
MOST_ROWS = 65534
ENDS_PARAGRAPH = BLOCKS - frozenset("text html body li dt dd caption option optgroup tr td th thead tbody tfoot".split())


#: Lines of a table cell, and the columns and rows it spans.
Cell = tuple[list[str], int, int]


class Element:
    """An open element: whether it shows, and for blocks the lines laid out so far and the line being written."""

    __slots__ = ("tag", "hidden", "pre", "block", "lines", "run", "gap", "number", "rows", "across", "down")

    def __init__(self, tag: str, hidden: bool, pre: bool, block: Element | None) -> None:
        self.tag, self.hidden, self.pre, self.block = tag, hidden, pre, block or self
        self.lines, self.run, self.gap, self.number, self.rows = [], [], False, 0, []
        self.across = self.down = 1

    def end_line(self) -> None:
        if self.run:
            text, self.run = "".join(self.run), []
            if self.pre:
                self.add(text.removesuffix("\n").split("\n"), False)
            else:
                parts = [BLANKS.sub(" ", part).strip(" ") for part in text.split("\v")]
                if len(parts) > 1 and not parts[-1]:
                    parts.pop()  # a break at the end of a block shows nothing
                self.add(parts if any(parts) else [], False)

    def add(self, lines: list[str], spaced: bool) -> None:
        """Put finished lines below the others, with a blank line between if either side asks for one."""
        if lines:
            if self.lines and (spaced or self.gap):
                self.lines.append("")
            self.lines += lines
            self.gap = spaced


def _placed(rows: list[list[Cell]]) -> Iterator[tuple[int, int, int, list[str]]]:
    """(row, first column, end column, lines) of every cell; one that spans rows keeps its columns in those below."""
    held: list[tuple[int, int, int]] = []
    for at, row in enumerate(rows):
        held = sorted(span for span in held if span[2] > at)
        column, passed, reaching = 0, 0, []
        for lines, across, down in row:
            while passed < len(held) and held[passed][0] <= column:
                column = max(column, held[passed][1])
                passed += 1
            yield at, column, column + across, lines
            if down > 1:
                reaching.append((column, column + across, at + down))
            column += across
        held += reaching


def _table_lines(rows: list[list[Cell]]) -> list[str]:
    """The rows with every column as wide as its widest line; a spanning cell widens the last column it covers."""
    cells = list(_placed(rows))
    columns = sorted({first for _, first, _, _ in cells})
    cells = [(row, bisect_left(columns, first), bisect_left(columns, end), lines) for row, first, end, lines in cells]
    widths = [0] * len(columns)
    for _, first, end, lines in sorted(cells, key=lambda cell: cell[2] - cell[1]):
        room = sum(widths[first:end]) + 2 * (end - first - 1)
        widths[end - 1] += max(0, max(map(len, lines), default=0) - room)
    margins = [0, *accumulate(width + 2 for width in widths)]
    out = []
    for _, row in groupby(cells, key=lambda cell: cell[0]):
        row = list(row)
        for at in range(max(len(lines) for *_, lines in row)):
            line = ""
            for _, first, _, lines in row:
                if at < len(lines):
                    line = line.ljust(margins[first]) + lines[at]
            out.append(line.rstrip())
    return out


def _number(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch("[0-9]{1,9}", value) else None


class Page:
    """Builds and lays out one page."""

    def __init__(self) -> None:
        self.open, self.counts = [Element("", False, False, None)], Counter()

    def text(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._close()
        top = self.open[-1]
        if data and not top.hidden:
            top.block.run.append(data.replace("\v", " "))

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close()
        ends, stops = IMPLIED_ENDS.get(tag, (frozenset(), frozenset()))
        self._close_up_to(ends, stops)
        if tag in PLACES and any(self.counts[place] for place in PLACES[tag]):
            while self.open[-1].tag not in PLACES[tag]:
                self._close()
        if implied := IMPLIED_STARTS.get((tag, self.open[-1].tag)):
            self.start(implied, "")
        if tag in ENDS_PARAGRAPH:
            self._close_up_to(frozenset(["p"]), BLOCKS - {"p"})
        above = self.open[-1]
        values = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes)} if attributes.strip(
            " /") else {}
        hidden = above.hidden or tag in UNSEEN or "hidden" in values or bool(HIDING_STYLE.search(values.get("style", "")))
        if tag == "br" and not hidden:
            above.block.run.append("\n" if above.block.pre else "\v")
        elif tag == "hr" and not hidden:
            above.block.end_line()
            above.block.gap = True
        if tag in VOID or attributes.endswith("/") and self.counts["svg"]:
            return
        element = Element(tag, hidden, above.pre or tag in ("pre", "textarea", "xmp"), None if tag in BLOCKS else above.block)
        if tag in BLOCKS and not hidden:
            above.block.end_line()
            if tag in ("td", "th"):
                element.across = min(1000, _number(values.get("colspan")) or 1)
                down = _number(values.get("rowspan"))
                element.down = MOST_ROWS if down == 0 else min(MOST_ROWS, down or 1)
            elif tag == "ol" and re.fullmatch(r"-?\d{1,9}", values.get("start", "")):
                element.number = int(values["start"]) - 1
        self.open.append(element)
        self.counts[tag] += 1

    def end(self, tag: str) -> None:
        stops = frozenset(["table"]) if tag in ("td", "th", "tr", "li", "p", "div", "form") else frozenset()
        self._close_up_to(frozenset([tag]), stops, once=True)

    def _close_up_to(self, tags: frozenset, stops: frozenset, once: bool = False) -> None:
        """Close the open elements from the innermost to the outermost of ``tags`` (the first, if ``once``)."""
        found = 0
        if not any(self.counts[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                found = at
                if once:
                    break
            elif self.open[at].tag in stops:
                break
        while found and len(self.open) > found:
            self._close()

    def _close(self) -> None:
        own = self.open.pop()
        above = self.open[-1].block
        self.counts[own.tag] -= 1
        if own.block is not own or own.hidden:
            return
        own.end_line()
        lines, tag = own.lines, own.tag
        if tag in ("td", "th") and above.tag == "tr":
            above.rows.append((lines, own.across, own.down))
        elif tag == "tr" and above.tag in SECTIONS:
            if own.rows:
                above.add(lines, False)  # text between cells stands before the table
            above.rows.append(own.rows or [(lines, 1, 1)])
        elif tag in ("thead", "tbody", "tfoot") and above.tag == "table":
            # A cell reaches down to the end of its row group at most.
            above.rows += [[(cell, across, min(down, len(own.rows) - at)) for cell, across, down in row]
                           for at, row in enumerate(own.rows)]
            above.add(lines, False)
        elif tag == "table":
            above.add(lines + _table_lines(own.rows), True)
        elif own.rows:
            above.add(lines + [line for cell in own.rows for part in (cell if isinstance(cell, list) else [cell])
                               for line in part[0]], tag in SPACED)
        elif tag == "li" and lines:
            above.number += 1
            mark = f"{above.number}. " if above.tag == "ol" else "- "
            above.add([mark + lines[0], *(" " * len(mark) + line if line else "" for line in lines[1:])], False)
        elif tag in ("dd", "blockquote"):
            above.add(["  " + line if line else "" for line in lines], tag in SPACED)
        else:
            nested = tag in ("ul", "ol") and above.tag == "li"
            above.add(lines, tag in SPACED and not nested)

    def finish(self) -> str:
        while len(self.open) > 1:
            self._close()
        self.open[0].end_line()
        return "\n".join(self.open[0].lines)


def visible_text(page: str | None) -> str:
    """The laid-out text of one page; empty for null, empty or invisible pages."""
    if not page:
        return ""
    built, at, lowered = Page(), 0, None
    while found := TAG.search(page, at):
        built.text(html.unescape(page[at:found.start()]))
        at = found.end()
        closing, name, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not name:
            continue
        tag = name.lower()
        if closing:
            built.end(tag)
            continue
        built.start(tag, attributes)
        if tag in RAW:
            lowered = lowered or re.sub("[A-Z]+", lambda m: m[0].lower(), page)
            end = lowered.find(f"</{tag}", at)
            end = len(page) if end < 0 else end
            built.text(html.unescape(page[at:end]))
            at = end
    built.text(html.unescape(page[at:]))
    return built.finish()


def extract_text(pages: DataFrame, key: str = "page_id", page: str = "html") -> DataFrame:
    """One row (page_id, text, n_lines) per row of ``pages`` with the visible text of its HTML.

    Null, empty and wholly hidden pages give an empty text and no lines; broken
    markup is read as far as it goes; repeated rows and null ids stay; an empty
    table gives none.
    """
    def render(batches):
        for batch in batches:
            texts = [visible_text(value) for value in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), pa.array(texts, pa.string()),
                 pa.array([text.count("\n") + 1 if text else 0 for text in texts], pa.int64())],
                names=["page_id", "text", "n_lines"])

    return pages.select(F.col(key).cast("long").alias("page_id"), F.col(page).alias("html")).mapInArrow(
        render, "page_id long, text string, n_lines long")

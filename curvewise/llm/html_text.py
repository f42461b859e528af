"""The visible text of web pages, laid out as a reader sees it.

The tree of a page is built with the end tags that HTML lets authors leave out,
hidden parts are passed over, and each element is laid out when it closes:
blocks on lines of their own, paragraphs with an empty line around them, list
items with their mark, and the cells of a table in aligned columns, those that
span several rows or columns included.  Style rules of the page that hide or show
single elements are followed.  Nothing visible is left out, navigation and
advertisements included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import escape, unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from curvewise.llm.page_styles import PageStyles
from curvewise.llm.pretokens import texts_of

# Elements by what they do in a layout.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr".split())
BLOCKS = PARAGRAPHS | set(
    "html body address article aside center details dialog dd div dt fieldset figcaption footer form header "
    "hgroup legend li main menu nav optgroup option search section summary caption colgroup thead tbody tfoot tr td th".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head title script style template noscript noframes noembed iframe object audio video canvas datalist".split())
# Parts of drawings and formulas that are not shown where they stand.
UNDRAWN = {"svg": set("defs desc metadata symbol clippath mask marker pattern".split()),
           "math": {"annotation", "annotation-xml", "mphantom"}}
# Labels of a drawing and cells of a formula stand apart.
APART = {"text", "mtd"}
RAW = {"script", "style", "title", "textarea", "noframes", "noembed", "iframe"}

# What a start tag closes, and the elements beyond which it closes nothing.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"td", "th", "tr"}, {"table"}),
} | {x: ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}) for x in ("thead", "tbody", "tfoot")}
CLOSES_P = BLOCKS - {"html", "body", "td", "th", "tr", "thead", "tbody", "tfoot", "caption", "colgroup", "option", "optgroup", "legend"}
P_SCOPE = {"td", "th", "table", "caption", "button", "object"}

TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|$)", re.S)
ATTRIBUTE = re.compile(r"([^\s\"'>/=][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>\"']*)))?")
MAY_HIDE = re.compile(r"hidden|display|visibility", re.I)
# Inputs that show no text, and the labels of buttons without a value.
TEXTLESS = set("hidden checkbox radio file color range image password".split())
LABELS = {"submit": "Submit", "reset": "Reset"}
NUMBER = re.compile(r"\s*(\d{1,9})")
WHITE = re.compile(r"[ \t\n\r\f]+")

# Deeper elements are laid out as if they stood side by side.
MAX_DEPTH = 200
# Cells of a column are filled up to its widest cell, but to no more than this.
CELL_WIDTH = 40
# Columns beyond these are not aligned; cells span no more than these.
MAX_COLUMNS = 1000
MAX_ROWS = 65534


# Text of a cell, and how many columns and rows it takes up.
Cell = tuple[str, int, int]


class Box:
    """An element that lays out its own content."""

    def __init__(self, tag: str, number: int = 0) -> None:
        self.tag, self.number = tag, number
        self.lines: list[str] = []      # finished lines
        self.line: list[str] = []       # pieces of the line being filled
        self.gap = False                # an empty line is due before the next text
        self.rows: list[list[Cell]] = []
        self.spans = (1, 1)             # columns and rows that a cell takes up

    def end_line(self) -> None:
        text = "".join(self.line)
        self.line = []
        text = text.strip("\n") if self.tag == "pre" else WHITE.sub(" ", text).strip(" ")
        if text:
            self.put(text.split("\n"))

    def put(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


def attributes_of(source: str) -> dict[str, str]:
    """Values by name in small letters; of a repeated name the first counts."""
    found: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(source):
        found.setdefault(m[1].lower(), unescape(m[2] or m[3] or m[4] or ""))
    return found


def span_of(attributes: dict[str, str], name: str, most: int) -> int:
    """How many rows or columns a cell takes up; a ``rowspan`` of 0 means all that follow."""
    found = NUMBER.match(attributes.get(name, ""))
    if not found:
        return 1
    return min(int(found[1]), most) or (most if name == "rowspan" else 1)


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, str]]]:
    """The first column, the number of columns and the text of each cell.

    Cells that reach down from earlier rows take their place in the later ones, without text.
    """
    found: list[list[tuple[int, int, str]]] = []
    above: list[tuple[int, int, int]] = []      # first column, columns and rows left of cells that reach down
    for row in rows:
        line, column, waiting = [], 0, above
        above = [(at, columns, left - 1) for at, columns, left in waiting if left > 1]
        i = 0
        for text, columns, deep in row:
            while i < len(waiting) and waiting[i][0] <= column:
                at, taken, _ = waiting[i]
                line.append((at, taken, ""))
                column = max(column, at + taken)
                i += 1
            line.append((column, columns, text))
            if deep > 1 and column < MAX_COLUMNS:
                above.append((column, columns, deep - 1))
            column += columns
        above.sort()
        found.append(line)
    return found


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Rows as lines, with their cells in columns."""
    lines = placed(rows)
    widths = [0] * min(MAX_COLUMNS, max((at + columns for line in lines for at, columns, _ in line), default=0))
    for wide in (False, True):
        for line in lines:
            for at, columns, text in line:
                if (columns > 1) == wide and at + columns <= len(widths):
                    missing = min(len(text), CELL_WIDTH) - (sum(widths[at:at + columns]) + 2 * (columns - 1) if wide else widths[at])
                    widths[at + columns - 1] += max(0, missing)
    ends = [0, *accumulate(w + 2 for w in widths)]
    width = lambda at, columns: ends[min(at + columns, len(widths))] - ends[min(at, len(widths))] - 2
    return ["  ".join(text.ljust(width(at, columns)) for at, columns, text in line).rstrip()
            for line in lines if any(text for _, _, text in line)]


class Page:
    """Builds the tree of one page; what has closed is already text."""

    def __init__(self, styles: PageStyles) -> None:
        self.styles = styles
        self.root = Box("")
        self.boxes = [self.root]
        # Tag, its box, whether it hides all that it holds, and whether text was visible around it.
        self.open: list[tuple[str, Box | None, bool, bool]] = []
        self.count: Counter[str] = Counter()    # open elements by tag
        self.hidden = 0
        self.visible = True     # a hidden element may hold visible ones

    def text(self, data: str) -> None:
        if data and self.visible and not self.hidden:
            self.boxes[-1].line.append(unescape(data))

    def start(self, tag: str, attributes: str) -> None:
        inner, scope = ENDS.get(tag, (None, None))
        if inner:
            self.close(inner, scope, every=True)
        elif tag in CLOSES_P:
            self.close({"p"}, P_SCOPE)
        if tag == "br":
            self.boxes[-1].end_line()
        elif tag == "hr":
            self.boxes[-1].end_line()
            self.boxes[-1].gap = True
        if tag in VOID:
            if tag == "input":
                self.input(attributes_of(attributes))
            return
        inside = [x for x in UNDRAWN if self.count[x]]
        if inside and tag in APART:
            self.text(" ")
        if attributes.endswith("/") and (inside or tag in UNDRAWN):
            return
        hides, around = tag in HIDDEN or any(tag in UNDRAWN[x] for x in inside), self.visible
        if not hides and (self.styles.rules or MAY_HIDE.search(attributes)):
            display, visibility = self.shown(tag, attributes_of(attributes), "svg" in inside)
            hides, self.visible = not display, visibility
        box = None
        if tag in BLOCKS and not self.hidden and not hides:
            parent = self.boxes[-1]
            if len(self.boxes) < MAX_DEPTH:
                begin = NUMBER.match(attributes_of(attributes).get("start", "")) if tag == "ol" else None
                box = Box(tag, int(begin[1]) if begin else 1)
                if tag in ("td", "th") and "span" in attributes.lower():
                    named = attributes_of(attributes)
                    box.spans = span_of(named, "colspan", MAX_COLUMNS), span_of(named, "rowspan", MAX_ROWS)
                self.boxes.append(box)
            else:
                parent.end_line()
        self.open.append((tag, box, hides, around))
        self.count[tag] += 1
        self.hidden += hides

    def shown(self, tag: str, attributes: dict[str, str], drawing: bool) -> tuple[bool, bool]:
        """Whether an element is laid out at all, and whether its own text is visible."""
        style = self.styles.of(tag, attributes, drawing)
        display = style.get("display", "none" if "hidden" in attributes and not drawing else "")
        visibility = style.get("visibility", "inherit")
        if visibility in ("visible", "initial"):
            return display != "none", True
        return display != "none", self.visible and visibility not in ("hidden", "collapse")

    def input(self, attributes: dict[str, str]) -> None:
        """The label of a button, or what stands in a field."""
        kind = attributes.get("type", "text").lower()
        if kind not in TEXTLESS and all(self.shown("input", attributes, False)):
            self.text(f" {escape(attributes.get('value') or attributes.get('placeholder') or LABELS.get(kind, ''))} ")

    def close(self, tags: set[str], scope: set[str], every: bool = False) -> None:
        """Close the innermost of ``tags``, or all of them, that stand inside ``scope``."""
        if not any(self.count[t] for t in tags):
            return
        depth = None
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name in scope:
                break
            if name in tags:
                depth = i
                if not every:
                    break
        while depth is not None and len(self.open) > depth:
            self.pop()

    def pop(self) -> None:
        tag, box, hides, around = self.open.pop()
        self.count[tag] -= 1
        self.hidden -= hides
        marked, self.visible = self.visible, around
        if box is None:
            if tag in APART and any(self.count[x] for x in UNDRAWN):
                self.text(" ")
            if tag in BLOCKS and not self.hidden:
                self.boxes[-1].end_line()
            return
        self.boxes.pop()
        box.end_line()
        parent = self.boxes[-1]
        if tag in ("td", "th"):
            (parent.rows or parent.rows.append([]) or parent.rows)[-1].append(
                (" ".join(x.strip() for x in box.lines if x), *box.spans))
            return
        parent.end_line()
        if tag in ("tr", "thead", "tbody", "tfoot"):
            parent.rows += box.rows
            if box.lines:
                parent.put(box.lines)
            return
        lines = box.lines + aligned(box.rows)
        if tag == "li":
            mark = f"{parent.number}. " if parent.tag == "ol" else "- "
            parent.number += 1
            if marked:
                lines = [(mark if not i else " " * len(mark) if x else "") + x for i, x in enumerate(lines or [""])]
                lines[0] = lines[0].rstrip()
        elif tag in ("blockquote", "dd"):
            lines = ["  " + x if x else x for x in lines]
        apart = tag in PARAGRAPHS and not (tag in ("ul", "ol") and parent.tag == "li")
        parent.gap |= apart
        if lines:
            parent.put(lines)
            parent.gap = apart

    def result(self) -> str:
        while self.open:
            self.pop()
        self.root.end_line()
        return "\n".join(self.root.lines + aligned(self.root.rows))


def visible_text(html: str) -> str:
    """The visible text of one page."""
    page, at, size = Page(PageStyles(html)), 0, len(html)
    while at < size:
        mark = html.find("<", at)
        if mark < 0:
            page.text(html[at:])
            break
        page.text(html[at:mark])
        tag = TAG.match(html, mark)
        if not tag:
            page.text("<")
            at = mark + 1
            continue
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if not tag[1]:
            page.start(name, tag[3])
            if name in RAW and not (tag[3].endswith("/") and (page.count["svg"] or page.count["math"])):
                end = re.compile(f"</{name}(?=[\\s/>]|$)", re.I).search(html, at)
                stop = end.start() if end else size
                page.text(html[at:stop])
                at = stop
        elif name == "br":
            page.start("br", "")
        elif name not in VOID:
            page.close({name}, {"table"} - {name} if name in BLOCKS else BLOCKS)
    return page.result()


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """One row per page: ``key``, its visible ``text`` and ``n_lines``.

    A page that is null or shows nothing has the empty text and no lines.
    Each row is handled by itself, so repeated ones stay; other columns are ignored.
    """
    key_type = pages.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [visible_text(t) for t in texts_of(part.column(1))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()),
                     pa.array([t.count("\n") + 1 if t else 0 for t in texts], pa.int64())],
                    names=[key, "text", "n_lines"])

    return pages.select(key, html).mapInArrow(run, f"{key} {key_type}, text string, n_lines long")

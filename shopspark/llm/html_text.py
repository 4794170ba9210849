"""Text of web pages as a reader sees it.

Markup becomes a tree, with the end tags that HTML lets authors leave out, and
the tree is rendered: blocks start new lines, paragraphs and headings stand
apart, list items carry their mark, table columns line up, and what a browser
does not show is left out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?/][^>]*>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
SPACE = re.compile(r"[ \t\n\r\f]+")
TAG_START = re.compile(r"<(?=[a-zA-Z/!?])")
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)

# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text up to their end tag.
RAW = set("script style title textarea iframe noembed noframes noscript xmp".split())
# Elements that browsers do not show.
UNSEEN = set("head script style title template iframe noembed noframes noscript object audio video canvas datalist".split())
IN_HEAD = set("base link meta script style title template noscript".split())
# Blocks with blank lines around them, and those that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
LINED = set("html body div section article header footer nav main aside address form fieldset legend li dt dd tr td th "
            "caption figcaption details summary option optgroup thead tbody tfoot menu dialog center".split())
# An opening tag ends these open elements, as far out as the nearest element of the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"td", "th", "tr"}, {"table"}),
    **dict.fromkeys(["thead", "tbody", "tfoot"], ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}, {"table"})),
}
LIMITS = {"table", "td", "th", "caption", "button", "object", "template"}  # a paragraph inside does not end one outside
BLOCKS = SPACED | LINED | LIMITS  # the end tag of an element in a line does not end these
# Input fields whose value is not shown as text.
NO_TEXT = set("hidden checkbox radio file image password color range".split())
WIDEST = 60  # after a longer cell, the rest of its row goes on below, in its own columns


class Node:
    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def attribute(self, name: str) -> str | None:
        for match in ATTRIBUTE.finditer(self.attributes):
            if match[1].lower() == name:
                return unescape((match[2] or "").strip("\"'"))
        return None

    def number(self, name: str, default: int, most: int = 1000) -> int:
        value = (self.attribute(name) or "").strip()
        return min(int(value), most) if value.isascii() and value.isdigit() and len(value) < 10 else default

    def hidden(self) -> bool:
        if self.tag in UNSEEN:
            return True
        if not self.attributes:
            return False
        return (self.attribute("hidden") is not None or bool(NOT_DISPLAYED.search(self.attribute("style") or ""))
                or self.tag == "dialog" and self.attribute("open") is None)

    def visible(self, inherited: bool) -> bool:
        """Whether text shows right inside; unlike a hidden element, an invisible one may hold visible ones."""
        own = VISIBILITY.findall(self.attribute("style") or "") if self.attributes else []
        return own[-1].lower() == "visible" if own else inherited


def parse(html: str) -> Node:
    root = Node("html")
    stack, at, text_from = [root], 0, 0
    places: dict[str, list[int]] = defaultdict(list)  # where in the stack the open elements of each tag are

    def nearest(tags: set[str]) -> int:
        return max((places[tag][-1] for tag in tags if places[tag]), default=0)

    def start(node: Node) -> None:
        places[node.tag].append(len(stack))
        stack.append(node)

    def cut(depth: int) -> None:
        while len(stack) > depth:
            places[stack.pop().tag].pop()

    def end(tags: set[str], limits: set[str], implied: bool = True) -> None:
        """End the nearest open element of ``tags``; without an end tag of its own, also those of ``tags`` right around it."""
        last = nearest(tags)
        if last > nearest(limits):
            while implied and last > 1 and stack[last - 1].tag in tags:
                last -= 1
            cut(last)

    def add_text(text: str) -> None:
        if text:
            if stack[-1].tag == "head" and not text.isspace():
                cut(len(stack) - 1)
            stack[-1].children.append(unescape(text) if "&" in text else text)

    while (opening := TAG_START.search(html, at)) and (match := TAG.match(html, opening.start())):
        add_text(html[text_from:match.start()])
        at = text_from = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            limits = BLOCKS if tag not in BLOCKS else {"table", "td", "th"} if tag in ("div", "body", "html") else {"table"}
            end({tag}, limits - {tag}, implied=False)
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            cut(len(stack) - 1)
        if tag in ("html", "body") and len(stack) > 1:
            continue
        if tag in SPACED or tag in LINED:
            end({"p"}, LIMITS)
        if tag in ENDS:
            end(*ENDS[tag])
        node = Node(tag, match[3])
        stack[-1].children.append(node)
        if tag in RAW:
            close = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            stop = close.start() if close else len(html)
            node.children.append(html[at:stop] if tag != "textarea" else unescape(html[at:stop]))
            at = text_from = stop
            start(node)
        elif tag not in VOID:  # others can't close themselves
            start(node)
    # A tag that the page never ends is text, like all that follows it.
    add_text(html[text_from:])
    return root


class Page:
    """Text under construction: spaces and line breaks wait until something follows them."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.indent = 0, False, ""
        self.marked = False  # a list mark was written, and its text goes beside it

    def gap(self, lines: int) -> None:
        if self.marked:
            return
        self.breaks, self.space = max(self.breaks, lines), False

    def write(self, text: str) -> None:
        if self.breaks and self.parts:
            self.parts.append("\n" * self.breaks)
        if self.indent and (self.breaks or not self.parts):
            self.parts.append(self.indent)
        elif self.space and self.parts and not self.breaks:
            self.parts.append(" ")
        self.breaks, self.space, self.marked = 0, False, False
        self.parts.append(text)

    def flow(self, text: str) -> None:
        words = SPACE.sub(" ", text)
        if words.startswith(" "):
            self.space = True
        if words != " ":
            self.write(words.strip(" "))
            self.space = words.endswith(" ")

    def text(self) -> str:
        return "".join(self.parts).replace("\xa0", " ")


class Table:
    def __init__(self) -> None:
        self.rows: list[dict[int, list[str]]] = []
        self.taken: dict[int, int] = {}  # columns held by cells from rows above, with the rows left
        self.column = 0

    def start_row(self) -> None:
        self.taken = {column: left - 1 for column, left in self.taken.items() if left > 1} if self.rows else {}
        self.rows.append({})
        self.column = 0

    def add(self, text: str, node: Node) -> None:
        if not self.rows:
            self.start_row()
        while self.taken.get(self.column, 0) > 0 and self.column not in self.rows[-1]:
            self.column += 1
        self.rows[-1][self.column] = text.split("\n")
        span, down = max(1, node.number("colspan", 1)), max(1, node.number("rowspan", 1))
        if down > 1:
            self.taken.update(dict.fromkeys(range(self.column, self.column + span), down))
        self.column += span

    def lines(self) -> Iterator[str]:
        widths: dict[int, int] = {}
        for row in self.rows:
            for column, cell in row.items():
                widths[column] = max(widths.get(column, 0), *(len(x) for x in cell if len(x) <= WIDEST), 0)
        begins, begin = {}, 0
        for column in sorted(column for column, width in widths.items() if width or any(any(r.get(column, ())) for r in self.rows)):
            begins[column], begin = begin, begin + widths[column] + 2
        for row in self.rows:
            for line in range(max(map(len, row.values()), default=0)):
                text = ""
                for column, begin in begins.items():
                    if column in row and line < len(row[column]) and row[column][line]:
                        if begin and len(text) > begin - 2:
                            yield text
                            text = ""
                        text = text.ljust(begin) + row[column][line]
                if text:
                    yield text


def render(root: Node) -> str:
    page, pages = Page(), []
    tables: list[Table] = []
    lists: list[list] = []  # tag and next number of each open list
    literal = 0
    steps: list[tuple] = [(root, False, True)]
    while steps:
        node, leaving, shown = steps.pop()
        if isinstance(node, str):
            if not shown:
                continue
            if literal:
                page.write(node) if node else None
            else:
                page.flow(node)
            continue
        tag = node.tag
        if not leaving:
            if node.hidden():
                continue
            shown = node.visible(shown)
            steps.append((node, True, shown))
            steps.extend((child, False, shown) for child in reversed(node.children))
        space = 2 if tag in SPACED and not (tag in ("ul", "ol") and len(lists) > leaving) else 1
        if tag == "br":
            if not leaving:
                page.breaks, page.space = page.breaks + 1, False
        elif tag == "input":
            if shown and not leaving and (node.attribute("type") or "").lower() not in NO_TEXT:
                page.flow(node.attribute("value") or " ")
        elif tag in ("td", "th") and tables:
            if leaving:
                text, (page, lists) = page.text(), pages.pop()
                tables[-1].add(text, node)
            else:
                pages.append((page, lists))
                page, lists = Page(), []
        elif tag == "tr" and tables:
            if not leaving:
                tables[-1].start_row()
        elif tag in SPACED or tag in LINED:
            page.gap(space)
            if tag == "table":
                if leaving:
                    for line in tables.pop().lines():
                        page.write(line)
                        page.gap(1)
                    page.gap(2)
                else:
                    tables.append(Table())
            elif tag in ("ul", "ol"):
                if leaving:
                    lists.pop()
                else:
                    lists.append([tag, node.number("start", 1, 10**9)])
                page.indent = "  " * (len(lists) - 1) if not leaving else "  " * len(lists) if lists else ""
            elif tag == "li":
                depth = max(0, len(lists) - 1)
                if leaving:
                    page.marked, page.indent = False, "  " * depth
                    page.gap(1)
                else:
                    mark = "-"
                    if lists and lists[-1][0] == "ol":
                        mark = f"{lists[-1][1]}."
                        lists[-1][1] += 1
                    page.indent = "  " * depth
                    if shown:
                        page.write(mark)
                        page.marked, page.space = True, True
                    page.indent = "  " * (depth + 1)
            elif tag == "pre":
                literal += -1 if leaving else 1
    return page.text()


def visible_text(html: str | None) -> str | None:
    """Rendered text of one page; null stays null."""
    return None if html is None else render(parse(html))


def render_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``text``: all text that a browser shows, laid out in lines.

    Null markup gives null, markup without visible text an empty text, and text
    without markup itself with white space collapsed. Left out are scripts,
    styles, the head, comments, and elements hidden by attribute or inline
    style; closed ``details`` stay, since a reader can open them. Broken markup
    is repaired as far as tags allow, at any depth. Rows are independent: repeated rows
    give repeated texts. A column named text is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(value.as_py()) for value in batch.column(html)], pa.string())
            kept = [name for name in batch.schema.names if name not in ("text", html)]
            yield batch.select(kept).append_column("text", texts)

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema if f.name not in ("text", html))
    return pages.mapInArrow(run, f"{schema}text string")


def extract_pages(spark: SparkSession, location: str) -> DataFrame:
    """Visible text of all stored pages."""
    return render_pages(spark.read.parquet(f"{location}/pages.parquet"))

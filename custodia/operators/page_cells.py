"""Read the fourteen raw cells of a booking page by table, row and cell position.

This is the only Python stage of the system. It runs as an Arrow-batched
pandas UDF over the ``html`` column alone, one parse per page, and returns the
cells as a struct; everything after it is built-in Spark expressions.

Addressing rules:

* table ``n`` is a ``table`` element that is the n-th ``table`` among its
  siblings; matches from all parents are pooled in document order;
* row ``r`` is the r-th ``tr`` that is a direct child of that table, so rows
  wrapped in ``tbody`` do not count;
* cells are the ``td`` children of the row (``th`` is not a cell);
* a cell's text is all descendant text with entities decoded, and tags add no
  separator (``a<br>b`` reads ``ab``); it is not trimmed.

A page missing any of the fourteen cells yields NULL fields and names the
first missing one.
"""

from __future__ import annotations

import html as html_lib
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.schemas import RAW_FIELDS

# (fields, table position, row position) of each cell group, in page order.
LAYOUT = (
    (("id", "name", "dob", "race", "sex", "height", "weight"), 1, 2),
    (("booked_date", "housing_location", "visiting_information", "bail_amount"), 2, 2),
    (("charges",), 2, 4),
    (("next_court_date", "courthouse_location"), 3, 2),
)

PAGE_ORDER = tuple(name for fields, _, _ in LAYOUT for name in fields)

CELLS = T.StructType(
    [T.StructField(name, T.StringType()) for name in RAW_FIELDS]
    + [T.StructField("missing", T.StringType())]
)

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CELL_TAGS = frozenset(("td", "th"))
# Containers that bound the search for an open cell or row to close.
ROW_SCOPE = frozenset(("table", "tbody", "thead", "tfoot"))
CELL_SCOPE = ROW_SCOPE | {"tr"}
ROW_TAGS = frozenset(("tr",))
PARAGRAPH = frozenset(("p",))

# One token per match: comment, declaration or processing instruction (skipped),
# raw-text element (its text is taken as it is), start or end tag, or text.
# Attributes are read once, without going back, so a page cut off within a tag takes no longer.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*>?"
    r"|<(script|style)\b[^>]*>(.*?)(?:</\1\s*>|\Z)"
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')|=)*+(?=>)|[^>]*+)>"""
    r"|([^<]+|<)",
    re.S | re.I,
)


# Most pages are written plainly: three tables in a row, whose rows and cells are all closed and hold text and inline
# tags. One expression reads their cells, with the meaning that the rules above give them; other pages get a tree.
_SKIPPED = (
    r"(?><!--.*?(?:-->|\Z)|<[!?][^>]*>?|<script\b[^>]*>.*?(?:</script\s*>|\Z)|<style\b[^>]*>.*?(?:</style\s*>|\Z)"
    r"""|</?[A-Za-z][^\s/>]*(?:(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')|=)*+(?=>)|[^>]*+)>|[^<]+|<)"""
)
_ATTRIBUTES = r"""(?:\s++[\w-]++(?:="[^"<>]*+")?+)*+\s*+"""
_INSIDE = r"""(?:[^<]++|</?(?!(?:table|tbody|thead|tfoot|tr|td|th|script|style)\b)[A-Za-z][^<>"'=]*+>)*+"""
_HEAD = rf"<th{_ATTRIBUTES}>{_INSIDE}</th>[^<]*+"
_CELL = rf"<td{_ATTRIBUTES}>{_INSIDE}</td>[^<]*+"
_ROW = rf"<tr{_ATTRIBUTES}>[^<]*+(?:{_HEAD}|{_CELL})*+</tr>[^<]*+"
_TABLE = rf"<table{_ATTRIBUTES}>[^<]*+"


def _row_with(cells: int) -> str:
    """A row with at least so many ``td``, which are captured."""
    return rf"<tr{_ATTRIBUTES}>[^<]*+" + rf"(?:{_HEAD})*+<td{_ATTRIBUTES}>({_INSIDE})</td>[^<]*+" * cells + rf"(?:{_HEAD}|{_CELL})*+</tr>[^<]*+"


# An open paragraph before a table would be closed by it, so pages with one before the tables get a tree too.
_PLAIN_PAGE = re.compile(
    rf"(?:(?!<(?:table|p)\b){_SKIPPED})*+"
    rf"{_TABLE}{_ROW}{_row_with(7)}(?:{_ROW})*+</table>[^<]*+"
    rf"{_TABLE}{_ROW}{_row_with(4)}{_ROW}{_row_with(1)}(?:{_ROW})*+</table>[^<]*+"
    rf"{_TABLE}{_ROW}{_row_with(2)}",
    re.S | re.I,
)
_TAG = re.compile("<[^>]*>")


def _plain_text(cell: str) -> str:
    """The text of a cell that holds text and inline tags only."""
    if "&" in cell:
        return "".join(map(html_lib.unescape, _TAG.split(cell)))
    return _TAG.sub("", cell) if "<" in cell else cell


class _Node:
    __slots__ = ("tag", "children", "table_no", "rows")

    def __init__(self, tag: str):
        self.tag = tag
        self.children: list = []
        self.table_no = 0  # tables seen so far among this node's children
        self.rows: list = []  # direct ``tr`` children, for tables


def _close_open(stack: list, tags: frozenset, scope: frozenset) -> None:
    for i in range(len(stack) - 1, 0, -1):
        tag = stack[i].tag
        if tag in tags:
            del stack[i:]
            return
        if tag in scope:
            return


def _parse(html: str) -> dict[int, list[_Node]]:
    """Tables by sibling position, each list in document order."""
    root = _Node("#root")
    stack = [root]
    tables: dict[int, list[_Node]] = {}
    for m in _TOKEN.finditer(html):
        _, raw, closing, name, rest, text = m.groups()
        if raw is not None:
            stack[-1].children.append(raw)
            continue
        if text is not None:
            stack[-1].children.append(html_lib.unescape(text) if "&" in text else text)
            continue
        if name is None:
            continue
        tag = name.lower()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if tag != "table" and stack[i].tag == "table":
                    break
            continue
        if tag in CELL_TAGS:
            _close_open(stack, CELL_TAGS, CELL_SCOPE)
        elif tag == "tr":
            _close_open(stack, ROW_TAGS, ROW_SCOPE)
        elif tag == "table":
            _close_open(stack, PARAGRAPH, CELL_SCOPE | CELL_TAGS)
        parent = stack[-1]
        node = _Node(tag)
        parent.children.append(node)
        if tag == "table":
            parent.table_no += 1
            tables.setdefault(parent.table_no, []).append(node)
        elif tag == "tr" and parent.tag == "table":
            parent.rows.append(node)
        if tag not in VOID_TAGS and not rest.endswith("/"):
            stack.append(node)
    return tables


def _text(node: _Node) -> str:
    parts: list[str] = []
    todo = [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            parts.append(item)
        else:
            todo.extend(reversed(item.children))
    return "".join(parts)


def _row_cells(table: _Node, row: int) -> list[_Node]:
    if len(table.rows) < row:
        return []
    return [c for c in table.rows[row - 1].children if isinstance(c, _Node) and c.tag == "td"]


def extract_cells_from_html(html: str | None) -> dict:
    """The fourteen cells of one page, or NULL fields and the first missing name."""
    empty = dict.fromkeys(RAW_FIELDS)
    if html is None:
        return {**empty, "missing": "page"}
    plain = _PLAIN_PAGE.match(html)
    if plain:
        return {**dict(zip(PAGE_ORDER, map(_plain_text, plain.groups()))), "missing": None}
    return _cells_by_tree(html, empty)


def _cells_by_tree(html: str, empty: dict) -> dict:
    tables = _parse(html)
    out: dict = {}
    for fields, table_pos, row_pos in LAYOUT:
        pooled: list[_Node] = []
        for table in tables.get(table_pos, ()):
            pooled.extend(_row_cells(table, row_pos))
        for i, name in enumerate(fields):
            if i >= len(pooled):
                return {**empty, "missing": name}
            out[name] = _text(pooled[i])
    out["missing"] = None
    return out


CELL_NAMES = tuple(f.name for f in CELLS.fields)


@F.pandas_udf(CELLS)
def _extract_cells_udf(html: pd.Series) -> pd.DataFrame:
    columns: dict[str, list] = {name: [] for name in CELL_NAMES}
    for page in html:
        cells = extract_cells_from_html(page)
        for name in CELL_NAMES:
            columns[name].append(cells[name])
    return pd.DataFrame(columns, columns=list(CELL_NAMES))


# Spark copies a deterministic function into every filter on its result, and would parse each page again there, in a
# second Python worker. It leaves other functions where they are.
_read_once = _extract_cells_udf.asNondeterministic()


def page_cells(html: Column) -> Column:
    """Struct of the fourteen raw cells plus ``missing``, from a page's HTML.

    The first use in a session ships this package to the executors, whose
    Python workers run the parser.
    """
    from pyspark.sql import SparkSession

    from custodia.session import ensure_python_stage

    active = SparkSession.getActiveSession()
    if active is not None:
        ensure_python_stage(active)
    return _read_once(html)

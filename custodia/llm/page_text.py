"""The main text of web pages, found by the ratios of text and punctuation of their tag paths.

All text nodes of a page that hang from the same root-to-leaf path of tags are
judged together: article paths hold long texts with punctuation, menus and
buttons short ones without. Both ratios are smoothed over neighbouring nodes in
page order, fused into one score and held against a threshold. The smallest
element around the chosen nodes is the article; headings and short paragraphs
inside it belong to it too. Elements that declare themselves furniture (menus,
adverts, controls of forms, comments) never count, unless they only wrap the page.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.session import ensure_python_stage

START = re.compile(r"<(?:(!--)|[!?]|/(?![a-zA-Z])|(/?)([a-zA-Z][^\s/>]*))")
#: The rest of a tag. Quotes count after an equals sign only, and nothing is tried twice.
QUOTED = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')|=)*+)>""")
PLAIN = re.compile("([^>]*)>")
#: Elements without text of the page, and how they end. Without an end, scripts and styles reach to the end of the page.
SKIPPED = {t: re.compile(rf"</{t}(?=[\s/>])[^>]*>?", re.I) for t in "script style noscript template svg textarea select title iframe".split()}
#: Elements that only format text inside a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: An opening tag closes an open element of these kinds.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
          "th": {"td", "th", "p"}} | {t: {"p"} for t in "article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()}
SCOPES = frozenset("article aside body div footer form header main nav ol section table ul".split())
FURNITURE = frozenset("aside button dialog footer header label legend menu nav".split())
#: These hold the page or its article, whatever their names say.
WRAPPERS = frozenset("html body main article".split())
ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
#: Names of furniture end with one of these words, but for the words for its parts; so market-share or menu-of-the-day name no furniture.
PART = "(?:[-_](?:area|bar|block|box|container|form|inner|items?|left|links?|list|right|section|thread|top|widget|wrap|wrapper))*"
ADVERTS = "ads?|adverts?|advertisements?|advertising|sponsored|comments?"
MARKED = re.compile(rf"(?:.*[^a-z])?(?:{ADVERTS}|banner|breadcrumbs?|consent|cookies?|footer|menu|nav|navbar|navigation|newsletter|notice|popup|promos?|promotions?|"
                    rf"sidebar|social|sponsors?|subscribe){PART}|(?:share|sharing|related){PART}|related[-_](?:articles|posts|stories)", re.I)
#: Inside an article only whole names of adverts and comments count.
MARKED_INSIDE = re.compile(f"(?:{ADVERTS}){PART}", re.I)
#: Names such as has-sidebar or no-ads tell about the page instead.
ABOUT = re.compile("(?:.*[-_])?(?:has|have|is|no|not|with|without|show|hide)[-_]", re.I)
PUNCTUATION = re.compile(r"[.,;:!?。，！？、]")
#: A path is content from this share of the page's highest score.
THRESHOLD = 0.1


def _marked(attributes: str, names: re.Pattern) -> bool:
    values = (" ".join(value) for name, *value in ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role"))
    return any(names.fullmatch(name) and not ABOUT.match(name) for value in values for name in value.split())


def _tags(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Each tag of a page: the text before it, its slash if it closes, name and attributes; last the text after all tags.

    Comments, declarations and skipped elements come as tags without a name. The
    time grows with the page's length, whatever its quotes and brackets: once one
    tag's quotes turn out never to end, quotes no longer count.
    """
    at, rest, endless = 0, QUOTED, set()
    while start := START.search(page, at):
        before, comment, slash, tag = page[at:start.start()], start[1], start[2], (start[3] or "").lower()
        if not tag:
            end = page.find("-->", start.start() + 2) if comment else page.find(">", start.end())
            yield before, "", "", ""
            if end < 0:
                return
            at = end + (3 if comment else 1)
            continue
        found = rest.match(page, start.end())
        if not found and rest is QUOTED:
            rest = PLAIN
            found = rest.match(page, start.end())
        if not found:
            yield before, "", "", ""
            return
        at = found.end()
        if tag in SKIPPED:
            yield before, "", "", ""
            if not slash and tag not in endless and not (tag == "svg" and found[1].endswith("/")):
                end = SKIPPED[tag].search(page, at)
                if end:
                    at = end.end()
                elif tag in ("script", "style"):
                    return
                else:
                    endless.add(tag)
        else:
            yield before, slash, tag, found[1]
    yield page[at:], "", "", ""


def text_nodes(page: str) -> list[tuple[tuple[str, ...], str]]:
    """Blocks of text in page order, without furniture: path of block elements with their places, text."""
    stack: list[tuple[str, int, bool, bool]] = []
    nodes: list[tuple[tuple[str, ...], bool, list[str], str]] = []
    parts: list[str] = []
    count = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            nodes.append((tuple(f"{t}#{n}" for t, n, *_ in stack), any(f for _, _, f, _ in stack), [f"{t}#{n}" for t, n, _, m in stack if m], text))
        parts.clear()

    for before, slash, tag, attributes in _tags(page):
        parts.append(before)
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        if not tag:
            continue
        close_block()
        if slash:
            if tag in (t for t, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        while stack and stack[-1][0] in CLOSES.get(tag, ()):
            stack.pop()
        if tag not in VOID and not attributes.endswith("/"):
            count += 1
            inside = any(t in ("article", "main") for t, *_ in stack)
            stack.append((tag, count, tag in FURNITURE and not (tag == "header" and inside),
                          tag not in WRAPPERS and _marked(attributes, MARKED_INSIDE if inside else MARKED)))
    close_block()
    held = defaultdict(int)
    for _, _, marked, text in nodes:
        for element in marked:
            held[element] += len(text)
    most = sum(len(text) for *_, text in nodes) / 2
    articles = [path for path, *_ in nodes if any(e.startswith(("article#", "main#")) for e in path)]
    around = {e for e, size in held.items() if size > most and all(e in path for path in articles)}
    return [(path, text) for path, furniture, marked, text in nodes if not furniture and around.issuperset(marked)]


def main_text(page: str | None) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    nodes = text_nodes(page or "")
    if not nodes:
        return ""
    length, marks, times = defaultdict(float), defaultdict(float), defaultdict(int)
    paths = [tuple(t.partition("#")[0] for t in path) for path, _ in nodes]
    for path, (_, text) in zip(paths, nodes):
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
        times[path] += 1
    ratios = [(length[p] / times[p], marks[p] / times[p]) for p in paths]
    smooth = [[sum(r[k] for r in ratios[max(0, i - 1):i + 2]) / len(ratios[max(0, i - 1):i + 2]) for k in (0, 1)] for i in range(len(ratios))]
    scores = [(a[0] + b[0]) * (1 + a[1] + b[1]) for a, b in zip(ratios, smooth)]
    least = THRESHOLD * max(scores)
    chosen = [path for (path, _), score in zip(nodes, scores) if score >= least]
    around = chosen[0]
    for path in chosen[1:]:
        same = 0
        while same < min(len(around), len(path)) and around[same] == path[same]:
            same += 1
        around = around[:same]
    if len(chosen) == 1 and len(around) > 1:
        around = around[:-1]
    whole = around and around[-1].partition("#")[0] not in ("html", "body")
    return "\n".join(text for (path, text), score in zip(nodes, scores) if (whole and path[:len(around)] == around) or score >= least)


def extracted(pages: DataFrame, column: str = "html") -> Column:
    """A column with the main text of ``pages``'s whole html (null or without text: empty)."""
    ensure_python_stage(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(markup: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in markup], dtype=object)

    return extract(F.col(column).cast("string"))

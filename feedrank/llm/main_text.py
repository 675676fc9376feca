"""The main text of web pages: a two-state tree model over the page's elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.llm.labelled_pages import PAGES
from feedrank.llm.words import text_slices
from feedrank.session import ship_library

_HIDDEN_PARTS = r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
_TAG = re.compile(_HIDDEN_PARTS + r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^"'>])*+)>|(?P<unclosed></?[a-zA-Z])""", re.S)
_PLAIN_TAG = re.compile(_HIDDEN_PARTS + r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MAIN = re.compile(r'data-main="(yes|no)"')
_WORD = re.compile(r"[a-z]+")
_EMPTY = re.compile(r"""(?:^|[\s"'])[^\s"'=]*/\Z""")  # attributes of a self-closed tag; a slash after an unquoted value belongs to the value
_SPACE = re.compile(r"\s+")
#: elements whose content is no text of the page
HIDDEN = {"script", "style", "title", "template", "noscript", "iframe", "textarea", "select", "object", "noframes"}
#: elements of a drawing that may hold elements of a page
FOREIGN = {"foreignobject", "desc", "title"}
#: elements that end a drawing if they stand elsewhere in it
BREAKS = {"b", "big", "blockquote", "body", "br", "center", "code", "dd", "div", "dl", "dt", "em", "embed", "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "i",
          "img", "li", "listing", "menu", "meta", "nobr", "ol", "p", "pre", "ruby", "s", "small", "span", "strong", "strike", "sub", "sup", "table", "tt", "u",
          "ul", "var"}
#: elements without content
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: elements that do not interrupt a line of text
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "input"}
#: elements that end with the next of the same kind
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
FRAME = {"html", "body", "p", "ul", "ol", "li"}  # in main text and menus alike; what they hold tells them apart
OWNED = {"header", "footer"}   # of a page or of an article, so what they are in counts
LISTS = {"ul", "ol", "dl", "table", "select"}


@dataclass
class Page:
    """Elements and lines of text in page order; a parent stands before its children."""

    parents: list[int] = field(default_factory=lambda: [-1])
    features: list[list[str]] = field(default_factory=lambda: [[]])
    texts: list[str | None] = field(default_factory=lambda: [None])
    marks: list[bool] = field(default_factory=lambda: [False])


class Tags:
    """Finds tags and comments one after the other, in time proportional to the page.

    A ``>`` inside quotes does not end a tag.  Once a tag has no other, the page's
    quotes cannot be trusted: that tag is text, and all later ones end at their first ``>``.
    """

    def __init__(self, source: str):
        self.source, self.pattern = source, _TAG
        self.last = source.rfind(">") + 1  # no tag ends behind it
        comment = source.find("<!--", self.last)
        self.length = comment if comment >= 0 else len(source)

    def after(self, at: int) -> re.Match | None:
        tag = self.pattern.search(self.source, at, self.last)
        if tag and tag.lastgroup == "unclosed":
            self.pattern = _PLAIN_TAG
            tag = _PLAIN_TAG.search(self.source, tag.end(), self.last)
        return tag

    def end(self, tag: re.Match) -> int:
        """Where the page goes on; a comment that nothing closes lasts to the page's end."""
        open_comment = not tag[2] and self.source.startswith("<!--", tag.start()) and not tag[0].endswith("-->")
        return self.length if open_comment else tag.end()


def drawing_end(tags: Tags, start: re.Match) -> int:
    """Where the drawing with this ``svg`` start tag ends: at once if self-closed, after its end tag, or before what cannot stand in it."""
    if _EMPTY.search(start[3]):
        return start.end()
    depth, foreign, at = 1, 0, start.end()
    while tag := tags.after(at):
        at = tags.end(tag)
        name = (tag[2] or "").lower()
        if name == "svg" or name in FOREIGN:
            step = -1 if tag[1] else 0 if _EMPTY.search(tag[3]) else 1
            if name != "svg":
                foreign = max(0, foreign + step)
            elif not (depth := depth + step):
                return tag.end()
        elif name in BREAKS and not foreign:
            return tag.start()
    return tags.length


def read_page(source: str) -> Page:
    """Parse a page leniently: missing end tags are supplied and stray ones ignored."""
    page, open_tags, tags = Page(), [("page", 0)], Tags(source)
    opened: Counter[str] = Counter()  # how many elements of each name are open
    line: list[str] = []
    linked, in_link = 0, False

    def end_line() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(line))).strip()
        line.clear()
        if text:
            n = len(text)
            share = "all" if linked > 0.6 * n else "some" if linked else "no"
            page.parents.append(open_tags[-1][1])
            within = open_tags[-1][0]
            page.features.append([f"links {share} in {within if within in ('div', 'li') else 'other'}"])
            page.texts.append(text)
            page.marks.append(page.marks[open_tags[-1][1]])
        linked = 0

    def close(k: int) -> None:
        while len(open_tags) > k:
            opened[open_tags.pop()[0]] -= 1

    at, n = 0, tags.length
    while at < n:
        tag = tags.after(at)
        piece = source[at:tag.start() if tag else n]
        line.append(piece)
        if in_link:
            linked += len(piece)
        if not tag:
            break
        at, name = tags.end(tag), (tag[2] or "").lower()
        if not name:
            continue
        if name == "svg" and not tag[1]:
            at = drawing_end(tags, tag)
            continue
        if name in HIDDEN and not tag[1]:
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(source, at, tags.last)
            at = end.end() if end else n
            continue
        if name == "a":
            in_link = not tag[1]
        if name == "br":
            line.append(" ")
        if name in INLINE or name == "br":
            continue
        end_line()
        in_link = False
        if tag[1]:
            if opened[name]:
                close(next(k for k in range(len(open_tags) - 1, 0, -1) if open_tags[k][0] == name))
            continue
        ended = ENDS.get(name, ())
        for k in range(len(open_tags) - 1, 0, -1):
            if open_tags[k][0] in ended or open_tags[k][0] == "p":
                close(k)
            elif open_tags[k][0] in LISTS or k < len(open_tags) - 3:
                break
        if name in VOID:
            continue
        words = {w for m in _NAMES.finditer(tag[3]) for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower())} if "=" in tag[3] else ()
        parent, mark = open_tags[-1][1], _MAIN.search(tag[3]) if "data-main" in tag[3] else None
        open_tags.append((name, len(page.parents)))
        opened[name] += 1
        page.parents.append(parent)
        page.features.append([*([] if name in FRAME else [f"tag {name}" + (f" in {open_tags[-1][0]}" if name in OWNED else "")]), *(f"name {w}" for w in sorted(words))])
        page.texts.append(None)
        page.marks.append(mark[1] == "yes" if mark else page.marks[parent])
    end_line()
    return page


@dataclass
class PageModel:
    """What a feature says for main text (a likelihood ratio), and how a child's state follows its parent's."""

    ratios: dict[str, float]
    stays_main: float
    turns_main: float
    root: float

    def main_chances(self, page: Page) -> list[float]:
        """Each node's chance to be main text, by sum-product message passing.

        Upward, a node tells its parent how well either state explains all below it;
        downward, the parent answers with what the rest of the page says.
        """
        n, ratios = len(page.parents), self.ratios
        up = [(1.0, 1.0)] * n
        sent = [(1.0, 1.0)] * n
        stays, turns = self.stays_main, self.turns_main
        for i in range(n - 1, -1, -1):
            ratio = 1.0
            for name in page.features[i]:
                ratio *= ratios.get(name, 1.0)
            main, other = up[i]
            main *= ratio
            total = main + other
            main, other = main / total, other / total
            up[i] = main, other
            if i:
                a, b = sent[i] = stays * main + (1 - stays) * other, turns * main + (1 - turns) * other
                p = page.parents[i]
                main, other = up[p][0] * a, up[p][1] * b
                total = main + other
                up[p] = main / total, other / total
        down = [(self.root, 1 - self.root)] * n
        chances = [0.0] * n
        for i in range(n):
            if i:
                p = page.parents[i]
                main, other = up[p][0] * down[p][0] / sent[i][0], up[p][1] * down[p][1] / sent[i][1]
                total = main + other
                main, other = main / total, other / total
                down[i] = stays * main + turns * other, (1 - stays) * main + (1 - turns) * other
            main, other = up[i][0] * down[i][0], up[i][1] * down[i][1]
            chances[i] = main / (main + other)
        return chances


def fit_pages(pages: Iterable[str] = PAGES, smoothing: float = 0.1) -> PageModel:
    """Count features and parent-child states in pages labelled by ``data-main`` marks."""
    seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
    nodes, steps = Counter(), Counter()
    for page in map(read_page, pages):
        for i, (features, mark) in enumerate(zip(page.features, page.marks)):
            nodes[mark] += 1
            seen[mark].update(features)
            if i:
                steps[page.marks[page.parents[i]], mark] += 1
    rate = lambda name, mark: (seen[mark][name] + smoothing) / (nodes[mark] + 2 * smoothing)
    move = lambda a: (steps[a, True] + smoothing) / (steps[a, True] + steps[a, False] + 2 * smoothing)
    names = seen[True].keys() | seen[False].keys()
    return PageModel({name: min(50.0, max(0.02, rate(name, True) / rate(name, False))) for name in names}, move(True), move(False), 0.55)


def main_text(source: str | None, model: PageModel) -> str:
    """Lines of text that are more likely main text than not, joined by empty lines."""
    if not source:
        return ""
    page = read_page(source)
    return "\n\n".join(t for t, c in zip(page.texts, model.main_chances(page)) if t is not None and c > 0.5)


def extract_main_text(pages: DataFrame, model: PageModel | None = None, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id, text`` for every page: its main text from the whole source, without menus, notices, adverts, forms and comments.

    White space inside a block becomes one space, character references are decoded, and
    blocks are joined by an empty line.  Null, empty and text-free pages give an empty
    text.  Repeated rows and null ids give a row each; other columns are ignored.  Pages
    are handled one by one, without a shuffle.
    """
    ship_library(pages.sparkSession)
    model = model or fit_pages()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in text_slices(b, "html")):
            texts = [main_text(source, model) for source in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return (pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("html"))
            .mapInArrow(run, f"id {dict(pages.dtypes)[id_col]}, text string"))

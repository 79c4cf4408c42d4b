"""Main text of web pages, found by what changes from page to page of a host.

Pages of one host come out of the same template. Each page's tree of elements is aligned with that of one
reference page of its host by simple tree matching, which finds the largest set of matching elements that keeps
their order and nesting. Matched elements with the same text on both pages are template, those whose text varies are slots.
The smallest element that holds all of a host's varying text is its content element, and the wrapper of the host is the path to it.
A page's text is what stands in that element, without parts that are marked as something other than the article. Names such as
"sidebar" or "search" also stand on the frames around articles, so a part that holds the article or most of the varying text
is never left out for its name.

Runs of like siblings, such as paragraphs or list items, are one element for the matching, so trees stay small.
"""

from __future__ import annotations

import html as references
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.batches import map_rows
from brewlake.session import new_work_dir

TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
MARKS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "label"}
#: Elements, and words in their class, id or role, that mark what isn't part of an article.
OTHER_TAGS = {"nav", "footer", "aside", "button", "select", "head", "dialog", "menu", *RAW}
OTHER_MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "footer", "form", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
               "notice", "popup", "promo", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup",
               "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "complementary", "contentinfo"}
#: Elements nested deeper than this belong to the one above them, with their text in place.
DEEPEST = 150
#: How sure it is that an element isn't part of an article: by its name only, or in any case.
NAMED, NEVER = 1, 2
#: Blocks that are parts of an article and never all of it.
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "table", "blockquote", "pre", "figure", "header"}
CLOSED_BY = {"p": {"p", "div", "ul", "ol", "table", "h1", "h2", "h3", "h4", "h5", "h6", "section", "article", "footer", "nav", "aside",
                   "form", "blockquote", "pre", "header", "main", "hr"},
             "li": {"li"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
             "option": {"option"}}


class Element:
    __slots__ = ("name", "other", "parts")

    def __init__(self, name: str, other: int = 0):
        self.name, self.other = name, other
        self.parts: list[Element | str] = []

    def blocks(self) -> Iterator[str]:
        """Text in page order, with a line feed where a block begins or ends."""
        for part in self.parts:
            if isinstance(part, str):
                yield part
            elif not part.other:
                if part.name.split(".")[0] in INLINE:
                    yield from part.blocks()
                else:
                    yield "\n"
                    yield from part.blocks()
                    yield "\n"

    def text(self) -> str:
        return " ".join(references.unescape("".join(self.blocks())).split())


def parse(page: str) -> Element:
    """The tree of a page; elements left open end with what holds them, and stray end tags are skipped."""
    root = Element("")
    open_ones, at = [root], 0
    beyond: Counter[str] = Counter()  # open elements that are too deep for the tree
    while tag := TAG.search(page, at):
        open_ones[-1].parts.append(page[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if beyond[name]:
                beyond[name] -= 1
                continue
            for i in range(len(open_ones) - 1, 0, -1):
                if open_ones[i].name.split(".")[0] == name:
                    del open_ones[i:]
                    beyond.clear()
                    break
            continue
        for i in range(len(open_ones) - 1, 0, -1):
            own = open_ones[i].name.split(".")[0]
            if name in CLOSED_BY.get(own, ()):
                del open_ones[i:]
                break
            if own not in INLINE:
                break
        marks = " ".join("".join(m) for m in MARKS.findall(tag[3])).lower() if tag[3] else ""
        marks = re.sub(r"[0-9]+", "0", marks.replace("/", "-"))  # numbers differ from page to page, slashes part the names of a path
        header = name == "header" and not any(e.name.split(".")[0] == "article" for e in open_ones)
        named = name == "form" or name not in ("html", "body", "article", "main") and not OTHER_MARKS.isdisjoint(re.split(r"[^a-z]+", marks))
        element = Element(f"{name}.{marks}" if marks else name, NEVER if name in OTHER_TAGS or header else NAMED if named else 0)
        open_ones[-1].parts.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
            element.parts.append(page[at:end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            if len(open_ones) < DEEPEST or element.other > open_ones[-1].other:
                open_ones.append(element)
            else:
                beyond[name] += 1
    open_ones[-1].parts.append(page[at:])
    settle_names(root)
    return root


def settle_names(root: Element) -> None:
    """Where a page has articles, named parts around the longest one are content if no article stands free, and other named parts never are."""
    found: list[tuple[Element, list[Element]]] = []
    named: list[Element] = []
    todo: list[tuple[Element, list[Element]]] = [(root, [])]
    while todo:
        element, around = todo.pop()
        if element.name.split(".")[0] in ("article", "main"):
            found.append((element, around))
            continue
        if element.other == NAMED:
            named.append(element)
            around = [*around, element]
        todo += [(p, around) for p in element.parts if isinstance(p, Element) and p.other != NEVER]
    if found:
        frames = [] if any(not around for _, around in found) else max(found, key=lambda f: len(f[0].text()))[1]
        for element in named:
            element.other = 0 if any(element is f for f in frames) else NEVER


def open_path(page: Element, path: str) -> None:
    """Takes the elements along a path as content, whatever their names."""
    level = [page]
    for name in path.split("/")[1:]:
        level = [p for e in level for p in e.parts if isinstance(p, Element) and p.name == name and p.other != NEVER]
        for element in level:
            element.other = 0


def open_largest(page: Element) -> None:
    """Takes the elements that hold most of the page's text as content, whatever their names."""

    def size(node: list) -> int:
        return node[2] + sum(map(size, node[3]))

    node, path = outline(page), ""
    most = size(node) / 2
    while large := next((x for x in node[3] if size(x) > most), None):
        node, path = large, f"{path}/{large[0]}"
    open_path(page, path)


def outline(element: Element) -> list:
    """[name, checksum of its text, length of its text, parts, whether it is named as other]: blocks only, runs of like siblings as one."""
    own, length, parts = 0, 0, []
    for part in element.parts:
        if isinstance(part, str) or part.name.split(".")[0] in INLINE:
            text = part if isinstance(part, str) else part.text()
            if text := text.strip():
                own, length = crc32(text.encode("utf-8", "replace"), own), length + len(text)
        elif part.other != NEVER:
            inner = outline(part)
            if parts and parts[-1][0] == inner[0]:
                last = parts[-1]
                last[1], last[2] = crc32(b"%d" % inner[1], last[1]), last[2] + inner[2]
                last[3] = last[3] or inner[3]
            else:
                parts.append(inner)
    return [element.name, own, length, parts, element.other == NAMED]


def align(a: list, b: list) -> tuple[int, list[tuple[list, list]]]:
    """Simple tree matching: the size of the largest match of two trees, and the matched elements."""
    if a[0] != b[0]:
        return 0, []
    rows, columns, ends = a[3], b[3], [(a, b)]
    for last in (0, -1):  # elements without parts that match at either end are part of a largest match
        n = 0
        while n < min(len(rows), len(columns)):
            x, y = (rows[~n], columns[~n]) if last else (rows[n], columns[n])
            if x[0] != y[0] or x[3] or y[3]:
                break
            ends.append((x, y))
            n += 1
        rows, columns = (rows[:len(rows) - n], columns[:len(columns) - n]) if last else (rows[n:], columns[n:])
    best = [[(0, [])] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i, x in enumerate(rows):
        for j, y in enumerate(columns):
            size, pairs = align(x, y)
            here, before = best[i][j], max(best[i][j + 1], best[i + 1][j], key=lambda m: m[0])
            best[i + 1][j + 1] = (here[0] + size, here[1] + pairs) if size and here[0] + size > before[0] else before
    return best[-1][-1][0] + len(ends), ends + best[-1][-1][1]


def varying_text(page: list, reference: list) -> dict[tuple[str, str | None], int]:
    """The characters of text in the slots below the elements of a page, by path and by the innermost named element around the text.

    That is the empty path for text outside of named elements. Only elements that can hold an article are listed so; each named element
    is also listed with None, for all text below it.
    """
    constant = {id(a) for a, b in align(page, reference)[1] if a[1] == b[1]}
    found: Counter[tuple[str, str | None]] = Counter()

    def walk(node: list, path: str, whole: bool, named: str) -> Counter[str]:
        name = node[0].split(".")[0]
        whole = whole and name not in TEXT_TAGS
        named = path if node[4] else named
        total = Counter({named: 0 if id(node) in constant else node[2]})
        for x in node[3]:
            total.update(walk(x, f"{path}/{x[0]}", whole and name not in ("article", "main"), named))
        if node[4]:
            found[path, None] += total.total()
        if whole:
            found.update({(path, k): n for k, n in total.items()})
        return total

    walk(page, "", True, "")
    return found


def extract(page: Element, path: str | None, content: str | None = None) -> str:
    """The text of the elements at ``path``; of the articles or else of the whole page if there are none.

    Elements along the path ``content`` belong to it whatever their names.
    """
    open_path(page, content or "")
    level = [page]
    for name in (path or "").split("/")[1:]:
        level = [p for e in level for p in e.parts if isinstance(p, Element) and p.name == name and not p.other]
    text = "" if path is None else " ".join(filter(None, (e.text() for e in level)))
    if not text:
        open_largest(page)
        text = " ".join(filter(None, (e.text() for e in articles(page) or [page])))
    return text


def articles(element: Element) -> list[Element]:
    own = [p for p in element.parts if isinstance(p, Element) and not p.other]
    return [x for p in own for x in ([p] if p.name.split(".")[0] in ("article", "main") else articles(p))]


def extract_pages(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page; empty if there is none.

    A host's content element is the innermost one with all of its varying text that isn't marked as something else, so headlines and
    leads beside the body are kept. Where pages don't
    vary, and for a page without that element, articles are taken, or else the whole page. A null page is
    empty; pages with a null URL form a host. Repeated rows are treated alike. Other columns are not read.
    """
    host = F.coalesce(F.regexp_extract(F.lower(F.col(url_col)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), host.alias("host"))

    def outlines(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for some in lists:
            yield [(name, json.dumps(outline(parse(page)))) for name, page in some]

    first = rows.groupBy("host").agg(F.min_by("html", F.struct(F.col("page_id").isNull(), "page_id", F.xxhash64("html"))).alias("html"))
    reference = map_rows(first, "host string, reference string", outlines)
    tree_of = lru_cache(maxsize=1000)(json.loads)

    def slots(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        found: dict[tuple[str, str, str | None], int] = {}
        for some in lists:
            for name, page, other in some:
                for (path, named), n in varying_text(outline(parse(page)), json.loads(other)).items():
                    found[name, path, named] = found.get((name, path, named), 0) + n
            if len(found) > 50_000:
                yield [(*k, n) for k, n in found.items()]
                found.clear()
        yield [(*k, n) for k, n in found.items()]

    spark, path = pages.sparkSession, new_work_dir(pages.sparkSession, "slots")
    (map_rows(rows.join(reference, "host").select("host", "html", "reference"), "host string, path string, named string, n long", slots)
     .groupBy("host", "path", "named").agg(F.sum("n").alias("n")).write.parquet(path))
    by_path = spark.read.parquet(path)  # so that pages are aligned once
    everything = by_path.where("path = '' and named is not null").groupBy("host").agg(F.sum("n").alias("all"))
    content = (by_path.where("named is null").join(everything, "host").where("2 * n > all")  # each of these lies in the next
               .groupBy("host").agg(F.max_by("path", F.char_length("path")).alias("content")))
    slots_of = (by_path.where("named is not null").join(content, "host", "left")
                .where("named = '' or startswith(concat(content, '/'), concat(named, '/'))")
                .groupBy("host", "path").agg(F.sum("n").alias("n"), F.first("content").alias("content")))
    most = slots_of.where("path = ''").select("host", F.col("n").alias("all"))
    wrappers = (slots_of.join(most, "host").where((F.col("n") > 0) & (F.col("n") == F.col("all")))
                .groupBy("host").agg(F.max_by("path", F.struct(F.size(F.split("path", "/")), "path")).alias("path"), F.first("content").alias("content")))

    def texts(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for some in lists:
            yield [(page_id, url, extract(parse(page), path, content)) for page_id, url, page, path, content in some]

    return map_rows(rows.join(wrappers, "host", "left").select("page_id", "url", "html", "path", "content"), "page_id long, url string, text string", texts)

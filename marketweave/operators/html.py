"""HTML pages to text, images, links and author rows.

Each page is parsed once, on the executors, by a ``mapInPandas`` pass using
the standard library's HTML tokenizer.  The pass returns the page text and
three arrays of structs; everything after it (exploding, filtering, typing)
is native Spark.  Indexes count every element of a kind in document order,
before any filtering.

Tree rules: void elements never hold children; an open paragraph or heading, and
any tag within a line that is never closed, ends at the next block-level element
or with its parent; an end tag closes the
nearest open element of that name (stray end tags are ignored); script and
style bodies and comments never count as text.
"""

from __future__ import annotations

import html as htmllib
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketweave.functions.numeric import parse_whole_number
from marketweave.operators.shipping import ship_by_value

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr"}
# Elements that begin a block.
BLOCK = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
         "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
         "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "section",
         "table", "ul"}
# Blocks that hold no others, and tags within a line, which a block ends if nothing closes them.
ENDED_BY_BLOCK = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
INLINE = {"a", "abbr", "b", "big", "cite", "code", "em", "font", "i", "label", "mark", "q", "s", "small",
          "span", "strike", "strong", "sub", "sup", "tt", "u"}
RAW_TEXT = {"script", "style"}
AUTHORS_HEADING = "About the Authors"
# Markup whose parsed pages a task holds at a time.
CHARS_AT_ONCE = 1_000_000


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "loose")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        self.loose = False

    def walk(self):
        """Everything under this node in document order; without recursion, as pages nest at will."""
        open_lists = [iter(self.children)]
        while open_lists:
            child = next(open_lists[-1], None)
            if child is None:
                open_lists.pop()
                continue
            yield child
            if isinstance(child, Node) and child.tag not in RAW_TEXT:
                open_lists.append(iter(child.children))

    def text_nodes(self):
        """Character data under this node in document order (no script/style)."""
        return (c for c in self.walk() if isinstance(c, str))

    def text(self) -> str:
        return "".join(self.text_nodes())

    def iter(self, tag):
        return (c for c in self.walk() if isinstance(c, Node) and c.tag == tag)

    def first(self, tag):
        return next(self.iter(tag), None)


def _attrs(pairs) -> dict:
    """Attributes by name; a repeated attribute keeps its first value."""
    out = {}
    for k, v in pairs:
        out.setdefault(k, v if v is not None else "")
    return out


def sole_string(node: Node) -> str | None:
    """The node's only text, following a chain of single-child elements."""
    while True:
        if len(node.children) != 1:
            return None
        child = node.children[0]
        if isinstance(child, str):
            return child
        node = child


class TagReader(HTMLParser):
    """Lists the tags and texts of a page, and the numbers of the start tags that are closed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.events, self.closed, self.waiting = [], set(), {}

    def handle_starttag(self, tag, attrs):
        self.waiting.setdefault(tag, []).append(len(self.events))
        self.events.append(("start", tag, attrs))

    def handle_startendtag(self, tag, attrs):
        self.closed.add(len(self.events))
        self.events.append(("whole", tag, attrs))

    def handle_endtag(self, tag):
        if self.waiting.get(tag):
            self.closed.add(self.waiting[tag].pop())
        self.events.append(("end", tag, None))

    def handle_data(self, data):
        self.events.append(("text", data, None))


def _behind_loose(node: Node) -> Node:
    """Where a block goes that begins inside ``node``: behind the paragraph, heading or unclosed tags there."""
    place = node
    while node.parent is not None and (node.loose or node.tag not in BLOCK):
        if node.loose:
            place = node.parent
        node = node.parent
    return place


def parse(markup: str) -> Node:
    reader = TagReader()
    reader.feed(markup)
    reader.close()
    root = current = Node("#root", {}, None)
    for number, (kind, name, attrs) in enumerate(reader.events):
        if kind == "text":
            current.children.append(name)
        elif kind == "end":
            node = current
            while node is not root and node.tag != name:
                node = node.parent
            current = node.parent or current
        else:
            if name in BLOCK:
                current = _behind_loose(current)
            node = Node(name, _attrs(attrs), current)
            node.loose = name in ENDED_BY_BLOCK or name in INLINE and number not in reader.closed
            current.children.append(node)
            if kind == "start" and name not in VOID:
                current = node
    return root


def _authors(root: Node):
    heading = None
    for h in root.iter("h3"):
        if sole_string(h) == AUTHORS_HEADING:
            heading = h
            break
    if heading is None:
        return []
    siblings = heading.parent.children
    later = siblings[siblings.index(heading) + 1:]
    rows = []
    for i, p in enumerate(n for n in later if isinstance(n, Node) and n.tag == "p"):
        strong = p.first("strong")
        img = p.first("img")
        name = strong.text().strip() if strong is not None else None
        image = img.attrs.get("src") if img is not None else None
        pieces = [t.strip() for t in p.text_nodes()]
        bio = " ".join(t for t in pieces if t)
        if name:
            bio = bio.replace(name, "", 1)
        rows.append({"index": i, "name": name, "image": image, "bio": bio.strip()})
    return rows


def extract(markup: str | None, unescape_twice: bool) -> dict:
    """Text, images, links and authors of one page."""
    if markup is None:
        return {"text": None, "images": None, "links": None, "authors": None}
    root = parse(markup)
    text = root.text()
    if unescape_twice:
        text = htmllib.unescape(text)
    images = [{"index": i, "src": n.attrs.get("src"), "width": n.attrs.get("width"),
               "height": n.attrs.get("height")} for i, n in enumerate(root.iter("img"))]
    links = [{"index": i, "href": n.attrs.get("href"), "title": n.text()}
             for i, n in enumerate(root.iter("a"))]
    authors = _authors(root)
    for node in root.walk():
        if isinstance(node, Node):
            node.parent = None  # without these circles the tree is freed at once
    return {"text": text, "images": images, "links": links, "authors": authors}


IMAGE = T.StructType([T.StructField("index", T.IntegerType()), T.StructField("src", T.StringType()),
                      T.StructField("width", T.StringType()), T.StructField("height", T.StringType())])
LINK = T.StructType([T.StructField("index", T.IntegerType()), T.StructField("href", T.StringType()),
                     T.StructField("title", T.StringType())])
AUTHOR = T.StructType([T.StructField("index", T.IntegerType()), T.StructField("name", T.StringType()),
                       T.StructField("image", T.StringType()), T.StructField("bio", T.StringType())])
PARSED = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("images", T.ArrayType(IMAGE)),
    T.StructField("links", T.ArrayType(LINK)),
    T.StructField("authors", T.ArrayType(AUTHOR)),
])


def parse_pages(df: DataFrame, col: str, unescape_twice: bool = False) -> DataFrame:
    """Add ``text``, ``images``, ``links`` and ``authors`` parsed from ``col``.

    Callers should select only the columns they need first: the Python pass
    hides column use from the optimizer.
    """
    ship_by_value(__name__)
    out_schema = T.StructType(list(df.schema.fields) + list(PARSED.fields))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            length = pdf[col].map(lambda m: len(m) if isinstance(m, str) else 0)
            for _, pages in pdf.groupby(length.cumsum() // CHARS_AT_ONCE):
                parsed = [extract(m if isinstance(m, str) else None, unescape_twice) for m in pages[col]]
                yield pages.assign(**{k: [p[k] for p in parsed] for k in ("text", "images", "links", "authors")})

    return df.mapInPandas(run, out_schema)


def html_text(df: DataFrame, col: str, unescape_twice: bool = False) -> DataFrame:
    """Only the text of each page."""
    return parse_pages(df, col, unescape_twice).drop("images", "links", "authors")


def image_rows(parsed: DataFrame, keys: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """One row per img with a src; width and height as whole numbers."""
    rows = parsed.select(*keys, F.explode("images").alias("i")).where(F.col("i.src").isNotNull())
    return rows.select(*keys, F.col("i.index").alias("index"), F.col("i.src").alias("src"),
                       parse_whole_number(F.col("i.width")).alias("width"),
                       parse_whole_number(F.col("i.height")).alias("height"))


def link_rows(parsed: DataFrame, keys: tuple[str, ...] = ("post_id",), keep_missing_href: bool = False) -> DataFrame:
    rows = parsed.select(*keys, F.explode("links").alias("l"))
    if not keep_missing_href:
        rows = rows.where(F.col("l.href").isNotNull())
    return rows.select(*keys, F.col("l.index").alias("index"), F.col("l.href").alias("href"),
                       F.col("l.title").alias("title"))


def author_rows(parsed: DataFrame, keys: tuple[str, ...] = ("post_id",)) -> DataFrame:
    rows = parsed.select(*keys, F.explode("authors").alias("a"))
    keep = (F.col("a.name").isNotNull() & (F.col("a.name") != "")
            & F.col("a.image").isNotNull() & (F.col("a.image") != ""))
    return rows.where(keep).select(*keys, F.col("a.index").alias("index"),
                                   F.col("a.name").alias("name"), F.col("a.image").alias("image"),
                                   F.col("a.bio").alias("bio"))

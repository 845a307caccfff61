"""Main text of web pages by wrapper inference.

The pages of a host are compared element by element: a text that most pages have
at the same place is fixed text of the host's template, any other fills a slot.
A page is then read without the template's text.  Element names and class words
help to tell the article from menus, adverts and comments.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.stored import stored

#: A text is taken for part of the template only if this many pages agree on it.
LEAST_PAGES = 5
#: Longer texts are never template text.
TEMPLATE_CHARS = 300
#: Articles with less than this share of a main element's text are teasers of other pages.
TEASER_SHARE = 1 / 3
#: Templates of up to this many texts in all are broadcast.
BROADCAST_TEXTS = 1_000_000

#: Attributes up to the end of the tag.  Quotes count only where a value starts, and nothing is read twice.
_REST = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)(?=[\s/>]){_REST}>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)
      | <(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_REST})(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)
      | (?P<text>[^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?""")
_MARKING = {"class", "id", "role", "itemprop", "hidden", "aria-hidden", "style"}

#: Elements inside a line of text; they do not end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An opening element closes an open one of the same set.
CLOSES = {name: {name} for name in ("p", "li", "tr", "option")} | {name: {"td", "th"} for name in ("td", "th")} | {name: {"dt", "dd"} for name in ("dt", "dd")}
BLOCKS = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

#: Elements that are never part of an article.
OTHER_ELEMENTS = set("head nav footer aside button select input dialog menu object embed canvas audio video".split())
#: Words in a class, id or role that mark the same.
OTHER_WORDS = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|breadcrumbs?|masthead|footer|contentinfo|sidebar|complementary|aside|ads?|adverts?|advertisement"
    r"|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|notices?|cookies?|consent|gdpr|alerts?|popup|modal|overlay|newsletter|subscribe|signup|login"
    r"|share|sharing|social|related|recommend(?:ed|ations)?|comments?|disqus|repl(?:y|ies)|responses|respond|pagination|pager|widgets?"
    r"|toolbar|skip|hidden)(?:$|[\s_-])"
    # A search box, not a text on some kind of search.
    r"|(?:^|\s)(?:(?:site|page|top|header|main|nav|global|quick|mobile)[_-])?search(?:$|[\s_-])"
)
HEADER_WORDS = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: The id of one of these is a target for links to it, and says nothing about its kind.
LINK_TARGETS = HEADINGS | {"p", "li", "dt", "dd", "tr", "td", "th", "pre", "blockquote", "figure"}


class Node:
    """An element: its marks (class, id and role), the hash of its place in the page, and the slot text in it."""

    __slots__ = ("inside", "marks", "name", "other", "parent", "place", "slots", "titles")

    def __init__(self, name: str, marks: str = "", key: str = "", parent: Node | None = None):
        self.name, self.marks, self.parent, self.slots = name, marks, parent, 0
        self.other = self.inside = self.titles = False
        self.place = _hash(parent.place if parent else b"", f"{name} {key}")


def _hash(place: bytes, text: str) -> bytes:
    return blake2b(place + text.encode("utf-8", "replace"), digest_size=8).digest()


def _marks(element: str, attributes: str) -> tuple[str, str]:
    """All marks of an element, and those that other pages share: no ids, no words with digits."""
    marks, shared = [], []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name not in _MARKING or (name == "id" and element in LINK_TARGETS):
            continue
        value = value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            marks.append("hidden")
        elif name not in ("style", "aria-hidden"):
            marks += value.split()
            if name != "id":
                shared += [word for word in value.split() if not re.search(r"\d", word)]
    return " ".join(marks), " ".join(shared)


def parse(page: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """The block elements, parents first, and the lines of text with their elements, both in page order.

    Inline markup and raw-text elements vanish.
    """
    stack = [Node("")]
    nodes, lines, text = stack[:], [], []
    opened: Counter[str] = Counter()

    def end_line() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            lines.append((stack[-1], line))

    for token in _TOKEN.finditer(page):
        if token["text"] is not None:
            text.append(token["text"])
            continue
        name = (token["name"] or "").lower()
        if name == "br":
            text.append(" ")
        elif not name or name in INLINE:
            continue
        elif token["close"]:
            if opened[name]:
                end_line()
                while (last := stack.pop().name) != name:
                    opened[last] -= 1
                opened[name] -= 1
        else:
            end_line()
            closes = CLOSES.get(name, ()) if name not in BLOCKS or name == "p" else {"p"}
            if stack[-1].name in closes:
                opened[stack.pop().name] -= 1
            node = Node(name, *_marks(name, token["attributes"]), stack[-1])
            nodes.append(node)
            if name not in VOID:
                stack.append(node)
                opened[name] += 1
    end_line()
    return nodes, lines


def _number(place: bytes, line: str = "") -> int:
    return int.from_bytes(_hash(place, line), "big", signed=True)


def main_text(page: str, template: set[int] | frozenset[int] = frozenset()) -> str:
    """The article's blocks in page order, one on each line, without the template's text.

    Without an article or main element, all slots count that are not marked as
    something else.  A mark does not hold for an element with most of the page's
    slot text.
    """
    nodes, lines = parse(page)
    for node in nodes[1:]:
        node.other = node.parent.other or node.name in OTHER_ELEMENTS
    lines = [(n, line) for n, line in lines if not n.other and (len(line) > TEMPLATE_CHARS or _number(n.place, line) not in template)]
    for node, line in lines:
        node.slots += len(line)
    for node in reversed(nodes[1:]):
        node.parent.slots += node.slots
    most = nodes[0].slots / 2

    articles = [n for n in nodes if n.name == "article" and not n.other]
    for node in nodes[1:]:
        marked = node.name == "form" or (node.name not in ("html", "body") and OTHER_WORDS.search(node.marks))
        node.other = node.other or node.parent.other or bool(marked and node.slots <= most)
    wanted = next((name for name in ("article", "main") if any(n.name == name and not n.other for n in nodes)), None)
    if wanted == "article" and _only_teasers(nodes):
        wanted = "main"
    if wanted is None and len(articles) == 1:
        wanted = "article"
        _unmark(nodes, articles[0])

    for node in nodes[1:]:
        up = node.parent
        node.inside = up.inside or (node.name == wanted and not node.other)
        heads = (node.name == "header" or bool(HEADER_WORDS.search(node.marks))) and (node.slots <= most or (node.name == "header" and node.inside))
        node.other = node.other or (heads and not node.inside)
        node.titles = (up.titles or heads) and node.name not in HEADINGS
    return "\n".join(line for n, line in lines if not n.other and not n.titles and (n.inside or wanted is None))


def _only_teasers(nodes: list[Node]) -> bool:
    """Whether all articles are in a main element and hold little of its text; they are then marked as something else."""
    for node in nodes[1:]:
        node.inside = node.parent.inside or (node.name == "main" and not node.other)
    articles = [n for n in nodes if n.name == "article" and not n.other]
    text = sum(n.slots for n in nodes[1:] if n.inside and not n.parent.inside)
    if not all(n.inside for n in articles) or sum(n.slots for n in articles) >= TEASER_SHARE * text:
        return False
    for node in articles:
        node.other = True
    for node in nodes[1:]:
        node.other = node.other or node.parent.other
    return True


def _unmark(nodes: list[Node], article: Node) -> None:
    """Takes back the marks of the article and the elements around it, and what its contents had from them."""
    above, node = {article}, article
    while node := node.parent:
        above.add(node)
    within = {article}
    for node in nodes[1:]:
        if node in above:
            node.other = False
        elif node.parent in within:
            within.add(node)
            marked = node.name in OTHER_ELEMENTS or node.name == "form" or OTHER_WORDS.search(node.marks)
            node.other = node.parent.other or bool(marked)


def infer_templates(pages: DataFrame, host_col: str, html_col: str) -> DataFrame:
    """(host, template): the hashes of the texts, with their places, that a host's pages share.

    At least LEAST_PAGES pages, and most of the pages that have text at the place,
    must agree.  Copies of a page count once.  Only counts of hashes are shuffled.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = page.as_py() or ""
                copy = _number(b"", page)
                _, lines = parse(page)
                found = {(_number(n.place), None) for n, _ in lines}
                found |= {(_number(n.place), _number(n.place, line)) for n, line in lines if len(line) <= TEMPLATE_CHARS}
                rows += [(host, copy, place, text) for place, text in found]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema([("host", pa.string()), ("copy", pa.int64()), ("place", pa.int64()), ("text", pa.int64())])
    found = pages.select(host_col, html_col).mapInArrow(texts, "host string, copy long, place long, text long")
    counts = found.distinct().groupBy("host", "place", "text").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    counts = stored(counts, "template-texts")
    having = counts.where("text is null").select("host", "place", F.col("n").alias("having"))
    shared = counts.where("text is not null").join(having, ["host", "place"]).where("2 * n > having")
    return shared.groupBy("host").agg(F.collect_list("text").alias("template"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: (id, url, text).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks.  Null or empty pages give an empty
    text.  Pages whose url is null or has no host form a host of their own.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    pages = pages.select(id_col, F.col(url_col), F.col(html_col), host.alias("_host"))
    templates = stored(infer_templates(pages, "_host", html_col).withColumnRenamed("host", "_host"), "templates")
    if (templates.agg(F.sum(F.size("template"))).first()[0] or 0) <= BROADCAST_TEXTS:
        templates = F.broadcast(templates)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", frozenset(known.as_py() or ())) for page, known in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=[id_col, url_col, "text"])

    joined = pages.join(templates, "_host", "left").select(id_col, url_col, html_col, "template")
    kind = pages.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(read, f"`{id_col}` {kind}, `{url_col}` string, text string")

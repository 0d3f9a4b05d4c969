"""HTML pages flattened into arrays that Spark expressions can walk.

Each page is split into tags and text by one regular expression, in Python, and
returned as two arrays,

* ``nodes``: every element in document (pre-)order, with its tag, attributes, the
  index of its parent, the index of its last descendant (``end``) and the range
  ``[fs, fe)`` of text fragments it contains;
* ``frags``: the page's text fragments, each stripped, empty ones dropped.

Because nodes are in pre-order, an element's descendants are the slice
``nodes[idx + 1 .. end]`` and its text is ``frags[fs .. fe)`` joined. Sections,
tables, cells, spans and labels are then plain Spark array expressions
(``slice``, ``filter``, ``transform``, ``aggregate``) evaluated per page: narrow,
with no shuffle, and with no per-element Python.

Tree building follows the usual lenient HTML rules: void elements never hold
children, an end tag closes the most recent open element of that name (and any
elements opened inside it), and a stray end tag is ignored. Text inside
``script`` and ``style`` is kept apart in ``raw`` and is not page text; comments
and declarations are dropped.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesgrid.session import PARSE_PARTITIONS

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr", "basefont", "bgsound",
    "command", "frame", "image", "isindex", "nextid", "spacer",
})
RAW_TEXT_ELEMENTS = frozenset({"script", "style"})
# Bytes of flattened pages after which a task passes them on.
PASSED_ON = 4 << 20

NODE_TYPE = T.StructType([
    T.StructField("idx", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("parent", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("fs", T.IntegerType()),
    T.StructField("fe", T.IntegerType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("raw", T.StringType()),
])
DOC_TYPE = T.StructType([
    T.StructField("nodes", T.ArrayType(NODE_TYPE)),
    T.StructField("frags", T.ArrayType(T.StringType())),
])

_ARROW_NODE = pa.struct([
    ("idx", pa.int32()), ("tag", pa.string()), ("parent", pa.int32()), ("end", pa.int32()),
    ("fs", pa.int32()), ("fe", pa.int32()), ("attrs", pa.map_(pa.string(), pa.string())),
    ("raw", pa.string()),
])
_ARROW_DOC = pa.struct([("nodes", pa.list_(_ARROW_NODE)), ("frags", pa.list_(pa.string()))])


_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"                                          # comment
    r"|<[!?][^>]*>?"                                             # declaration, doctype, processing instruction
    r"|</([A-Za-z][^\t\n\r\f />\x00]*)[^>]*>?"                    # end tag
    r"|<([A-Za-z][^\t\n\r\f />\x00]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",  # start tag with attributes
    re.S,
)
_ATTR = re.compile(r"""([^\s/>"'=][^\s/>=]*)(?:\s*=+\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
# A closing slash stands apart from an unquoted value, which may itself end in one.
_SELF_CLOSED = re.compile(r"""(?:^|[\s"']|(?:^|\s)[^\s=]+)/\s*$""")
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW_TEXT_ELEMENTS}


def _attributes(text: str) -> list[tuple[str, str]]:
    found: dict[str, str] = {}
    for m in _ATTR.finditer(text):
        value = m.group(2)
        if value is None:
            value = ""
        elif value[:1] in ("'", '"'):
            value = value[1:-1]
        found[m.group(1).lower()] = unescape(value)
    return list(found.items())


class _Tree:
    """Builds a page's nodes and fragments from a token stream.

    Nodes are kept column by column, as an object for each would take many times the room of the page.
    """

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.starts: list[int] = []
        self.stops: list[int] = []
        self.attrs: list[list[tuple[str, str]]] = []
        self.raw: list[str | None] = []
        self.frags: list[str] = []
        self.open: list[int] = []

    def start(self, tag: str, attrs: list[tuple[str, str]], closed: bool) -> int:
        idx = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self.open[-1] if self.open else -1)
        self.ends.append(idx)
        self.starts.append(len(self.frags))
        self.stops.append(len(self.frags))
        self.attrs.append(attrs)
        self.raw.append(None)
        if not closed and tag not in VOID_ELEMENTS:
            self.open.append(idx)
        return idx

    def close(self, idx: int) -> None:
        self.ends[idx] = len(self.tags) - 1
        self.stops[idx] = len(self.frags)

    def end(self, tag: str) -> None:
        for pos in range(len(self.open) - 1, -1, -1):
            if self.tags[self.open[pos]] == tag:
                while len(self.open) > pos:
                    self.close(self.open.pop())
                return

    def text(self, data: str) -> None:
        stripped = unescape(data).strip() if "&" in data else data.strip()
        if stripped:
            self.frags.append(stripped)

    def finish(self) -> pa.StructArray:
        while self.open:
            self.close(self.open.pop())
        columns = [range(len(self.tags)), self.tags, self.parents, self.ends, self.starts, self.stops, self.attrs, self.raw]
        nodes = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_NODE, strict=True)], fields=list(_ARROW_NODE))
        lists = [pa.ListArray.from_arrays([0, len(values)], values) for values in (nodes, pa.array(self.frags, pa.string()))]
        return pa.StructArray.from_arrays(lists, fields=list(_ARROW_DOC))


def flatten_html(html: str | None) -> dict | None:
    """Flatten one page; ``None`` stays ``None``."""
    return _flattened(html)[0].as_py()


def _flattened(html: str | None) -> pa.StructArray:
    """One page as an array of one document."""
    if html is None:
        return pa.nulls(1, _ARROW_DOC)
    tree = _Tree()
    pos = 0
    size = len(html)
    search = _TOKEN.search
    while pos < size:
        m = search(html, pos)
        if m is None:
            tree.text(html[pos:])
            break
        begin, end = m.span()
        if begin > pos:
            tree.text(html[pos:begin])
        pos = end
        end_name, start_name, rest = m.groups()
        if end_name is not None:
            tree.end(end_name.lower())
        elif start_name is not None:
            tag = start_name.lower()
            closed = "/" in rest and _SELF_CLOSED.search(rest) is not None
            idx = tree.start(tag, _attributes(rest) if rest and not rest.isspace() else [], closed)
            if tag in RAW_TEXT_ELEMENTS and not closed:
                stop = _RAW_END[tag].search(html, pos)
                raw_end = stop.start() if stop else size
                tree.raw[idx] = html[pos:raw_end]
                pos = stop.end() if stop else size
                tree.close(tree.open.pop())
    return tree.finish()


def flatten_batches(html_column: str):
    """Passes documents on after every ``PASSED_ON`` bytes, so a task never holds those of a whole batch of pages."""
    def run(batches):
        for batch in batches:
            pages = batch.column(html_column)
            others = batch.drop_columns([html_column])
            docs, size, begin = [], 0, 0
            for at in range(len(pages)):
                docs.append(_flattened(pages[at].as_py()))
                size += docs[-1].nbytes
                if size >= PASSED_ON or at == len(pages) - 1:
                    rows = others.slice(begin, len(docs))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.concat_arrays(docs)], names=[*rows.schema.names, "doc"])
                    docs, size, begin = [], 0, at + 1
    return run


def parse_documents(df: DataFrame, html_column: str = "html", partitions: int | None = None) -> DataFrame:
    """Replace ``html_column`` by the flattened ``doc`` struct; other columns pass through.

    Filter and prune ``df`` before calling: Catalyst cannot push predicates through
    the Python step. ``partitions``, else the session's ``PARSE_PARTITIONS``, deals the
    pages out before they are parsed; with neither they are parsed where they were read.
    """
    partitions = partitions or int(df.sparkSession.conf.get(PARSE_PARTITIONS, "0"))
    fields = [f for f in df.schema.fields if f.name != html_column]
    schema = T.StructType(fields + [T.StructField("doc", DOC_TYPE)])
    return (df.repartition(partitions) if partitions else df).mapInArrow(flatten_batches(html_column), schema)


# ---------------------------------------------------------------- expressions over docs

def texts_of(frags: Column, node: Column) -> Column:
    """The stripped text fragments inside ``node``."""
    return F.slice(frags, node["fs"] + 1, node["fe"] - node["fs"])


def text_of(frags: Column, node: Column, sep: str = "") -> Column:
    """An element's text: its stripped fragments joined by ``sep``."""
    return F.array_join(texts_of(frags, node), sep)


def descendants(nodes: Column, node: Column) -> Column:
    """The elements inside ``node``, in document order."""
    return F.slice(nodes, node["idx"] + 2, node["end"] - node["idx"])


def subtree(nodes: Column, node: Column) -> Column:
    """``node`` and the elements inside it."""
    return F.slice(nodes, node["idx"] + 1, node["end"] - node["idx"] + 1)


def children(nodes: Column, node: Column) -> Column:
    return F.filter(descendants(nodes, node), lambda n: n["parent"] == node["idx"])


def has_class(node: Column, name: str) -> Column:
    """True when the element's class attribute lists ``name``."""
    classes = F.split(F.coalesce(node["attrs"]["class"], F.lit("")), r"\s+")
    return F.array_contains(classes, name)


def first_of(arr: Column) -> Column:
    return F.get(arr, 0)


def is_complete(html: Column) -> Column:
    """A page that was fetched to the end: right-trimmed, it ends with '</html>'."""
    trimmed = F.regexp_replace(html, r"(?U)\s+$", "")
    return html.isNotNull() & F.lower(trimmed).endswith("</html>")


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df``'s columns row by row before the next step.

    Array-walking steps refer to earlier results many times inside lambdas. Without a
    boundary the optimizer inlines those producers into every reference and re-runs
    them per use; a one-row ``inline`` generator keeps each step computed once, with
    no shuffle and no caching.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))

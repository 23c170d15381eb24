"""Extract records from stored pages with selector specs.

A spec names a base selector and fields. Each base match on a page becomes
one row (``pos`` is its rank in document order), or the whole page if the base
is None; a field takes the text, an
attribute, or the existence of its first match inside the record (or all
matches when ``multiple``). Fields of nested base matches belong to the
nested record, so an unclosed card does not absorb the next one's fields.

Parsing runs inside Spark tasks with ``mapInArrow`` and the standard
library's lenient ``html.parser``: no shuffle, Arrow batches in and out.
Selectors support tag, .class, #id, [a], [a=v], [a*=v], descendants and comma groups.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SKIP_TEXT_TAGS = {"script", "style"}
# An open element of these kinds ends where the next one starts, unless one of the listed tags lies between.
ENDED_BY_NEXT = {"a": {"div", "li", "ul", "td", "body"}, "li": {"ul", "ol"}}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.children = []

    def text(self) -> str:
        out = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in SKIP_TEXT_TAGS:
                stack.extend(reversed(node.children))
        return "".join(out)

    def walk(self):
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, Node):
                yield node
                stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in ENDED_BY_NEXT:
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag == tag:
                    del self.stack[i:]
                if i >= len(self.stack) or self.stack[i].tag in ENDED_BY_NEXT[tag]:
                    break
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


# ---------------------------------------------------------------- selectors

_PART = re.compile(r"""([a-zA-Z][\w-]*)|\.([\w-]+)|\#([\w-]+)|\[([\w-]+)(?:(\*?=)(?:'([^']*)'|"([^"]*)"|([^\]\s]*)))?\]""")


def _split_top(text: str, sep: str) -> list[str]:
    parts, depth, quote, cur = [], 0, None, []
    for ch in text:
        if quote:
            quote = None if ch == quote else quote
        elif ch in "'\"":
            quote = ch
        elif ch in "([":
            depth += 1
        elif ch in ")]":
            depth -= 1
        elif depth == 0 and (ch == sep or (sep == " " and ch.isspace())):
            parts.append("".join(cur))
            cur = []
            continue
        cur.append(ch)
    parts.append("".join(cur))
    return [p.strip() for p in parts if p.strip()]


def compile_selector(selector: str):
    """A selector becomes a list of groups; a group is a list of compound conditions."""
    groups = []
    for group in _split_top(selector, ","):
        chain = []
        for compound in _split_top(group, " "):
            conds, pos = [], 0
            while pos < len(compound):
                m = _PART.match(compound, pos)
                if not m:
                    raise ValueError(f"unsupported selector: {selector!r}")
                pos = m.end()
                tag, cls, ident, attr, op, v1, v2, v3 = m.groups()
                if tag:
                    conds.append(("tag", tag.lower()))
                elif cls:
                    conds.append(("class", cls))
                elif ident:
                    conds.append(("id", ident))
                else:
                    val = next((v for v in (v1, v2, v3) if v is not None), None)
                    conds.append(("attr", attr.lower(), op, val))
            chain.append(conds)
        groups.append(chain)
    return groups


def _match_compound(node: Node, conds) -> bool:
    for c in conds:
        kind = c[0]
        if kind == "tag" and node.tag != c[1]:
            return False
        if kind == "class" and c[1] not in node.attrs.get("class", "").split():
            return False
        if kind == "id" and node.attrs.get("id") != c[1]:
            return False
        if kind == "attr":
            _, name, op, val = c
            if name not in node.attrs:
                return False
            have = node.attrs[name]
            if op == "=" and have != val:
                return False
            if op == "*=" and (val or "") not in have:
                return False
    return True


def matches(node: Node, groups) -> bool:
    for chain in groups:
        if not _match_compound(node, chain[-1]):
            continue
        anc, ok = node.parent, True
        for conds in reversed(chain[:-1]):
            while anc is not None and not (anc.tag != "#root" and _match_compound(anc, conds)):
                anc = anc.parent
            if anc is None:
                ok = False
                break
            anc = anc.parent
        if ok:
            return True
    return False


def _field_nodes(root: Node, groups, base_groups):
    """Nodes of the record rooted at ``root`` that match, skipping nested records."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node is not root and matches(node, base_groups):
            continue
        if matches(node, groups):
            yield node
        stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))


def _field_value(root, field, groups, base_groups):
    kind = field.get("type", "text")
    found = _field_nodes(root, groups, base_groups)
    if kind == "exists":
        return next(found, None) is not None
    values = (n.attrs.get(field["attribute"]) if kind == "attribute" else n.text().strip() for n in found)
    if field.get("multiple"):
        return [v for v in values if v]
    return next(values, None)


def page_reader(spec: dict):
    """A function from a page's HTML to its records under ``spec``, with the selectors compiled once."""
    base_groups = compile_selector(spec["base"]) if spec["base"] else []
    fields = [(f, compile_selector(f["selector"])) for f in spec["fields"]]

    def read(html: str) -> list[dict]:
        root = parse_html(html)
        records = [node for node in root.walk() if node is not root and matches(node, base_groups)]
        if not base_groups:
            records = [root]
        return [{f["name"]: _field_value(node, f, groups, base_groups) for f, groups in fields}
                for node in records]

    return read


def extract_page(html: str, spec: dict) -> list[dict]:
    """Records of one page under ``spec``; pure Python, used inside Spark tasks."""
    return page_reader(spec)(html)


def field_type(field: dict) -> T.DataType:
    if field.get("type") == "exists":
        return T.BooleanType()
    return T.ArrayType(T.StringType()) if field.get("multiple") else T.StringType()


def extract_records(pages: DataFrame, spec: dict, keep: tuple = ("page_id", "url"), out_batch: int = 2048) -> DataFrame:
    """One row per base-selector match: the kept page columns, ``pos`` and the spec's fields.

    Records leave each task in Arrow batches of at most about ``out_batch`` rows;
    the input batch size follows ``spark.sql.execution.arrow.maxRecordsPerBatch``,
    which should be lowered for tables of very large pages.
    """
    import pyarrow as pa

    out_schema = T.StructType(
        [pages.schema[c] for c in keep] + [T.StructField("pos", T.IntegerType())]
        + [T.StructField(f["name"], field_type(f)) for f in spec["fields"]])
    keep = list(keep)
    names = [f["name"] for f in spec["fields"]]

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow_schema = to_arrow_schema(out_schema)
        records_of = page_reader(spec)
        for batch in batches:
            cols = batch.to_pydict()
            rows = []
            for i, html in enumerate(cols["html"]):
                if html is None:
                    continue
                for pos, rec in enumerate(records_of(html)):
                    row = {c: cols[c][i] for c in keep}
                    row["pos"] = pos
                    row.update({n: rec[n] for n in names})
                    rows.append(row)
                if len(rows) >= out_batch:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return pages.select(*keep, "html").mapInArrow(run, out_schema)


# ---------------------------------------------------------------- markup of the stored shop pages

def _text(name: str, selector: str, **more) -> dict:
    return {"name": name, "selector": selector, "type": "text", **more}


def _attribute(name: str, selector: str, attribute: str) -> dict:
    return {"name": name, "selector": selector, "type": "attribute", "attribute": attribute}


# A card of a ranked list or a search: <div class="card" data-pid> with a linked image and title.
LIST_CARD_SPEC = {"base": "div.card", "fields": [
    _attribute("product_id", "div[data-pid]", "data-pid"),
    _attribute("product_link", "a[href*='/dp/']", "href"),
    _attribute("image_url", "img", "src"),
    _text("product_name", "span.title"),
    _text("rank", "span.rank-badge"),
    _text("discounted_price", "span.price"),
    _text("rating", "i.stars"),
    _text("review_count", "a.count"),
    _text("note", "span.muted"),
    {"name": "is_prime", "selector": "i.prime-icon", "type": "exists"},
]}

CATEGORY_LINK_SPEC = {"base": "li.nav-cat a[href]", "fields": [_text("name", "a"), _attribute("href", "a", "href")]}

PRODUCT_LINK_SPEC = {"base": "a[href*='/dp/']", "fields": [_attribute("href", "a", "href")]}

PRODUCT_PAGE_SPEC = {"base": None, "fields": [
    _attribute("product_id", "input[name=pid]", "value"),
    _text("product_name", "#title"),
    _text("brand", "#byline"),
    _text("availability", "#availability"),
    _text("description", "#bullets li", multiple=True),
]}

REVIEW_SPEC = {"base": "div.review", "fields": [
    _attribute("review_id", "div.review", "id"),
    _text("review_rating", ".review-stars"),
    _text("review_text", ".review-body"),
]}


def with_missing(records: DataFrame, columns: list[str], table: T.StructType) -> DataFrame:
    """``columns`` of ``records``; those that the pages don't show are null, lists empty, typed as in ``table``."""
    def missing(name: str):
        kind = table[name].dataType
        return (F.array() if isinstance(kind, T.ArrayType) else F.lit(None)).cast(kind).alias(name)

    return records.select(*[F.col(c) if c in records.columns else missing(c) for c in columns])


def ok_pages(pages: DataFrame, *kinds: str) -> DataFrame:
    """Fetched pages with status 200 and markup, of the given kinds or of all."""
    pages = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    return pages.filter(F.col("page_kind").isin(*kinds)) if kinds else pages

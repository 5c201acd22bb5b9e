"""Main text of web pages by wrappers inferred per host.

A page is read as a stream of block tags and text. Streams of the same host are aligned one after
another into a wrapper, a regular expression without unions: where they differ, parts become
optional or repeated groups and texts become slots. The wrapper shows where the host keeps its main
text and which texts belong to its template."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.scratch import to_python, written
from tallyloom.llm.url_rules import host_of

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: An opening tag on the left ends an open element on the right, up to the nearest container.
ENDS = {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
    "th": {"td", "th", "p"},
}
ASIDE_TAGS = frozenset("aside button dialog fieldset footer form header menu nav search".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion "
    "disqus footer form header login menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "recommended related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"""|<svg\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""
    r"|<(?P<code>script|style)\b[^>]*>.*?(?:</(?P=code)\s*>|\Z)"
    r"|<(?P<raw>iframe|noscript|object|select|svg|template|textarea|title)\b[^>]*>.*?</(?P=raw)\s*>"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
#: Marks an element outside the main text, and one that a page declares to hold it.
ASIDE, MAIN = "-", "+"
#: Elements nested deeper count as part of the last one in the wrapper.
DEEPEST = 64
#: Elements in a row that are looked for as a repeated group.
GROUP = 4
#: Pages that must agree on a text, besides most of the host's, before it counts as part of the template.
AGREE = 3


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str


def _label(tag: str, rest: str, declared: bool) -> str:
    """Tag and first name of an element, marked if the names or the tag tell its part.

    Inside an element ``declared`` as main text, a name of several words, such as ``section-header``, tells
    only if all of them are listed."""
    whole = [re.findall(r"[a-z]+", x) for _, value in NAMES.findall(rest) for x in value.lower().split()]
    names = [x for name in whole for x in name]
    telling = any(name and ASIDE_WORDS.issuperset(name) for name in whole) if declared else ASIDE_WORDS.intersection(names)
    if tag in ASIDE_TAGS or (telling and tag not in ("html", "body")):
        return ASIDE + ".".join([tag, *names])
    return MAIN + tag if tag in ("article", "main") or "main" in names[:1] else ".".join([tag, *names[:1]])


def blocks(html: str) -> Iterator[Block]:
    """The page's blocks of text with the elements they lie in. White space is one space."""
    path: list[tuple[str, str]] = []
    pieces: list[str] = []
    end = 0

    def block() -> Iterator[Block]:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield Block(tuple(label for _, label in path), text)

    for token in TOKEN.finditer(html):
        pieces.append(html[end : token.start()])
        end = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        yield from block()
        tags = [t for t, _ in path]
        if token["close"]:
            if tag in tags:
                del path[len(tags) - 1 - tags[::-1].index(tag) :]
            continue
        while path and path[-1][0] in ENDS.get(tag, {"p"}):
            path.pop()
        if tag != "hr":
            path.append((tag, _label(tag, token["rest"], any(label.startswith(MAIN) for _, label in path))))
    pieces.append(html[end:])
    yield from block()


class Part(NamedTuple):
    """A piece of a wrapper: an element with its parts, or a text (label ``#``).

    ``pages`` tells in how many pages it was found, ``size`` how many characters of text it held,
    ``text`` what a text says, or nothing for a slot."""

    label: str
    optional: bool
    repeated: bool
    pages: int
    size: int
    text: str | None
    parts: list[Part]


def stream(html: str) -> Part:
    """One page as a wrapper that fits only it, repeated neighbours folded."""
    root: list = ["", []]
    for path, text in blocks(html):
        node = root
        for label in path[:DEEPEST]:
            if not node[1] or node[1][-1][0] != label or label.lstrip(ASIDE + MAIN).split(".")[0] in ("p", "li", "tr", "td", "dt", "dd"):
                node[1].append([label, []])
            node = node[1][-1]
        node[1].append(["#", text])
    return _folded(root)


def _in_one_page(part: Part) -> Part:
    return part._replace(pages=1, parts=[_in_one_page(x) for x in part.parts])


def _folded(node: list) -> Part:
    if node[0] == "#":
        return Part("#", False, False, 1, len(node[1]), node[1], [])
    parts: list[Part] = []
    for part in map(_folded, node[1]):
        if parts and parts[-1].label == part.label:
            both = align(parts[-1], part)
            parts[-1] = _in_one_page(both)._replace(repeated=True)
        else:
            parts.append(part)
            _fold_groups(parts)
    return Part(node[0], False, False, 1, sum(x.size for x in parts), None, parts)


def _fold_groups(parts: list[Part]) -> None:
    """If the last few parts repeat those before them, such as a heading and a paragraph, keep one such group."""
    for n in range(2, GROUP + 1):
        last, before = parts[-n:], parts[-2 * n : -n]
        if [x.label for x in last] == [x.label for x in before]:
            parts[-2 * n :] = [_in_one_page(align(x, y))._replace(repeated=True) for x, y in zip(before, last)]


def align(a: Part, b: Part) -> Part:
    """The wrapper that fits what either of two with the same label fits."""
    parts: list[Part] = []
    steps = SequenceMatcher(None, [x.label for x in a.parts], [x.label for x in b.parts], autojunk=False).get_opcodes()
    for same, i, j, k, m in steps:
        if same == "equal":
            parts += [align(x, y) for x, y in zip(a.parts[i:j], b.parts[k:m])]
        else:
            parts += [x._replace(optional=True) for x in (*a.parts[i:j], *b.parts[k:m])]
    text = a.text if a.text == b.text else None
    return Part(a.label, a.optional or b.optional, a.repeated or b.repeated, a.pages + b.pages, a.size + b.size, text, parts)


def _read(value: list) -> Part:
    return Part(*value[:6], [_read(x) for x in value[6]])


def _inside(part: Part, content: set[str]) -> Iterator[Part]:
    yield part
    for x in part.parts:
        if not x.label.startswith(ASIDE) or x.label in content:
            yield from _inside(x, content)


def _around_content(part: Part, size: int) -> tuple[set[str], bool]:
    """Marked elements that hold the declared main element or most of ``size``, and whether ``part``
    is or holds a declared one."""
    found, declared = set(), part.label.startswith(MAIN)
    for x in part.parts:
        inner, holds = _around_content(x, size)
        found |= inner
        declared |= holds
    if part.label.startswith(ASIDE) and (declared or 2 * part.size > size):
        found.add(part.label)
    return found, declared


def main_part(wrapper: Part) -> tuple[str, list[str], list[str]]:
    """Label of the element that holds the host's main text, the template's own texts in it, and the
    elements that are part of the content although their names or tags tell otherwise.

    An element declared as main wins, an article with most of the text before the one around it; what it
    holds is never taken for template. Otherwise it is the innermost one that has most of the text outside
    menus and the like, and more than one block."""
    content, _ = _around_content(wrapper, wrapper.size)
    declared = [x for x in _inside(wrapper, content) if x.label.startswith(MAIN)]
    if declared:
        largest = max(declared, key=lambda x: x.size)
        articles = [x for x in declared if x.label == MAIN + "article" and 2 * x.size > largest.size]
        return max(articles or [largest], key=lambda x: x.size).label, [], sorted(content)
    part = wrapper
    while inner := [
        x for x in part.parts if (x.label[0] not in "#" + ASIDE or x.label in content) and not x.repeated and 2 * x.size > part.size and [y.label for y in x.parts] != ["#"]
    ]:
        part = inner[0]
    texts = [x for x in _inside(part, content) if x.label == "#"]
    if all(x.text for x in texts):  # copies of one page, not a template
        return part.label, [], sorted(content)
    return part.label, [x.text for x in texts if x.text and x.pages >= AGREE and 2 * x.pages > wrapper.pages], sorted(content)


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of a task."""
    found: dict[str, Part] = {}
    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = stream(html or "")
            found[host] = align(found[host], page) if host in found else page
        if len(found) > 10_000:
            yield _wrapper_rows(found)
            found = {}
    yield _wrapper_rows(found)


def _wrapper_rows(found: dict[str, Part]) -> pa.RecordBatch:
    columns = [pa.array(found.keys(), pa.string()), pa.array(map(json.dumps, found.values()), pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["host", "wrapper"])


def _host_rule(wrappers: pd.Series) -> pd.DataFrame:
    rows = []
    for parts in wrappers:
        first, *rest = (_read(json.loads(x)) for x in sorted(parts))
        for part in rest:
            first = align(first, part)
        rows.append(main_part(first))
    return pd.DataFrame(rows, columns=["region", "template", "content"])


def infer(pages: DataFrame) -> DataFrame:
    """Where each host keeps its main text: ``host``, ``region``, ``template``, ``content``.

    Every task aligns its own pages, so that of a host with many pages only one wrapper for each
    task remains to be aligned in one place. Copies of a page count once."""
    keys = [F.xxhash64(F.lit(seed), "html").alias(f"html_{seed}") for seed in (1, 2)]
    pages = pages.groupBy("host", *keys).agg(F.first("html").alias("html"))
    partial = to_python(pages.select("host", "html")).mapInArrow(_partial_wrappers, "host string, wrapper string")
    merged = partial.groupBy("host").agg(F.collect_list("wrapper").alias("wrappers"))
    rule = F.pandas_udf(_host_rule, "region string, template array<string>, content array<string>")
    return merged.withColumn("rule", rule("wrappers")).select("host", "rule.region", "rule.template", "rule.content")


def main_text(html: str, region: str, template: list[str], content: list[str]) -> str:
    """The blocks of a page in ``region`` outside menus and the like, one to a line. A page without
    the region gives all its blocks outside those."""
    found = [x for x in blocks(html) if not any(label.startswith(ASIDE) and label not in content for label in x.path)]
    inside = [x for x in found if region in x.path] or found
    template = set(template)
    return "\n".join(x.text for x in inside if x.text not in template)


def _main_texts(html: pd.Series, region: pd.Series, template: pd.Series, content: pd.Series) -> pd.Series:
    return pd.Series([main_text(*x) for x in zip(html, region, template, content)], dtype=object)


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Reads ``page_id``, ``url`` and ``html``; returns per row ``page_id``, ``url``, ``text`` (blocks
    in page order, one to a line, character references decoded) and ``n_chars``. Null and empty
    pages, and pages without text, give an empty text. Pages without a host share one wrapper.
    Rows that repeat are extracted each."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of("url").alias("host"))
    rules = written(infer(pages), "wrappers")
    text = F.pandas_udf(_main_texts, "string")("html", "region", "template", "content")
    return pages.join(rules, "host").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages, by wrappers inferred from pages of the same host.

A page is read as a tree of elements.  The pages of a host are laid over each
other one by one: neighbouring elements of one kind become a repeated group,
elements that some pages lack become optional, and differing texts become slots.
The result is a regular expression without alternatives, the host's wrapper.

The wrapper tells where a host keeps its main text: in the element it marks as
article, or else in the one that holds most of the text that changes from page to
page.  Menus, headers, footers, sidebars, notices, adverts, forms and reader
comments are left out by their element or by a class or id that means nothing else.
Such a name never hides a page's main element, or all of its articles.

A wrapper is inferred from up to ``SAMPLE`` pages of each host, chosen by a hash
of their source.  A page that departs from its host's wrapper is read by its own
marks.  Null pages count as empty and give an empty text.  Every input row gives
one output row.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitprep.io import write_table
from transitprep.session import scratch_dir

SAMPLE = 12
MAX_DEPTH = 200

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
LEFT_OUT = frozenset("aside button canvas datalist dialog footer form head header iframe input menu nav noscript object "
                     "option script select style svg template textarea title".split())
LEFT_OUT_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
                           "cookie cookies footer header menu modal nav navbar navigation newsletter notice notices popup "
                           "promo related share sharing sidebar social sponsor sponsored subscribe widget".split())
# Words that leave the meaning of a name as it is: "site-footer" is a footer, "no-sidebar" is no sidebar.
PLAIN_NAMES = frozenset("area bar block box buttons container links list posts section site wrapper".split())
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
# Elements whose end tag may be missing, and what ends them.
CLOSED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                            "nav ol p pre section table ul".split()),
             "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
             "option": frozenset(["option"])}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


@dataclass
class Element:
    """An element of a page; ``parts`` holds its texts and elements in order."""

    tag: str
    names: frozenset[str] = frozenset()
    role: str = ""
    parts: list = field(default_factory=list)
    parent: Element | None = field(default=None, repr=False, compare=False)
    named_out: bool = False

    @property
    def label(self) -> str:
        return " ".join([self.tag, *sorted(self.names)])

    def left_out(self) -> bool:
        return self.tag in LEFT_OUT or self.named_out or self.role in LEFT_OUT_ROLES

    def elements(self) -> Iterator[Element]:
        return (p for p in self.parts if isinstance(p, Element))


@lru_cache(maxsize=10_000)
def _means_boilerplate(name: str) -> bool:
    words = set(re.findall(r"[a-z]+", name))
    return bool(words & LEFT_OUT_NAMES) and words <= LEFT_OUT_NAMES | PLAIN_NAMES


def _holders(element: Element) -> Iterator[Element]:
    """The element and all that it stands in."""
    while element is not None:
        yield element
        element = element.parent


def _show_main_text(marked: list[Element]) -> None:
    """Take back names that would hide a main element, or every article."""
    marked = [m for m in marked if not any(e.tag in LEFT_OUT or e.role in LEFT_OUT_ROLES for e in _holders(m))]
    shown = [m for m in marked if m.tag == "main"]
    if not shown and all(any(e.named_out for e in _holders(m)) for m in marked):
        shown = marked
    for element in shown:
        for holder in _holders(element):
            holder.named_out = False


def parse(html: str) -> Element:
    """The tree of a page.  Missing end tags are supplied; stray ones are passed over.

    The tree is ``MAX_DEPTH`` elements deep at most; deeper ones add their text to the last element above them.
    """
    root = Element("")
    open_elements, at, marked, n_open = [root], 0, [], Counter()
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            open_elements[-1].parts.append(unescape(html[at:token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            if n_open[tag]:
                while n_open[tag]:
                    closed = open_elements.pop()
                    n_open[closed.tag] -= 1
                    if closed.tag == tag:
                        break
                if len(open_elements) >= MAX_DEPTH and tag not in INLINE:
                    open_elements[-1].parts.append("\n")
            continue
        # An inline element left open does not keep its paragraph from ending.
        depth = len(open_elements) - 1
        lowest = max(0, depth - MAX_DEPTH)
        while depth > lowest and open_elements[depth].tag in INLINE:
            depth -= 1
        if tag in CLOSED_BY.get(open_elements[depth].tag, ()):
            n_open.subtract(e.tag for e in open_elements[depth:])
            del open_elements[depth:]
        named = {k.lower(): v.strip("\"'").lower() for k, v in _NAMED.findall(token[4])} if "=" in token[4] else {}
        names = f"{named.get('class', '')} {named.get('id', '')}"
        element = Element(tag, frozenset(re.findall(r"[a-z]+", names)), named.get("role", ""), parent=open_elements[-1],
                          named_out=tag not in ("html", "body") and any(map(_means_boilerplate, names.split())))
        if len(open_elements) < MAX_DEPTH:
            open_elements[-1].parts.append(element)
            if tag in ("article", "main"):
                marked.append(element)
        else:
            if tag not in INLINE:
                open_elements[-1].parts.append("\n")
            if not element.left_out():
                element.parts = open_elements[-1].parts
        if tag not in VOID:
            open_elements.append(element)
            n_open[tag] += 1
    if at < len(html):
        open_elements[-1].parts.append(unescape(html[at:]))
    _show_main_text(marked)
    return root


@dataclass
class Group:
    """A part of a wrapper: an element that may be optional or repeated, its groups in order and the texts of its slot."""

    label: str
    optional: bool = False
    repeated: bool = False
    groups: list[Group] = field(default_factory=list)
    texts: set[str] = field(default_factory=set)
    left_out: bool = False

    def expression(self) -> str:
        inner = "".join(g.expression() for g in self.groups) + "#" * bool(self.texts)
        return f"({self.label}:{inner})" + ("*" if self.optional and self.repeated else "?" * self.optional + "+" * self.repeated)

    def varying(self) -> int:
        """Characters of its own texts, if they differ between pages."""
        return sum(map(len, self.texts)) if len(self.texts) > 1 else 0


def generalised(element: Element) -> Group:
    """The wrapper of a single page: neighbours with one label become a repeated group."""
    group = Group(element.label, left_out=element.left_out())
    text = " ".join("".join(p for p in element.parts if isinstance(p, str)).split())
    if text:
        group.texts.add(text)
    for child in element.elements():
        part = generalised(child)
        if group.groups and group.groups[-1].label == part.label:
            group.groups[-1] = aligned(group.groups[-1], part)
            group.groups[-1].repeated = True
        else:
            group.groups.append(part)
    return group


def aligned(a: Group, b: Group) -> Group:
    """A wrapper for everything that ``a`` or ``b`` describes; groups without a counterpart become optional."""
    merged = Group(a.label, a.optional or b.optional, a.repeated or b.repeated, texts=a.texts | b.texts, left_out=a.left_out and b.left_out)
    rest = list(b.groups)
    for group in a.groups:
        at = next((i for i, other in enumerate(rest) if other.label == group.label), None)
        if at is None:
            group.optional = True
            merged.groups.append(group)
            continue
        for skipped in rest[:at]:
            skipped.optional = True
        merged.groups += rest[:at] + [aligned(group, rest[at])]
        rest = rest[at + 1:]
    for group in rest:
        group.optional = True
    merged.groups += rest
    return merged


def infer_wrapper(pages: list[str]) -> Group:
    wrapper = generalised(parse(pages[0]))
    for page in pages[1:]:
        wrapper = aligned(wrapper, generalised(parse(page)))
    return wrapper


def _marked(group: Group) -> list[str] | None:
    """Labels down to the first group marked as main text, articles before others."""
    for tag in ("article", "main"):
        for inner in group.groups:
            if inner.left_out:
                continue
            if inner.label.split(" ")[0] == tag:
                return [inner.label]
            if path := _marked(inner):
                return [inner.label, *path]
    return None


def content_path(wrapper: Group) -> list[str]:
    """Labels down to the marked main text, or to the innermost group with four fifths of the changing text."""
    if path := _marked(wrapper):
        return path

    def weight(group: Group) -> int:
        return 0 if group.left_out else group.varying() + sum(map(weight, group.groups))

    path, group = [], wrapper
    while True:
        total = weight(group)
        inner = next((g for g in group.groups if not g.repeated and total and weight(g) >= 0.8 * total), None)
        if inner is None or inner.label.split(" ")[0] in INLINE:
            return path
        path.append(inner.label)
        group = inner


def _at(root: Element, path: list[str]) -> list[Element]:
    """The elements that a path of labels leads to."""
    here = [root]
    for label in path:
        here = [e for parent in here for e in parent.elements() if e.label == label]
    return here


def _by_mark(element: Element, tag: str) -> list[Element]:
    """The outermost elements that a page itself marks with ``tag``."""
    if element.left_out():
        return []
    if tag in (element.tag, element.role):
        return [element]
    return [found for e in element.elements() for found in _by_mark(e, tag)]


def _write(element: Element, out: list[str], top: bool = False) -> None:
    if element.left_out() and not top:
        return
    edge = "" if element.tag in INLINE else "\n"
    out.append(edge)
    for part in element.parts:
        if isinstance(part, str):
            out.append(part)
        else:
            _write(part, out)
    out.append(edge)


def extract(html: str, path: list[str]) -> str:
    """The main text of a page, which ``path`` leads to on the pages of its host."""
    root = parse(html)
    marked = _by_mark(root, "article")
    found = _at(root, path) if path else []
    if not found or marked and path[-1].split(" ")[0] != "article" or len(marked) > len(found):
        found = marked or _by_mark(root, "main") or found or [root]
    out: list[str] = []
    for element in found:
        _write(element, out, top=True)
    return " ".join("".join(out).split())


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): where the pages (host, html) of each host keep their main text, from a sample of them."""
    def inferred(sample: pd.DataFrame) -> pd.DataFrame:
        wrapper = infer_wrapper(sample.sort_values("source")["html"].tolist())
        return pd.DataFrame({"host": sample["host"][:1], "path": [content_path(wrapper)]})

    # One page for each of SAMPLE shares of a host's pages, so that no host is gathered anywhere.
    source = F.xxhash64("html").alias("source")
    chosen = (pages.select("host", source).groupBy("host", F.pmod("source", F.lit(SAMPLE)).alias("share"))
              .agg(F.min("source").alias("source")).drop("share"))
    chosen = write_table(chosen, scratch_dir(pages.sparkSession, "sampled-pages"))
    sample = pages.select("host", "html", source).join(chosen, ["host", "source"]).dropDuplicates(["host", "source"])
    return sample.groupBy("host").applyInPandas(inferred, "host string, path array<string>")


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", output: str = "main_text") -> DataFrame:
    """Add ``output``, the main text of every page: its blocks in page order, joined by one space."""
    @F.pandas_udf("string")
    def extracted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, paths in batches:
            yield pd.Series([extract(t, [] if p is None else list(p)) for t, p in zip(texts, paths)], dtype=object)

    taken = {c.lower() for c in pages.columns}
    host, path = (next(f"{name}{i}" for i in range(len(taken) + 1) if f"{name}{i}" not in taken) for name in ("host", "path"))
    source = F.coalesce(F.col(f"`{html}`"), F.lit(""))
    named = pages.withColumn(host, F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit("")))
    paths = write_table(host_paths(named.select(F.col(host).alias("host"), source.alias("html"))),
                        scratch_dir(pages.sparkSession, "host-paths"))
    return (named.join(paths.select(F.col("host").alias(host), F.col("path").alias(path)), host, "left")
            .withColumn(output, extracted(source, F.col(path))).drop(host, path))

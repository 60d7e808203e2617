"""Anchors of stored listing pages.

Pages are HTML, not XML, so Spark's XPath functions cannot read them and a
regular expression cannot follow the nesting of the container.  A
``mapInPandas`` task runs the standard library's HTML parser over each page
and emits one row per anchor; everything after that is Spark.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANCHOR_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("has_container", T.BooleanType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("text", T.StringType()),
])


def _attr(attrs, name):
    """Value of the first ``name`` attribute; a valueless attribute is the empty string, an absent one None."""
    for key, value in attrs:
        if key == name:
            return "" if value is None else value
    return None


class _ContainerAnchors(HTMLParser):
    """Collects the anchors inside the first ``div`` whose class list contains ``container_class``."""

    def __init__(self, container_class: str):
        super().__init__(convert_charrefs=True)
        self.container_class = container_class
        self.found = False
        self.closed = False
        self.depth = 0
        self.anchors: list[list] = []
        self.open_anchor = False

    def handle_starttag(self, tag, attrs):
        if self.closed:
            return
        if not self.found:
            if tag == "div":
                cls = _attr(attrs, "class")
                if cls is not None and self.container_class in cls.split():
                    self.found, self.depth = True, 1
            return
        if tag == "div":
            self.depth += 1
        elif tag == "a":
            self.anchors.append([_attr(attrs, "href"), _attr(attrs, "class"), []])
            self.open_anchor = True

    def handle_endtag(self, tag):
        if not self.found or self.closed:
            return
        if tag == "a":
            self.open_anchor = False
        elif tag == "div":
            self.depth -= 1
            if self.depth == 0:
                self.closed = True
                self.open_anchor = False

    def handle_data(self, data):
        if self.open_anchor and not self.closed:
            self.anchors[-1][2].append(data)


def _page_anchors(page_id, html, container_class):
    """Anchors of one page; a page that the parser rejects counts as one without the container."""
    parser = _ContainerAnchors(container_class)
    try:
        parser.feed(html or "")
        parser.close()
    except AssertionError:
        return [(page_id, False, None, None, None, None)]
    if not parser.found:
        return [(page_id, False, None, None, None, None)]
    rows = [(page_id, True, i, href, cls, "".join(text)) for i, (href, cls, text) in enumerate(parser.anchors)]
    return rows or [(page_id, True, None, None, None, None)]


def _extractor(container_class):
    cols = [f.name for f in ANCHOR_SCHEMA.fields]

    def run(batches):
        for pdf in batches:
            rows = []
            for page_id, html in zip(pdf["page_id"], pdf["html"]):
                rows.extend(_page_anchors(int(page_id), html, container_class))
            yield pd.DataFrame.from_records(rows, columns=cols)

    return run


def extract_anchors(pages: DataFrame, container_class: str = "row") -> DataFrame:
    """Per page: whether it has the container, and each anchor inside it with position, href, class and text.

    A page without the container, or with an empty one, yields a single row
    with ``pos`` NULL.  Text is the anchor's text content with entities
    decoded, untrimmed.
    """
    return pages.select("page_id", "html").mapInPandas(_extractor(container_class), ANCHOR_SCHEMA)

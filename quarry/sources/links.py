"""Links of saved web pages, also of pages whose markup is broken."""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINK = "array<struct<href: string, text: string>>"
#: Elements whose content is code, not text of the page.
CODE = ("script", "style")


class LinkReader(HTMLParser):
    """Collects ``[href, pieces of text]`` of each link; a link ends where it is closed or the next one opens."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links: list[tuple[str, list[str]]] = []
        self.text: list[str] | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag != "a":
            return
        self.text = None
        hrefs = [value or "" for name, value in attrs if name == "href"]
        if hrefs:
            self.text = []
            self.links.append((hrefs[0].strip(), self.text))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close a link

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.text = None

    def handle_data(self, data: str) -> None:
        if self.text is not None and self.cdata_elem not in CODE:
            self.text.append(data)


def read_links(html: str | None) -> list[dict[str, str]]:
    """``href`` and ``text`` of every link of a page, in document order."""
    reader = LinkReader()
    reader.feed(html or "")
    reader.close()
    return [{"href": href, "text": " ".join("".join(pieces).split())} for href, pieces in reader.links]


def _links(pages: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("href", pa.string()), ("text", pa.string())]))
    return pa.array([read_links(page.as_py()) for page in pages], kind)


def page_links(pages: DataFrame, key: str, html: str | Column) -> DataFrame:
    """``key, pos, href, text`` of every link; ``pos`` counts from 0 on each page.

    Entities are decoded and white space is trimmed; inner runs of it in ``text`` become one
    space. Comments, scripts and styles hold no links. A null page has none.
    """
    found = pages.select(key, F.arrow_udf(_links, LINK)(html).alias("links"))
    return found.select(key, F.posexplode("links").alias("pos", "link")).select(key, "pos", "link.*")

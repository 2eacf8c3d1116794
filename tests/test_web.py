"""Issue listings, bank pages and indicator feeds."""

from __future__ import annotations

import datetime as dt
import json
from quarry.sources import links


def test_links_of_broken_pages(spark):
    # made-up page for the test
    page = ("<p><A HREF=' /a?x=1&amp;y=2 '>One <b>and\n more</b>&nbsp;</A><a name=top>no link</a><!-- <a href=/hidden>x</a> -->"
            "<script>document.write('<a href=/code>x</a>')</script><style>a:after{content:'<a href=/s>'}</style>"
            "<a href=/open>left open<div><a class=\"c\" href=\"/next\">next</div></a> after <a href>empty</a><a href=/one><img src=x></a>"
            "<a href=/one><img src=x></a><a href=/last>to the end &lt;")
    pages = spark.createDataFrame([(1, page), (2, None), (3, "no <b>links")], "page_id long, html string")
    found = [(r.page_id, r.pos, r.href, r.text) for r in links.page_links(pages, "page_id", "html").orderBy("pos").collect()]
    assert found == [(1, i, *link) for i, link in enumerate([
        ("/a?x=1&y=2", "One and more"), ("/open", "left open"), ("/next", "next"), ("", "empty"), ("/one", ""), ("/one", ""), ("/last", "to the end <")])]

"""Main text of small made-up sites, one layout each."""

from __future__ import annotations

import pytest

from edupanel.llm import page_wrappers

SCHEMA = "page_id long, url string, html string, text string"
STORY = ["Boat {0} left the harbour early.", "Nobody on board knew how long trip {0} would take."]
PLAIN = "".join(f"<p>{line}</p>" for line in STORY)
PAGE = "<html><head><title>Trip {{0}}</title></head><body><div class='top'>Harbour News</div>{}<footer>Page {{0}}</footer></body></html>"
# The layouts of sites whose story is the two lines of STORY.
SITES = {
    "body class": "<html><body class='single no-sidebar'><div class='top'>Harbour News</div><div>" + PLAIN + "</div></body></html>",
    "wrapper class": PAGE.format(f"<div class='has-header'>{PLAIN}</div>"),
    "article class": PAGE.format(f"<article class='post share'>{PLAIN}</article>"),
    "teasers": PAGE.format(f"<div>{PLAIN}</div><article>Read {{0}} more</article><article>Or see {{0}}</article>"),
    "numbered ids": PAGE.format(f"<div id='post-{{0}}' class='post-{{0}}'>{PLAIN}</div><div class='end'>All rights reserved</div>"),
    "menu beside": PAGE.format(f"<div><ul><li>To {{0}}</li><li>From {{0}}</li></ul></div><div><div>{PLAIN}</div></div>"),
    "constant box": PAGE.format(f"<article>{PLAIN}<div>Get our letter!</div></article>"),
    "constant paragraph": PAGE.format(f"<article>{PLAIN}<p>Get our letter!</p></article>"),
    "comments": PAGE.format(f"<div class='x'><div class='story'>{PLAIN}</div><div class='comments'><p>Nice trip {{0}}</p></div></div>"),
    "form, advert, script": PAGE.format(f"<article>{PLAIN}<form>Your name {{0}}</form><span class='ad'>Buy {{0}}</span><script>var a='<p>'</script></article>"),
    "open tags": PAGE.format("<article><p><b>" + STORY[0] + "<br><p>" + STORY[1] + "</article>"),
    "white space and references": PAGE.format("<article><p>Boat&#32;{0} left\n  the <i>har</i>bour early.<p>" + STORY[1].replace(" ", " &#9;") + "</article>"),
    "deep": PAGE.format("<div>" * 300 + PLAIN + "</div>" * 300),
    "no markup but paragraphs": PLAIN,
}


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(100 * s + i, f"https://site{s}.example/{i}", page.format(i), "?") for s, page in enumerate(SITES.values()) for i in range(8)]
    got = page_wrappers.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    return {r.page_id: r.text for r in got}


@pytest.mark.parametrize("site", SITES)
def test_each_layout_gives_its_story(texts, site):
    first = 100 * list(SITES).index(site)
    assert [texts[first + i] for i in range(8)] == ["\n".join(STORY).format(i) for i in range(8)]


def test_odd_pages(spark):
    story, long = "Only page of its host.", "word " * 200_000
    rows = [(1, "http://one.example/", f"<body><h1>Title</h1><p>{story}</p></body>", None), (2, None, None, None), (3, "http://two.example", "", None),
            (4, "not a url", "plain text", None), (4, "not a url", "plain text", None), (5, "http://long.example", f"<p>{long}</p>", None),
            (None, "http://three.example", "<nav>Menu</nav>", None)]
    rows += [(10 + i, "http://copies.example", "<div>The same story on each page.</div>", None) for i in range(9)]
    pages = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.page_id or 0, r.text) for r in page_wrappers.extract_main_text(pages).collect())
    assert got == [(0, ""), (1, f"Title\n{story}"), (2, ""), (3, ""), (4, "plain text"), (4, "plain text"), (5, long.strip())] + [
        (10 + i, "The same story on each page.") for i in range(9)]
    assert page_wrappers.extract_main_text(pages.limit(0)).count() == 0


def test_near_copies_keep_their_text(spark):
    same = "".join(f"<p>Line {i} of a long story.</p>" for i in range(20))
    rows = [(i, "http://a.example", f"<article>{same}<p>Edited {i}.</p></article>", None) for i in range(3)]
    got = page_wrappers.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.page_id: r.text.count("\n") for r in got} == {i: 20 for i in range(3)}

"""Main texts of pages that the tests make up, with and without marked articles."""

from __future__ import annotations

import random
import time

import pytest

from tarmac.llm import main_text
from tarmac.llm.page_tree import read


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("", []),
        ("only text &amp;amp; more", ["only text &amp; more"]),
        ("<p>a<br>b&nbsp; c<p><b>d<br><p>e", ["a b c", "d", "e"]),
        ("<p title=it's>one</p>two<!-- no --><script>if (a<b) {'</p>'}</script>", ["one", "two"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>1<td>2<tr><td>3</table>", ["a", "b", "c", "1 2", "3"]),
        ("<div>a<noscript><div>js</div></noscript><span class='share'>x<span>y</span></span>b</div>c", ["ab", "c"]),
        ("<p>a <button>Share</p><p>b</p>", ["a", "b"]),
        ("<nav>n</nav><div class='sidebar-left'>s</div><div class=has-sidebar><p>text</p></div><form>f</form><footer>x</footer>", ["text"]),
        ("<header>site</header><article><header><h1>T</h1></header><p>a</p><aside>q</aside><footer>by</footer></article><p>beside</p>", ["T", "a"]),
        ("<div class='ad-free widget'><article><h1>T</h1>a</article></div><section id=comments><article class=comment>c</article></section>", ["T", "a"]),
        ("<main><p>a</p></main><p>b</p><section id=comments><article>c</article></section>", ["a"]),
        ("<p hidden>h</p><p style='display: none'>h</p><p>a < b</p><", ["a < b", "<"]),
    ],
)
def test_blocks_of_one_page(html, blocks):
    assert main_text.article(read(html)) == blocks


@pytest.mark.parametrize("piece", ["<b>", "<ul><li>", '<a href="', "<", "<button>", "<!--", "<p>x", "<div class='ad'>", "</p>", "&amp"])
def test_long_broken_pages_take_linear_time(piece):
    began = time.thread_time()
    read(piece * (1_000_000 // len(piece)))
    assert time.thread_time() - began < 20


def test_site_templates_go_and_repeated_articles_stay(spark):
    draw = random.Random(2)
    sentence = lambda: " ".join(draw.choices("alpha beta gamma delta epsilon zeta eta theta".split(), k=12))
    shared = "A licence line that many articles carry."
    rows, wanted = [], {}
    for i in range(60):
        own = [sentence(), shared] if i >= 20 else ["copied article", shared]  # twenty exact copies
        box = f"<div class=x{i}><p>Read our magazine</p><ul><li>North<li>South</ul></div>"
        body = "".join(f"<p>{t}</p>" for t in own)
        rows.append((i, f"https://news.example/{i}", f"<body>{box}<div class=y>{body}</div><div><p>Seen at {i % 4}</p></div></body>", None, "x"))
        wanted[i] = "\n\n".join(own)
    # Nothing recurs on this host.
    rows += [(100, "https://one.example/", "<div><p>Read our magazine</p></div><p>b</p>", None, "x"), (101, None, None, None, None), (101, None, None, None, None)]
    wanted |= {100: "Read our magazine\n\nb", 101: ""}
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, templates string, host string")
    found = main_text.main_texts(pages).collect()
    assert len(found) == len(rows)
    assert {r["page_id"]: r["text"] for r in found} == wanted
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert main_text.main_texts(pages.limit(0)).count() == 0

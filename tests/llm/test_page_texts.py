"""What stays of an article on ordinary pages, and what doesn't."""

import time

import pytest

from fieldpulse.llm import wrappers

PAGE = '<html><body class="has-sidebar"><nav id="top">Menu</nav><main><article class="post">{}</article></main><div class="sidebar">Beside</div></body></html>'


@pytest.mark.parametrize("body, text", [
    ('<h2 id="search-and-menu">How search works</h2><p>One.</p>', "How search works One."),
    ('<p>One.</p><section id="related-work"><h2>Related work</h2><p>Two.</p></section><section id="comments"><p>Three.</p></section>', "One. Related work Two. Three."),
    ("<p>So <math><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup><annotation>a=b^2</annotation></math>.</p>", "So a=b2."),
    ("<script src=http://x.example/>var a=1;</script><p>One.</p><script src='/x.js'/><p>Two.</p>", "One. Two."),
    ('<p class="related-injuries">One.</p><div class="related-posts">Others</div><ul class="share-buttons"><li>Mail</ul><div class="comments-area">Nice!</div>', "One."),
    ('<p>One.</p><aside>Note</aside><form>Name</form><div role="complementary">More</div>', "One."),
])
def test_parts_of_articles(body, text):
    assert wrappers.main_text(PAGE.format(body), None) == text
    path = wrappers.article_path(wrappers._folded(wrappers.parse(PAGE.format("<p>Other</p>"))[0]))
    assert wrappers.main_text(PAGE.format(body), path) == text


@pytest.mark.parametrize("holder", ["<article>{}</article>", "<div class=page>{}</div>"])
def test_wrappers_of_many_articles_stay_small(holder):
    parts = ["<h2 id='part-{0}-search'>Part {0}</h2>", "<p id=p{0}>Text {0}</p>", "<ul><li>Item {0}</ul>", "<blockquote>{0}</blockquote>", "<table><tr><td>{0}</table>"]
    body = lambda i: "".join(parts[(i * k + k) % 5 if k % 3 else i % 5].format(f"{i}-{k}") for k in range(3 + i % 17))
    started, wrapper = time.monotonic(), None
    for i in range(2000):
        tree = wrappers._folded(wrappers.parse(f"<body><nav>Menu</nav>{holder.format(body(i))}<footer>End</footer></body>")[0])
        wrapper = wrappers.merge(wrapper, tree) if wrapper else tree
    assert time.monotonic() - started < 30
    size = lambda node: 1 + sum(map(size, node["parts"]))
    assert size(wrapper) < 100


def test_a_column_with_a_clashing_name(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", PAGE.format("<p>One.</p>"), "kept")], "page_id long, url string, html string, main string")
    row = wrappers.extract(pages).first()
    assert (row.main, row.main_text) == ("kept", "One.")

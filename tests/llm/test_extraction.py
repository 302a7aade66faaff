"""Tests for main-text extraction, using synthetic pages with known article text."""

import html
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ladderlog.llm import queries
from ladderlog.llm.extraction import (
    ContentModel,
    find_max_sum_region,
    fit_content_model,
    extract_main_text,
)
from tests.llm.support import (
    collect_by_id,
    evaluate,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df

ONE, TWO, NOISE = (" ".join(prose(seed, 60).split()) for seed in range(3))
MENU = "<ul>" + '<li><a href="/x?a>b">Some section</a></li>' * 8 + "</ul>"
BODY = f"<h1>Title</h1><p>{ONE}</p><div class='ad-slot'>{NOISE}</div><p>{TWO}</p><p>The end.</p>"
ARTICLE = f"Title\n{ONE}\n{TWO}\nThe end."
LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{MENU}</nav><article>{BODY}</article><aside>{NOISE}",
    "classes": f'<p id=siteHeader>{NOISE}<div class="post">{BODY}</div><p class=cookie>{NOISE}',
    "nameless": f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>Made by us</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>Made by us</table>",
    "comments": f'<article>{BODY}<div id="comments"><article>{NOISE * 9}</article></div></article>',
    "neighbours": f"<div><p>{NOISE}</p></div><article>{BODY}</article><div><p>{NOISE}</p></div>",
    "page in a form": f"<form><div>{NOISE}</div><div><article>{BODY}</article></div></form>",
    "form in a page": f"<main>{BODY}<form><p>{NOISE}<input><button>Send</button></form></main>",
    "wrapper": f'<body class="sidebar"><div class="left-sidebar"><main>{BODY}</main>{NOISE}</div>',
    "misnamed wrapper": f'<div class="content-sidebar-wrap"><article>{BODY}</article>{NOISE}</div>',
    "replies": f"<main><article>{BODY}</article><h3>Replies</h3><article>{NOISE * 9}</article>",
    "teasers": f"<article><h1>More</h1>{NOISE[:99]}</article><article>{BODY}</article>",
    "open comments": f'<article class="post comments-open">{BODY}</article><div>{NOISE}</div>',
    "unclosed menu": f"<nav>{MENU}<article>{BODY}</article><footer>{NOISE}</footer>",
    "unclosed header": f"<p>Welcome</p><header>{MENU}<main>{BODY}</main>",
    "bare address": f"<div class=ad data-from=/ads/>{NOISE}</div><div>{BODY}</div>",
    "sections": f"<div>{MENU}</div><h1>Title</h1><section>{BODY.partition('</h1>')[2]}</section>",
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def model(request, spark, small_dir) -> ContentModel:
    pages_df = spark.read.parquet(f"{small_dir}/pages.parquet")
    return fit_content_model(
        pages_df if request.param == "fitted" else pages_df.limit(0)
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_region_matches_brute_force(scores):
    start, end = find_max_sum_region(scores)
    region_sums = (sum(scores[a:b]) for a, b in combinations(range(len(scores) + 1), 2))
    assert sum(scores[start:end]) == max([0, *region_sums])


def test_words_score_positive_and_tags_negative(model):
    for (_, name), weight in model.weights.items():
        assert weight > 0 if name in ("#text", "#link") else weight < 0


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert (
        model.extract(f"<head><title>Site</title></head>{LAYOUTS[layout]}") == ARTICLE
    )


def test_handles_block_elements_entities_and_whitespace(model):
    page = """<ARTICLE><header><h1 id=social-ads> A\t&amp;lt;\n b </h1></header><!-- <p>no</p> -->
        <p>un<b>bro</b>ken <script>x = "</p>"</script>&#x1F600; 1 < 2<br>next<p hidden>no
        <ul><li>one<li><a href=x>two</a></ul><style>p {}</style><footer>no</footer></article>"""
    assert model.extract(page) == "A &lt; b\nunbroken 😀 1 < 2\nnext\none\ntwo"


def test_keeps_comments_in_code_blocks(model):
    code_block = (
        '<pre><code>x = 1 <span class="token comment"># start</span></code></pre>'
    )
    page = f"<article>{BODY}{code_block}<div class=comment>{NOISE}</div></article>"
    assert model.extract(page) == f"{ARTICLE}\nx = 1 # start"


def test_keeps_all_equally_ranked_articles(model):
    assert (
        model.extract(f"<article>{ONE}</article><article>{TWO}</article>")
        == f"{ONE}\n{TWO}"
    )


def test_handles_edge_case_and_large_pages(spark, model):
    cases = {
        None: "",
        "": "",
        "just text": "just text",
        f"<nav>{MENU}</nav><article></article><footer>x</footer>": "",
        "<article><p>cut off <a href='x": "cut off",
        "<p>a &#" + "9" * 5_000 + ";": "a \ufffd",
        "<div>" * 50_000 + "deep" + "</span>" * 50_000: "deep",
        "<article></article>" * 20_000: "",
        "<!--" * 50_000: "",
        "<a b='" * 50_000: "",
        f"<article>{f'<p>{ONE}' * 5_000}": "\n".join([ONE] * 5_000),
    }
    assert evaluate(
        spark, lambda column: extract_main_text(column, model), list(cases)
    ) == list(cases.values())


def test_learns_site_layout_from_labelled_pages(spark):
    lines = ["Short start", ONE, "Short end"]
    page = "".join(f"<td>{line}</td>" for line in [lines[0], *[ONE] * 20, lines[2]])
    page += "<hr><i>Printed by us</i>"
    article = "\n".join([lines[0], *[ONE] * 20, lines[2]])
    rows = [(page, article)] * 200 + [(page, None), (None, "")]
    labelled_df = with_conflicting_columns(
        make_df(spark, "html string, article string", rows)
    )
    assert ContentModel({}).extract(page) != article
    assert fit_content_model(labelled_df, "article").extract(page) == article


def test_page_texts_query_extracts_every_article(spark, season_dir):
    result = collect_by_id(queries.page_texts(spark, season_dir), "page_id")
    for page in stored(season_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert list(result[page["page_id"]].values())[1:] == [
            page["url"],
            expected,
            len(expected),
        ]

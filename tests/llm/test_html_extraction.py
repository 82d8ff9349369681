"""Tests for main-text extraction from HTML. All pages are synthetic except those from the sample corpus."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytables.llm import corpus
from skytables.llm.html_page import parse_page
from skytables.llm.main_text import main_text
from skytables.llm.style_tree import (
    build_style_trees,
    extract_main_text,
    compute_node_keys,
)
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tests.conftest import get_sample_data_dir
from tests.llm.samples import VERY_LONG_TEXT, generate_text, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
FRAGMENTS = [
    *"< > </ <p> </p> <div </div> <a <li> <h1> <main> <nav> class= ' & &# x <!--".split(),
    " ",
    "\n",
]


def extract_by_markup(html):
    page = parse_page(html)
    return main_text(page, [False] * len(page.elements))


def generate_non_semantic_page(rng, page_number):
    """Return an HTML page with no semantic markup, along with its expected article text."""
    title = generate_text(rng, 5)
    paragraphs = [generate_text(rng, 30) for _ in range(rng.integers(1, 5))]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    html = f"""<div class=k1>Welcome to the site of many long words</div>
        {"<div class=k9>Our shop is closed this week</div>" * (page_number % 3 == 0)}
        <div class=k2><h1>{title}</h1><h2>Summary</h2>{body}
            <div class=k3>Read {page_number} times. Tell a friend!</div></div>
        <table><tr><td>All rights reserved by somebody</td></tr></table>"""
    return html, "\n".join([title, "Summary", *paragraphs])


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("plain  text", "plain text"),
        (
            "<P>a &amp;amp; b &#x263A;&nbsp;&eacute; 1 < 2<p>un<b>bro</b>ken\n line<br>next",
            "a &amp; b ☺ é 1 < 2\nunbroken line\nnext",
        ),
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no --><p title='a>b'>yes",
            "yes",
        ),
        (
            "<header>site</header><nav>menu</nav><p>body<form><p>sign in</form><aside>more</aside><footer>end",
            "body",
        ),
        (
            "<article><header><h1>T</h1></header><p>a<span class=ad>buy</span> b<div id=ad-3>buy</div></article>x",
            "T\na b",
        ),
        (
            "<main><article><p>short</article><div class=comments><article><p>a much longer remark</div></main>",
            "short",
        ),
        (
            "<form><div class=sidebar>links</div><div><h1>Title</h1><p>The whole story.</div></form>",
            "Title\nThe whole story.",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>See <a href=/b>this page</a>",
            "See this page",
        ),
        (
            "<article><ul><li>a<li>a</ul><table><tr><td>1<td>2<tr><td>3</table><p hidden>no</article>",
            "a\na\n1\n2\n3",
        ),
        ("<div class='post has-sidebar'><p>kept<script>never closed", "kept"),
        (
            "<div>loose words</div><div><h2>Title</h2><p>The story itself.</div>",
            "Title\nThe story itself.",
        ),
        (
            "<article class='post comments-open'><h2>T</h2><p>story</article><p>elsewhere",
            "T\nstory",
        ),
        (
            "<h1>T</h1><div class=content-sidebar-wrap><div><p>the story</div><div class=sidebar>x</div>",
            "T\nthe story",
        ),
        (
            "<div class=content-sidebar-wrap><article>story</article></div><p>a much longer slogan",
            "story",
        ),
        (
            "<form><h2>T</h2><p>the story<div class=comment-list><p>a much longer remark</div></form>",
            "T\nthe story",
        ),
        (
            "<article><section id=social-history>a</section><section id=related-work>b</section></article>",
            "a\nb",
        ),
        (
            "<div><h1>T</h1><p>the story<p class=social-history>more</div><div class=cookie-law>no",
            "T\nthe story\nmore",
        ),
        (
            "<article><span class=hljs-comment>a</span><pre><span class='token comment'>b</span></pre>",
            "a\nb",
        ),
        (
            "<article><h2>T</h2><p>lead<div itemprop=articleBody>a long body</div><p>end",
            "T\nlead\na long body\nend",
        ),
        (
            "<main><article>one</article><div class=promo-summer>buy</div><article>part two</main>",
            "one\npart two",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_using_markup_only(source, expected):
    assert extract_by_markup(source) == expected


@pytest.mark.parametrize("n_words", [10, 20_000])
@pytest.mark.parametrize("wrapper", ["", "<div class=page>"])
@pytest.mark.parametrize("tag", ["p", "div"])
def test_extracts_full_article_when_headline_and_body_are_in_sibling_containers(
    n_words, wrapper, tag
):
    rng = np.random.default_rng(4)
    lead = generate_text(rng, 80)
    body = generate_text(rng, n_words)
    html = f"""<nav>menu</nav>{wrapper}<div class=intro><h1>Title</h1><p>{lead}</p></div>
        <div class=story><{tag}>{body}</{tag}></div><div class=comments><p>a remark</div>"""
    assert extract_by_markup(html).split("\n") == ["Title", lead, body]


def test_multipart_article_keeps_repeated_heading_and_drops_site_footer():
    page = parse_page(
        "<div><h1>Title</h1><h2>Summary</h2><p>lead</div><div><p>story</div><address>Our office"
    )
    is_repeated = [element.tag in ("h2", "address") for element in page.elements]
    assert main_text(page, is_repeated) == "Title\nSummary\nlead\nstory"


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_input_produces_trimmed_lines(fragments):
    text = extract_by_markup("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_style_tree_removes_boilerplate_missed_by_markup_rules(spark, either_plan):
    rng = np.random.default_rng(1)
    samples = [
        generate_non_semantic_page(rng, page_number) for page_number in range(24)
    ]
    rows = [
        (n, f"https://Site{n % 2}.example.org:80/{n}", html)
        for n, (html, _) in enumerate(samples)
    ]
    rows += [rows[0]] * 40
    pages = with_clashing_columns(brute.table(spark, SCHEMA, rows))
    result_df = extract_main_text(pages, build_style_trees(pages))
    assert result_df.columns == [name for name in pages.columns if name != "html"] + [
        "text"
    ]
    assert_same_rows(
        collect_rows(result_df, "page_id", "text"),
        [(row[0], samples[row[0]][1]) for row in rows],
    )
    assert "Tell a friend" in extract_by_markup(samples[0][0])


def test_style_tree_removes_rotating_menus_ads_and_footers_without_semantic_markup(
    spark,
):
    sample_df = corpus.load(spark, get_sample_data_dir("sf0.1"), "pages").selectExpr(
        "*", "split(url, '/')[2] AS host"
    )
    rows = collect_rows(
        sample_df.filter(
            sample_df.host == sample_df.selectExpr("mode(host)").first()[0]
        ).drop("host")
    )
    non_semantic_rows = [
        (
            *row[:2],
            re.sub(
                r"<(/?)(nav|ul|li|a|div|article|footer)\b[^>]*>", r"<\1div>", row[2]
            ),
        )
        for row in rows
    ]
    pages = brute.table(spark, SCHEMA, non_semantic_rows)
    text_by_page_id = dict(
        collect_rows(
            extract_main_text(pages, build_style_trees(pages)), "page_id", "text"
        )
    )
    for (page_id, _, html), (_, _, non_semantic_html) in zip(rows, non_semantic_rows):
        assert (
            text_by_page_id[page_id]
            == extract_by_markup(html)
            != extract_by_markup(non_semantic_html)
        )


def test_republished_articles_and_varying_numbers_are_not_boilerplate(spark):
    article = generate_text(np.random.default_rng(5), 40)
    cases = []
    for tag in ("article", "div"):
        for title in ("First", "Second"):
            body = f"<div class=body><p>{article}</div>"
            cases.append(
                (
                    f"//twice.{tag}",
                    f"<{tag}><h1>{title}</h1>{body}",
                    f"{title}\n{article}",
                )
            )
            cases.append(
                (
                    f"//leads.{tag}",
                    f"<{tag}><p>{title} lead</p>{body}",
                    f"{title} lead\n{article}",
                )
            )
        for n in range(10):
            body = f"<p>{'abcdefghij'[n] * 50}<table><tr><td class=num>{n}1</table><p class=result>Final score 3-{n}"
            cases.append(
                (
                    f"//scores.{tag}",
                    f"<{tag}>{body}",
                    f"{'abcdefghij'[n] * 50}\n{n}1\nFinal score 3-{n}",
                )
            )
    pages = brute.table(
        spark, "url string, html string, expected string", cases
    ).selectExpr("*", "0 AS Text")
    assert all(
        text == expected
        for _, expected, text in collect_rows(
            extract_main_text(pages, build_style_trees(pages))
        )
    )


def test_node_importance_matches_text_entropy_across_pages(spark):
    html_pages = [
        f"<div>fixed</div><div>{'ab'[n % 2]}</div><div>{'wxyz'[n]}</div>"
        for n in range(4)
    ]
    trees = build_style_trees(
        brute.table(
            spark, SCHEMA, [(0, "http://example.org", html) for html in html_pages]
        )
    )
    hosts, nodes, importance = zip(*collect_rows(trees))
    node_scores = [
        importance[nodes.index(key)]
        for key in compute_node_keys(parse_page(html_pages[0]))
    ]
    assert set(hosts) == {"example.org"} and node_scores == pytest.approx(
        [1, 0, 0.5, 1]
    )


def test_removes_boilerplate_from_rare_template_on_large_host(spark, either_plan):
    rng = np.random.default_rng(2)
    articles = [generate_text(rng, 20) for _ in range(1000)]
    boilerplate = ["<div class=k1>The garden desk is closed</div>"] * 3 + [""] * 997
    urls = ["http://other.example.org"] + ["http://example.org"] * 999
    rows = [
        (n, urls[n], f"<div><p>{article}</p>{boilerplate[n]}</div>")
        for n, article in enumerate(articles)
    ]
    pages = brute.table(spark, SCHEMA, rows)
    result_df = extract_main_text(pages, build_style_trees(pages))
    expected = [f"{articles[0]}\nThe garden desk is closed", *articles[1:]]
    assert_same_rows(
        collect_rows(result_df, "page_id", "text"), list(enumerate(expected))
    )


def test_wide_and_deep_tree_scores_are_independent_of_group_size(spark):
    rng = np.random.default_rng(3)
    html_pages = [
        "".join(
            f"<div><p>{generate_text(rng, 5 * (n % 2)) or 'fixed'}</div>"
            for n in range(40)
        )
        + "<div>" * 50
        + word
        for word in ("one", "two", "two")
    ]
    pages = brute.table(
        spark, SCHEMA, [(0, "http://example.org", html) for html in html_pages]
    )
    expected = collect_rows(build_style_trees(pages))
    assert len(expected) == 131
    assert_same_rows(
        collect_rows(build_style_trees(pages, nodes_per_group=30)), expected
    )


def test_handles_edge_case_pages(spark):
    cases = [
        (1, "http://example.org/a", None, ""),
        (2, "http://example.org/b", "", ""),
        (None, None, "<p>no address", "no address"),
        (4, "not a url", f"<p>{VERY_LONG_TEXT}", VERY_LONG_TEXT),
        *[
            (
                5,
                "http://copies.example.org",
                "<div>the same article</div>",
                "the same article",
            )
        ]
        * 3,
    ]
    for rows in (cases, []):
        pages = brute.table(
            spark, f"{SCHEMA}, text string", [(*row[:3], "replaced") for row in rows]
        )
        result_df = extract_main_text(pages, build_style_trees(pages))
        assert_same_rows(
            collect_rows(result_df),
            [(page_id, url, text) for page_id, url, _, text in rows],
        )

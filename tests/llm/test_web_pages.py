"""Tests for wrapper inference and article extraction, using synthetic pages."""

import re
from functools import reduce
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursemill.llm import jobs
from coursemill.llm.tables import SCHEMAS, read_corpus
from coursemill.llm.web_pages.extraction import extract_articles, infer_wrappers
from coursemill.llm.web_pages.markup import CLOSE, TEXT, Page
from coursemill.llm.web_pages.wrappers import GROUP, PAGE, align, build_expression
from tests.llm.corpus import collect_by_id, generate_words, with_conflicting_columns
from tests.support import assert_rows_equal, create_df

MENU = "<ul><li><a href=/a>Home</a><li><a href='/b>'>About</a></ul>"
LAYOUTS = {
    "marked": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>{title}
        </header>{body}<div class="share-bar">{noise}</div><footer>{noise}</footer></article>
        <section id=comments><article><p>{noise}{noise}</article></section></main>""",
    "classes": """<div class="page has-sidebar"><div id=topMenu>{menu}</div><div class=post-10{n}>
        {title}<div class=entry>{body}<div class="ad">{noise}</div></div></div>
        <div class=cookie-notice>OK</div></div><div class=comment><p>{noise}{noise}</div>""",
    "unnamed": """<div>{menu}</div><div><p>{fixed}</p></div><div class=x1>{title}{body}
        <div class=x2>Tell a friend</div>{menu}</div><div class=x3><p>{noise}</p></div>""",
    "blog": """<div class=banner><h1>Site</h1></div><div class="post has-comments">
        <div class=entry-header>{title}</div><div class=entry-content>{body}</div></div>
        <ol class=commentList><li><p>{noise}{fixed}</ol>""",
    "table": """<form><table><tr><td>{menu}<td>{title}{body}<tr><td>{fixed}</table>
        <form><p>{noise}<button>Send</button></form></form>""",
}


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, SCHEMAS["pages"])
    ).repartition(3)


def extract_article_texts(spark, rows):
    pages_df = pages(spark, rows)
    return extract_articles(pages_df, infer_wrappers(pages_df)).select(
        "page_id", "text"
    )


def make_site_page(layout, n):
    """Return a page's HTML and article text. Page 0's article is shorter than its boilerplate."""
    blocks = [
        " ".join(generate_words(10 * n + k, 4 if not k or not n else 60))
        for k in range(2 + n % 4)
    ]
    html = LAYOUTS[layout].format(
        n=n,
        menu=MENU,
        title=f"<h1>{blocks[0]}</h1>",
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        noise=" ".join(generate_words(1000 + n, 15)),
        fixed="Terms of use. " * 200,
    )
    return html, "\n\n".join(blocks)


def infer_wrapper_from_html(*html_pages):
    return reduce(align, (build_expression(Page(html).tokens) for html in html_pages))


def as_regex(node):
    pattern = "".join(map(as_regex, node.children))
    if node.label not in (GROUP, PAGE):
        pattern = re.escape(f"{node.label} ") + (
            "" if node.label == TEXT else f"{pattern}{CLOSE} "
        )
    return f"(?:{pattern})" + ["", "?", "+", "*"][node.optional + 2 * node.repeated]


def test_mismatches_become_optional_or_repeated():
    wrapper = infer_wrapper_from_html(
        "<h1>A</h1><dl><dt>a<dd>b</dl><p>x",
        "<h1>B</h1><h2>by</h2><dl><dt>a<dd>b<dt>c<dd>d</dl><p>x<p>y",
    )
    expected = "<page <h1 #> <h2 #>? <dl (<dt #> <dd #>)+> <p #>+>"
    assert str(wrapper) == expected.replace("#", TEXT)


HTML_ELEMENT_STRATEGY = st.recursive(
    st.sampled_from(["x", "<p>x</p>", "<h2>x</h2>", "<li>x"]),
    lambda child_strategy: st.builds(
        lambda tag, children: f"<{tag}>{''.join(children)}</{tag}>",
        st.sampled_from(["div", "ul", "b"]),
        st.lists(child_strategy, max_size=6),
    ),
    max_leaves=12,
)


@settings(max_examples=300)
@given(st.lists(HTML_ELEMENT_STRATEGY, min_size=2, max_size=4))
def test_inferred_wrapper_matches_every_input_page(html_pages):
    pattern = as_regex(infer_wrapper_from_html(*html_pages))
    for html in html_pages:
        assert re.fullmatch(
            pattern, "".join(f"{token} " for token in Page(html).tokens)
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(spark, layout):
    rows = [
        (n, f"https://Host.example:80/{n}", make_site_page(layout, n)[0])
        for n in range(8)
    ]
    assert_rows_equal(
        extract_article_texts(spark, rows),
        [(n, make_site_page(layout, n)[1]) for n in range(8)],
    )


def test_extracts_article_from_single_page_host_with_semantic_markup(spark):
    site_pages = [
        make_site_page(layout, n)
        for layout in ("marked", "classes", "blog")
        for n in (0, 1)
    ]
    rows = [(n, f"//{n}.example", html) for n, (html, _) in enumerate(site_pages)]
    assert_rows_equal(
        extract_article_texts(spark, rows),
        [(n, text) for n, (_, text) in enumerate(site_pages)],
    )


def test_wrappers_are_partition_independent_and_node_limit_preserves_articles(spark):
    site_pages = [
        make_site_page(layout, n)
        for layout in ("marked", "classes")
        for n in range(1, 9)
    ]
    pages_df = pages(
        spark, [(n, "//host.example", html) for n, (html, _) in enumerate(site_pages)]
    )
    assert_rows_equal(
        infer_wrappers(pages_df.repartition(7)), infer_wrappers(pages_df.coalesce(1))
    )
    articles_df = extract_articles(
        pages_df, infer_wrappers(pages_df, max_nodes=5)
    ).select("page_id", "text")
    assert_rows_equal(
        articles_df, [(n, text) for n, (_, text) in enumerate(site_pages)]
    )


@pytest.mark.parametrize("max_nodes", [5, 40])
def test_uses_all_pages_when_host_exceeds_wrapper_node_limit(spark, max_nodes):
    cases = [
        ("//small.example", "<p>a", "a"),
        (None, "<p>b", "b"),
        ("//table.example", None, ""),
    ]
    for layout in ("unnamed", "table"):
        for n in range(40):
            html, text = make_site_page(layout, n)
            cases.append(
                (f"//{layout}.example", f"<nav class=tab{n}>Up</nav>{html}", text)
            )
    pages_df = pages(spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)])
    articles_df = extract_articles(
        pages_df, infer_wrappers(pages_df, max_nodes=max_nodes)
    )
    assert_rows_equal(
        articles_df.select("page_id", "text"),
        [(n, case[2]) for n, case in enumerate(cases)],
    )


def test_handles_edge_case_and_malformed_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("just  text &amp;lt; 1 < 2", "just text &lt; 1 < 2"),
        (
            "<title>t</title><script>'</p>'</script><P>a<b>b</b><br>c\n d<!-- <p>e",
            "ab c d",
        ),
        (
            "<p>a <span hidden>b<i>c</i></span>d<svg><text>e</text></svg><p>f<a href='",
            "a d\n\nf",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article>" + "<p>same" * 30_000, "\n\n".join(["same"] * 30_000)),
    ]
    rows = [
        (n, url, html)
        for n, (html, _) in enumerate(cases)
        for url in (None, f"//{n}.example")
    ]
    expected = [(n, text) for n, (_, text) in enumerate(cases)] * 2
    duplicates = [(None, "//copies.example", "<p>one<h2>page")] * 5
    assert_rows_equal(
        extract_article_texts(spark, rows + duplicates),
        expected + [(None, "one\n\npage")] * 5,
    )
    assert extract_article_texts(spark, []).isEmpty()


def test_separates_boilerplate_from_articles_at_any_nesting_depth(spark):
    site_pages = [make_site_page(layout, 1) for layout in ("marked", "classes", "blog")]
    cases = [
        ("<div>" * depth + html, text)
        for html, text in site_pages
        for depth in (70, 3000)
    ]
    open_tags = "<div>" * 200
    close_tags = "</div>" * 200
    ad_html = f"<div class=ad>{open_tags}Buy{close_tags}</div>"
    cases.append(
        (f"{open_tags}<article>{ad_html}{open_tags}<p>News</article><p>More", "News")
    )
    rows = [(n, f"//{n}.example", html) for n, (html, _) in enumerate(cases)]
    assert_rows_equal(
        extract_article_texts(spark, rows),
        [(n, text) for n, (_, text) in enumerate(cases)],
    )


def test_extracted_text_matches_article_element_on_sample_data(spark, medium_data):
    articles_by_id = collect_by_id(jobs.page_articles(spark, medium_data))
    for page in read_corpus(spark, medium_data, "pages").collect():
        article_html = re.sub(
            "</?(b|br)>", "", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        blocks = (
            " ".join(block.split()) for block in re.split("<[^>]*>", article_html)
        )
        assert articles_by_id[page.page_id].text == unescape(
            "\n\n".join(filter(None, blocks))
        )

"""Tests for HTML parsing, tree alignment and article extraction, using synthetic pages."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerlens.llm import queries
from buyerlens.llm.articles import extract_articles
from buyerlens.llm.extraction import extract_main_text
from buyerlens.llm.wrappers import Slot, match_trees
from tests.llm.corpus import make_pages_df, generate_text, words
from tests.support import index_by_key, get_physical_plan, collect_rows

# These layouts have no semantic markup, so boilerplate can only be detected by comparing pages.
LAYOUTS = {
    "unnamed containers": """<div>{motto}</div><div>{links}</div>
        <div><h1>{title}</h1>{body}<div>{plea}</div></div><div><p>{terms}</p></div>""",
    "meaningless classes": """<div class=a><h1>{motto}</h1></div><div class=b><div class=c>
        <h1>{title}</h1>
        <div class=d><div class=e>{stock}</div>{body}<p class=f>{plea}</p></div></div>
        <div class=g>{remarks}</div><div class=h><h3>More</h3><ul>{items}</ul></div></div>
        <div class=i>{terms}</div>""",
    "wrapped paragraphs": "<div>{links}</div><div><h1>{title}</h1>{boxes}</div><div><p>{fresh}",
    "flat": "<p>{motto}<h1>{title}</h1>{body}<p>{terms}",
    "table": """<table><tr><td>{motto}<tr><td>{links}<td><h1>{title}</h1>{body}<td>{stock}
        <tr><td>{terms}</table>""",
    "optional parts": """{banner}<div><div><p>{terms}</p></div></div>
        <div><h1>{title}</h1>{body}</div>{banner}""",
}
MARKED_LAYOUTS = {
    "elements": """<header><h1>{motto}</h1><nav>{links}</nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{fresh}</aside><footer>{fresh}</footer>
        <section><h2>3 Comments</h2>{remarks}</section></article></main>
        <form><p>{fresh}</p></form><footer>{terms}</footer>""",
    "headline outside": "<nav>{links}</nav><main><h1>{title}</h1><article>{body}</article></main>",
    "teasers": """<div><header><h1>{title}</h1></header>{body}<p></div>
        <div><article><p>{fresh} {stock}</article><article><p>{terms}</article></div>""",
    "classes": """<div class="cookie-notice"><p>{terms}</p></div><form><div class="has-sidebar">
        <div id=content><h1>{title}</h1><div class="adSlot">{fresh}</div>{body}</div>
        <div id="right-sidebar"><p>{fresh}</p></div></div></form>
        <div id=comments>{remarks}</div>""",
}
SOUP_TAGS = "div p h1 h2 td li nav article a".split()


def make_page(layout: str, page_num: int) -> tuple[str, str]:
    """Return a page's HTML in the given layout and its expected article text."""
    title, *lines = [
        generate_text(6 + 9 * i, (page_num, i)) for i in range(2 + page_num % 5)
    ]
    links = [f'<a href="/{word}">{word}</a>' for word in words(6, ("links", page_num))]
    comments = [generate_text(25, ("remark", page_num, i)) for i in range(page_num % 4)]
    body_html = layout.format(
        title=title,
        body="".join(f"<p>{line}</p>" for line in lines),
        boxes="".join(f"<div><p>{line}</p></div>" for line in lines),
        links=" | ".join(links),
        items="".join(f"<li>{link}" for link in links),
        remarks="".join(
            f"<div class=r><div>{text[:8]}</div><p>{text}</div>" for text in comments
        ),
        banner="<div>Today only</div>" * (page_num % 2),
        stock=generate_text(12, ("stock", page_num % 3)),
        fresh=generate_text(12, ("fresh", page_num)),
        motto=generate_text(5, "motto"),
        plea=generate_text(10, "plea"),
        terms=generate_text(150, "terms"),
    )
    return f"<html><head><title>{title}</title></head><body>{body_html}", "\n".join(
        [title, *lines]
    )


def reference_tree_matching(left: Slot, right: Slot) -> int:
    if left.label != right.label:
        return 0
    best = Counter()
    for i, a in enumerate(left.children):
        for j, b in enumerate(right.children):
            match_size = best[i - 1, j - 1] + reference_tree_matching(a, b)
            best[i, j] = max(best[i - 1, j], best[i, j - 1], match_size)
    return 1 + best[len(left.children) - 1, len(right.children) - 1]


def test_tree_matching_agrees_with_reference_implementation():
    rng = random.Random(0)

    def make_tree(label: str, depth: int) -> Slot:
        labels = rng.choices("abc", k=rng.randint(0, 5) if depth else 0)
        return Slot(label, [], [make_tree(child, depth - 1) for child in labels])

    for _ in range(200):
        left = make_tree("root", 3)
        right = make_tree("root", 3)
        matching = match_trees(left, right)
        assert matching.size == reference_tree_matching(left, right)
        assert matching.size == 1 + sum(
            child_match.size for *_, child_match in matching.pairs
        )


@pytest.mark.parametrize("name", LAYOUTS | MARKED_LAYOUTS)
def test_removes_boilerplate_and_preserves_article(name):
    pages, articles = zip(
        *(make_page((LAYOUTS | MARKED_LAYOUTS)[name], n) for n in range(9))
    )
    assert extract_articles(pages) == list(articles)


def test_sidebar_is_not_extracted_when_article_is_missing():
    sidebar = "<div class=a>{fresh}</div>"
    pages, articles = zip(
        *(make_page(sidebar + "<div><h1>{title}</h1>{body}", n) for n in range(4))
    )
    assert extract_articles([*pages, make_page(sidebar, 4)[0]]) == [*articles, ""]


@pytest.mark.parametrize("name", MARKED_LAYOUTS)
@pytest.mark.parametrize("copies", [1, 5])
def test_extracts_single_article_using_semantic_markup(name, copies):
    markup, article = make_page(MARKED_LAYOUTS[name], 3)
    assert extract_articles([markup] * copies) == [article] * copies


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a\n&amp;amp; &lt;b&gt;&nbsp;&#233;&#x4E2D; ", "a &amp; <b> é中"),
        ("<p><b>c</b>d<br>e<p>f", "cd e\nf"),
        ("<p>a<script>'</p><p>'</script><!-- <p>x -->b<style>p{}</style>", "ab"),
        (
            "<P title='>' a=\"<\">1 < 2 <span hidden><span>x</span>y</span>z</div></P><p",
            "1 < 2 z",
        ),
        (
            "<article><ul><li>a<li>b<ol><li>c</ol>d</ul>e<h2 id=related-work>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<article><p>so<p>so<p>see <a href=x>this</a><button>Go</button>",
            "so\nso\nsee this",
        ),
        ("<article><ul><li><a href=a>one</a><li><a href=b>two</a>", "one\ntwo"),
        ("<p>a<svg><title/><text>x</text></svg>b", "ab"),
        ("just text", "just text"),
        ("<nav>menu</nav><script>never closed", ""),
    ],
)
def test_decodes_html_without_losing_content(markup, text):
    assert extract_articles([markup]) == [text]


@pytest.mark.parametrize(
    "unclosed", ["<div>" * 120, "<div>" * 5000, "<section>" * 5000], ids=len
)
def test_removes_boilerplate_at_any_nesting_depth(unclosed):
    markup = """<h1>title</h1><p>one</p><nav><div>menu</div>more</nav><div class=advert>buy</div>
        <div hidden><p>unseen</div><p>two</p><div id=comments><p>first</div><footer>legal"""
    assert extract_articles([unclosed + markup]) == ["title\none\ntwo"]


def test_preserves_article_inside_deeply_nested_form():
    markup = (
        "<div>" * 120 + "<form><nav>menu</nav><main><h1>title</h1><p>one</main></form>"
    )
    assert extract_articles([markup]) == ["title\none"]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(SOUP_TAGS)), min_size=1), st.randoms())
def test_malformed_html_returns_one_result_per_page(tag_lists, rng):
    templates = ["<{}>", "</{}>", "<{} class=ad href>", "<{}>x ", "<{}>Comments", "<{}"]
    pages = [
        "".join(rng.choice(templates).format(tag) for tag in tags) for tags in tag_lists
    ]
    assert len(extract_articles(pages)) == len(pages)


def test_handles_edge_case_rows_and_host_skew(spark):
    lines = [generate_text(5, line) for line in range(20_000)]
    rows = [(1, None, None, ""), (2, "", "", ""), *[(None, "x", "<p>a", "a")] * 2]
    rows += [(3, "http://deep.example/", "<div>" * 5000 + "down", "down")]
    rows += [(4, "http://long.example/", "<p>".join(lines), "\n".join(lines))]
    rows += [
        (i, "http://hot.example/", *make_page(LAYOUTS["flat"], i))
        for i in range(10, 310)
    ]
    actual = collect_rows(
        extract_main_text(
            make_pages_df(spark, [row[:3] for row in rows]), cohort_pages=8
        )
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def assert_articles(spark, rows: list[tuple], **options) -> None:
    actual_df = extract_main_text(
        make_pages_df(spark, [row[:3] for row in rows]), **options
    )
    assert dict(actual_df.select("page_id", "text").collect()) == {
        row[0]: row[3] for row in rows
    }


def test_removes_boilerplate_from_rare_layouts_on_large_hosts(spark):
    rows = []
    for host, rare_layout in enumerate(LAYOUTS.values()):
        for i in range(300):
            layout = MARKED_LAYOUTS["elements"] if i % 37 else rare_layout
            rows.append(
                (len(rows), f"http://hot{host}.example/", *make_page(layout, i))
            )
    assert_articles(spark, rows)


def test_template_detection_requires_two_articles_per_host_without_broadcast(
    spark, nothing_is_small
):
    layouts = (
        [LAYOUTS["flat"]] * 2
        + [LAYOUTS["optional parts"]] * 2
        + [LAYOUTS["table"]] * 200
    )
    rows = [
        (i, "http://hot.example/", *make_page(layout, i))
        for i, layout in enumerate(layouts)
    ]
    duplicate_page = make_page("<section><h1>{title}</h1>{body}</section>", 303)
    rows += [(i, "http://hot.example/", *duplicate_page) for i in range(300, 305)]
    markup, article = make_page(LAYOUTS["flat"], 401)
    full_text = "\n".join(
        [generate_text(5, "motto"), article, generate_text(150, "terms")]
    )
    assert_articles(
        spark, [*rows, (401, "http://lone.example/", markup, full_text)], cohort_pages=8
    )


def test_query_extracts_sample_articles_with_one_shuffle(spark, sample_dir):
    result_df = queries.main_texts(spark, sample_dir)
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 1
    actual = index_by_key(result_df, "page_id")
    for row in queries.table(spark, sample_dir, "pages").collect():
        parts = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", row.html)[0])
        blocks = (" ".join(html.unescape(part).split()) for part in parts)
        assert actual[row.page_id]["text"] == "\n".join(filter(None, blocks))

"""Tests for HTML parsing, tree alignment and article extraction. All pages are synthetic."""

from functools import reduce
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.extraction import extract_main_text
from starloom.llm.markup import parse_html
from starloom.llm.wrappers import (
    Slot,
    build_template,
    extract_main_blocks,
    match_trees,
    merge_wrappers,
)
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, make_df

NOTICE = "Everything on this site is subject to our terms. " * 30
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header><div class="cookie-bar">{notice}</div><main><article>
        <header><h1>{title}</h1></header>{paragraphs}<div class="ad-slot">{advert}</div><p>Share this story</p>
        </article><section id="comments">{comments}</section></main><aside>{advert}</aside><footer>{notice}</footer>""",
    "unnamed": """<div><div>{links}</div><div>{advert}</div><div><h1>{title}</h1>{paragraphs}</div>
        <div><h3>Readers say</h3>{comments}</div><div>{notice}</div></div>""",
    "opaque": """<div class="k7">{links}</div><div class="w"><h1>{title}</h1><div class="zq">{paragraphs}
        <div class="xx">Sign up today</div></div><div class="yy">{comments}</div></div><div class="v">{notice}</div>""",
    "table": """<table><tr><td colspan=2>{notice}<tr><td>{links}<td><h2>{title}</h2>{paragraphs}<td>{advert}</table>""",
    "flat": """<div>{links}</div><p>Welcome back</p><h1>{title}</h1>{paragraphs}<p>{notice}""",
}


def generate_page(rng: Random, layout: str) -> tuple[str, str]:
    """Return the HTML of a random page and its expected article text."""
    title, *paragraphs = generate_text(rng, 5), *(
        generate_text(rng, rng.randint(5, 80)) for _ in range(rng.randint(2, 9))
    )
    html = LAYOUTS[layout].format(
        title=title,
        paragraphs="".join(f"<p>{text}</p>" for text in paragraphs),
        links="".join(
            f'<a href="/{word}">{word}</a> ' for word in generate_text(rng, 6).split()
        ),
        comments="".join(
            f"<div><b>reader</b><p>{generate_text(rng, 25)}</p></div>"
            for _ in range(rng.randrange(5))
        ),
        advert=generate_text(rng, 10),
        notice=NOTICE,
    )
    return html, "\n\n".join([title, *paragraphs])


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_extracts_articles_from_all_layouts(spark_at_scale, max_broadcast_bytes):
    rng = Random(10)
    rows = [
        (f"https://{name.title()}.example:80/{n}", *generate_page(rng, name))
        for name in LAYOUTS
        for n in range(30)
    ]
    rows += [
        rows[0],
        (None, "<p>alone", "alone"),
        ("no url", "", ""),
        ("https://flat.example/", None, ""),
    ]
    rows += [
        (
            f"//copies.example/{n}",
            f"<!-- {n} --><article><p>the same</p></article>",
            "the same",
        )
        for n in range(9)
    ]
    pages = make_df(
        spark_at_scale, "url string, html string, article string", rows
    ).repartition(4)
    result_df = extract_main_text(pages, max_broadcast_bytes=max_broadcast_bytes)
    assert_same_rows(
        result_df.select("url", "text"), [(url, article) for url, _, article in rows]
    )


def make_boilerplate_blocks(class_prefix: str, count: int) -> str:
    """Build boilerplate blocks with distinct labels. Labels ignore digits, so indices are encoded as letters."""
    suffixes = (
        "".join("bcdfghjklm"[int(digit)] for digit in str(n)) for n in range(count)
    )
    return "".join(
        f'<p class="{class_prefix}{suffix}">Share this {suffix}</p>'
        for suffix in suffixes
    )


def make_host_pages(
    host: str, template: str, page_ids: range
) -> list[tuple[str, str, str]]:
    articles = [
        (f"//{host}/{n}", f"Story {n}", generate_text(Random(n), 40)) for n in page_ids
    ]
    return [
        (url, f"<h1>{title}</h1><p>{body}</p>{template}", f"{title}\n\n{body}")
        for url, title, body in articles
    ]


def extract_text_by_url(
    spark, rows: list[tuple], num_partitions: int
) -> dict[str, str]:
    pages = (
        make_df(spark, "url string, html string, article string", rows)
        .coalesce(1)
        .repartition(num_partitions)
    )
    return dict(extract_main_text(pages).select("url", "text").collect())


@pytest.mark.parametrize("tasks", [1, 3])
def test_large_template_is_robust_to_outlier_page(spark, tasks):
    rows = []
    for host, (position, outlier_html) in enumerate(
        [(0, ""), (4, ""), (8, ""), (4, "<div>Not found</div>")]
    ):
        host_pages = make_host_pages(
            f"{host}.example", make_boilerplate_blocks("x", 600), range(8)
        )
        rows += [
            *host_pages[:position],
            (
                f"//{host}.example/odd",
                outlier_html,
                "Not found" if outlier_html else "",
            ),
            *host_pages[position:],
        ]
    assert extract_text_by_url(spark, rows, tasks) == {
        url: article for url, _, article in rows
    }


def test_learns_majority_layout_when_another_layout_comes_first(spark):
    old_pages = make_host_pages(
        "a.example", make_boilerplate_blocks("x", 400), range(5)
    )
    new_pages = make_host_pages(
        "a.example", make_boilerplate_blocks("y", 150), range(5, 11)
    )
    text_by_url = extract_text_by_url(spark, old_pages + new_pages, 1)
    assert [text_by_url[url] for url, _, _ in new_pages] == [
        article for _, _, article in new_pages
    ]


def test_removes_boilerplate_from_all_siblings_with_same_label(spark):
    rows = make_host_pages(
        "a.example",
        "".join(f'<p class="x{n}">Share this {n}</p>' for n in range(600)),
        range(4),
    )
    assert extract_text_by_url(spark, rows, 2) == {
        url: article for url, _, article in rows
    }


def test_near_duplicate_articles_are_not_treated_as_boilerplate():
    shared_text = generate_text(Random(1), 60)
    pages = [
        parse_html(
            f"<article><h1>Title</h1><p>{shared_text}</p><p>update {n}</p></article>"
        )
        for n in range(9)
    ]
    template = build_template(reduce(merge_wrappers, map(Slot.of, pages)))
    assert extract_main_blocks(pages[0], template) == ["Title", shared_text, "update 0"]


def test_preserves_conflicting_columns_and_handles_empty_input(spark):
    pages = make_df(
        spark,
        "url string, html string, text int, _host int, _wrapper int",
        [("//a", "<p>x", 1, 2, 3)],
    )
    assert_same_rows(extract_main_text(pages), [("//a", "<p>x", "x", 2, 3)])
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p><b>one<br>two<p>a &amp;amp; &#233;&nbsp;\n b<i>c</i>",
            ["one two", "a &amp; é bc"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><!-- <p>c --><P title="a>b">1 < 2</P>',
            ["1 < 2"],
        ),
        (
            "<ul><li>a<li>b</ul>c<br> <br>d<div hidden>e</div><form><label>f</label></form>",
            ["a", "b", "c", "d"],
        ),
        (
            "<p>a <button>x</button>b <a href=y>link</a></p><p><a href=z>all link</a></p>",
            ["a b link", "all link"],
        ),
        (
            '<form><div class="has-sidebar"><h1>head</h1><p>body</p></div></form>',
            ["head", "body"],
        ),
        (
            "<form><article><p>body</p></article></form><form><h2>reply</h2><p>be kind</p></form>",
            ["body"],
        ),
        ('<article class="post comments-open"><p>body</p></article>', ["body"]),
        (
            '<article><p>body</p><div class="commentList">a</div><div id="adSlot">b</div></article>',
            ["body"],
        ),
        (
            '<article><p>body</p><div role="dialog">a</div><p role="alert">b</p></article>',
            ["body"],
        ),
        (
            "<header><h2>site</h2></header><article><header><h2>head</h2></header>body</article>",
            ["head", "body"],
        ),
        (
            '<div class="post"><header><h1>head</h1></header><p>long body</p></div>',
            ["head", "long body"],
        ),
        (
            "<article><p>long body</p><section><article><p>reply</p></article></section></article>",
            ["long body"],
        ),
        (
            "<article><p>lede</p><article><p>long body</p></article></article>",
            ["lede", "long body"],
        ),
        pytest.param("<div>" * 5_000 + "deep", ["deep"], id="deep"),
        pytest.param(
            f'<div class="{"a" * 500_000}">x &#{"9" * 5_000};',
            ["x \ufffd"],
            id="long names",
        ),
        pytest.param("<p>long</p>" * 50_000, ["long"] * 50_000, id="long"),
    ],
)
def test_extracts_main_blocks_without_template(html, blocks):
    assert extract_main_blocks(parse_html(html), None) == blocks


def simple_tree_matching(left: Slot, right: Slot) -> int:
    """Compute the match score using the textbook simple tree matching algorithm."""
    if left.label != right.label:
        return 0
    scores = [[0] * (len(right.children) + 1) for _ in range(len(left.children) + 1)]
    for i, a in enumerate(left.children):
        for j, b in enumerate(right.children):
            scores[i + 1][j + 1] = max(
                scores[i][j + 1],
                scores[i + 1][j],
                scores[i][j] + simple_tree_matching(a, b),
            )
    return scores[-1][-1] + 1 + bool(left.texts.keys() & right.texts.keys())


HTML_FRAGMENTS = st.lists(
    st.sampled_from(
        "<div> </div> <p> </p> <li> <h1> <a href> <br> x y <nav> < <!--".split()
    )
).map("".join)


@given(HTML_FRAGMENTS, HTML_FRAGMENTS)
def test_tree_matching_is_optimal_and_merge_preserves_node_count(left_html, right_html):
    trees = [Slot.of(parse_html(html)) for html in (left_html, right_html)]
    assert match_trees(*trees)[0] == simple_tree_matching(*trees)
    node_count = sum(slot.count for tree in trees for slot in tree.walk())
    merged = Slot.loads(merge_wrappers(*trees).dumps())
    assert sum(slot.count for slot in merged.walk()) == node_count
    assert set(extract_main_blocks(parse_html(left_html), build_template(merged))) <= {
        block.text for block in parse_html(left_html).blocks()
    }


def test_wrapper_size_stays_bounded_across_many_layouts():
    pages = (
        f'<p>same</p><div class="{word}">text</div>'
        for word in generate_text(Random(11), 3_000).split()
    )
    wrapper = reduce(merge_wrappers, (Slot.of(parse_html(html)) for html in pages))
    assert len(list(wrapper.walk())) <= 500 and wrapper.children[0].count == 3_000

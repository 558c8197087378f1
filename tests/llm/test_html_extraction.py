import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from orderlens.llm import queries
from orderlens.llm.html_blocks import FEATURES, describe, extract_text_blocks
from orderlens.llm.html_examples import generate_example_pages
from orderlens.llm.html_extraction import (
    extract_main_text,
    label_blocks,
    train_block_tree,
)
from tests.llm.support import get_physical_plan, generate_text, read_table_columns
from tests.support import assert_rows, create_df

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
NOISE = generate_text(3, 50)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">All the news</a></ul>'

# Synthetic test pages. The main text of each is "Title", FIRST, "Yes." and SECOND.
PAGES = {
    "semantic": f"""<html><head><title>Site</title><style>p {{}}</style><script>let end = "</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1><p>{NOISE}</header><nav>{MENU}</nav><!-- <p>unseen</p> -->
        <main><article><header><h1>Title</h1></header><p>{FIRST}<div class="ad-slot">{NOISE}</div><p><b>Yes.<br>
        <p>{SECOND}</p><form><label>Your name</label><button>Send</button></form><p hidden>{NOISE}</p>
        <section id="comments"><article><p>{NOISE}</p></article></section></article><div>{NOISE}</div></main>
        <aside>{NOISE}</aside><footer>{NOISE}""",
    "classes": f"""<div id="cookieBanner">{NOISE}</div><div class="top-menu">{MENU}</div>
        <div class="post tag-social"><h2>Title</h2><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div></div>
        <div class="comment-list"><p>{NOISE}</p></div><div class="sidebar">{NOISE}</div>""",
    "page in a form": f"<form>{MENU}<article><h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</article></form>",
    "layout class": f'<div class="sidebar-layout"><main><h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</main>{NOISE}</div>',
    "table": f"""<table><tr><td>{MENU}<td><h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}<tr><td>{MENU}
        <td>Made in 2001</table>""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(label_blocks(generate_example_pages(spark)))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(tree, layout):
    assert tree.main_text(PAGES[layout]) == f"Title {FIRST} Yes. {SECOND}"


def test_tree_accuracy_on_held_out_pages(spark, tree):
    blocks = label_blocks(generate_example_pages(spark, seed=1)).collect()
    assert sum(
        tree.is_content(block[:-1]) == block.is_content for block in blocks
    ) > 0.98 * len(blocks)


def test_tree_learns_from_training_labels(spark):
    inverted = label_blocks(generate_example_pages(spark)).withColumn(
        "is_content", col("link_density") > 0.9
    )
    assert train_block_tree(inverted).main_text(PAGES["classes"]) == "Home All the news"
    with pytest.raises(ValueError, match="no labelled blocks"):
        train_block_tree(inverted.withColumn("words", lit(None).cast("double")))


def test_block_features_include_adjacent_blocks():
    blocks = extract_text_blocks(
        '<p>one t<i>w</i>o<p><a href="/">link</a> text<div>a b c</div>'
    )
    assert dict(zip(FEATURES[:6], describe(blocks)[1])) == {
        "words": 2,
        "link_density": 0.5,
        "previous_words": 2,
        "previous_link_density": 0,
        "next_words": 3,
        "next_link_density": 0,
    }


@given(
    st.lists(
        st.sampled_from(
            [
                " ",
                *"< > </ <p> </p> <a <![ <!-- <script> & &# &#x110000; &#xD800; = ' x".split(),
            ]
        )
    )
)
def test_malformed_html_does_not_raise(parts):
    assert all(block.text.encode() for block in extract_text_blocks("".join(parts)))


def test_edge_case_rows(spark, tree):
    long_text, escaped_html = (
        generate_text(5, 200_000),
        "<article><p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F600;&nbsp;c<br>d </p></article>",
    )
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", f"<nav>{MENU}</nav>", ""),
        (
            5,
            "u",
            f"<head><title>Site</title><article><p>x &#{'9' * 5000};",
            "x \N{REPLACEMENT CHARACTER}",
        ),
        *[(3, "u", escaped_html, "a&b <p> é😀 c d")] * 2,
        (4, "u", f"<article>{'<span>' * 5000}<p>{long_text}", long_text),
    ]
    pages = create_df(
        spark, "page_id bigint, url string, html string, n_bytes string", cases
    )
    extracted = extract_main_text(pages.withColumn("text", lit(0)), tree)
    assert_rows(extracted, [(page_id, url, text) for page_id, url, _, text in cases])
    assert "Exchange" not in get_physical_plan(extracted)
    assert extract_main_text(pages.limit(0), tree).isEmpty()


def test_query_returns_each_article(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_columns(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.html_extraction(spark, sample_dir), expected)

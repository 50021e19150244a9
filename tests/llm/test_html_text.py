import html
import re
import time
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from tests.helpers import get_query_plan, collect_tuples
from tests.llm.corpus import make_pages_df, read_stored_rows, table
from threatloom.llm import decision_tree, html_text, queries
from threatloom.llm.html_blocks import BlockParser
from threatloom.llm.html_examples import generate_example_pages

SENTENCE = "A sentence of the article that goes on for a good many words. "


@pytest.fixture(scope="module")
def tree(spark):
    return html_text.default_block_tree(spark)


def make_labelled_blocks(spark, rows):
    return html_text.label_blocks(table(spark, "html string, main_text string", rows))


def test_query_extracts_article_text_from_each_page(spark, data_dir):
    expected = []
    for page_id, url, page in read_stored_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = (
            re.search("<article>(.*)</article>", page, re.DOTALL)[1] if page else ""
        )
        blocks = (html.unescape(text).split() for text in re.split("<[^>]*>", article))
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page_id, url, text, len(text)))
    result_df = queries.page_texts(spark, data_dir)
    assert sorted(collect_tuples(result_df)) == sorted(expected)
    assert "Exchange" not in get_query_plan(result_df)


def test_removes_boilerplate_with_or_without_semantic_markup(spark, tree):
    links = '<a href="/a">Home</a> | <a href="/b">About us</a> | <a href="/c">Shop</a>'
    semantic_html = f"""<body class="has-sidebar"><form><header><h1>Site</h1></header><nav>{links}</nav>
        <div id="cookieBanner">{SENTENCE * 3}</div>
        <div class="content-sidebar-wrap"><main><article><h1>Title</h1><p>Short.
        <p class="ad">{SENTENCE * 4}<p>{SENTENCE * 3}<ul><li>One<li>Two</ul>
        <form>Your address <input><button>Send</button></form></article>
        <section class="comments"><article><p>{SENTENCE * 5}</p></article></section></main>
        <aside>{SENTENCE * 4}</aside><footer>{SENTENCE}</footer></form>"""
    plain_html = f"<div>{links}</div><p>{SENTENCE * 4}</p><p>{SENTENCE * 5}</p><div>{links}</div>"
    plain_html += "<div>All rights reserved.</div>"
    result_df = html_text.extract_main_text(
        make_pages_df(spark, [(1, "", semantic_html), (2, "", plain_html)]), tree
    )
    assert [row[2].split("\n") for row in sorted(collect_tuples(result_df))] == [
        ["Title", "Short.", (SENTENCE * 3).strip(), "One", "Two"],
        [(SENTENCE * 4).strip(), (SENTENCE * 5).strip()],
    ]


def test_classifies_held_out_blocks_accurately(spark, tree):
    blocks_df = make_labelled_blocks(
        spark, (tuple(page.values()) for page in generate_example_pages(seed=1))
    )
    features = {
        name: col("features")[name] for name in blocks_df.select("features.*").columns
    }
    is_correct = decision_tree.tree_to_column(tree, features) == col("is_content")
    assert blocks_df.agg(avg(is_correct.cast("int"))).first()[0] > 0.98


def test_fits_tree_to_custom_labels(spark):
    page = "<h1>Wanted</h1><p>Not wanted</p>"
    examples = [(page, "Wanted"), (page, None), (None, "")] * 5
    custom_tree = html_text.fit_block_tree(make_labelled_blocks(spark, examples))
    untrained_tree = html_text.fit_block_tree(make_labelled_blocks(spark, []))
    pages_df = make_pages_df(spark, [(1, "u", page)])
    assert html_text.extract_main_text(pages_df, custom_tree).first().text == "Wanted"
    assert (
        html_text.extract_main_text(pages_df, untrained_tree).first().text
        == "Wanted\nNot wanted"
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("a<b>b</b> \n c<br>d<P>e", ["ab c d", "e"]),
        (
            "&lt;p&gt; &amp;lt; &eacute;&#xE9;&#00233;&nbsp;&copy &am",
            ["<p> &lt; ééé © &am"],
        ),
        ("1 < 2 <3 > 0", ["1 < 2 <3 > 0"]),
        ('a<SCRIPT>x="</p><!--"</script >b<!-- <p> -->c<style>p{}', ["abc"]),
        ("<p title='a>b' data-x=it's>c<svg/>d<svg><g>x</g></svg>", ["cd"]),
        ('</div>a<div hidden>b</div><i style="display: none">c</i><p class="', ["a"]),
        ("<p><b>a<p>b</b></p>c", ["a", "b", "c"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_parses_edge_case_markup_into_blocks(page, texts):
    assert [block.text for block in BlockParser().read(page)] == texts


@pytest.mark.parametrize(
    "piece", ["<div>", "<a x='", "<!--", "<script ", "</b><i>", "<", "<p a ="]
)
def test_parses_adversarial_markup_in_linear_time(piece):
    start_time = time.process_time()
    BlockParser().read(piece * 100_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark, tree):
    long_page = f"<article>{f'<p>{SENTENCE}' * 30_000}"
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(None, "u", "<article>😀")] * 2,
        (3, "u", long_page),
    ]
    texts = ["", "", "😀", "😀", "\n".join([SENTENCE.strip()] * 30_000)]
    expected = Counter((*row[:2], text) for row, text in zip(rows, texts))
    assert (
        Counter(
            collect_tuples(
                html_text.extract_main_text(make_pages_df(spark, rows), tree)
            )
        )
        == expected
    )
    assert html_text.extract_main_text(make_pages_df(spark, []), tree).isEmpty()

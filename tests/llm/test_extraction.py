"""Test main text extraction on synthetic pages, and min-cut labeling against an exhaustive search."""

import html
import random
import re
from itertools import product

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from wardhouse.llm import queries
from wardhouse.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    train_block_classifier,
)
from wardhouse.llm.min_cut import label_by_min_cut

FIRST, SECOND, ASIDE = (generate_text(seed, 40) + "." for seed in range(3))
MENU = "<ul>" + "".join(f"<li><a href='/{n}'>Link {n}</a>" for n in range(4)) + "</ul>"
PAGES = {
    None: "",
    "": "",
    f"<nav>{MENU}</nav><footer>{ASIDE}</footer>": "",
    (
        f"<title>T</title><style>p{{}}</style><script>x='</p>'</script><body class='has-sidebar'><header>{ASIDE}"
        f"</header><div class='cookie-notice'>{ASIDE}</div><article><h1>A &amp;\n B&#233;</h1><p><b>un</b>bro<i>ken<br>"
        f"line<p>x<span hidden>y</span>z<!-- c --><div class='ad'>{ASIDE}</div><form>{ASIDE}</form><ul><li>1<li>2</ul>"
        f"tail</article><aside>{ASIDE}</aside><div id='comments'><article><p>{ASIDE}</article></div>"
    ): "A & Bé\nunbroken line\nxz\n1\n2\ntail",
    "<article><![odd[ x ]]><p>cut off<a href='x": "cut off",
    "<article>" + "<div>" * 3000 + "<p>w" * 20_000: "\n".join(["w"] * 20_000),
}
NON_SEMANTIC_PAGE = (
    f"<div><div>{MENU}</div></div><div><div><p>{FIRST}</p><div>Yes indeed</div><p>{SECOND}</p></div></div>"
    f"<div><ul><li><a href='/a'>About</a><li>All rights are reserved here.<li><a href='/b'>Help</a></ul></div>"
)
STORY = f"<p>{FIRST}</p><p>{SECOND}</p>"
TOLD = f"{FIRST}\n{SECOND}"
BOILERPLATE_LIKE_CONTENT = {
    f"<form id='page'><nav>{MENU}</nav><article>{STORY}</article><footer>{ASIDE}</footer></form>": TOLD,
    f"<div class='content-sidebar-wrap'><div>{STORY}</div><div class='sidebar'>{ASIDE}</div></div>": TOLD,
    f"<form><div class='sidebar-left'><article>{STORY}</article><aside>{ASIDE}</aside></div></form>": TOLD,
    f"<body><header><nav>{MENU}</nav><article>{STORY}</article><footer>{ASIDE}</footer></body>": TOLD,
    f"<nav>{MENU}<article>{STORY}</article>": TOLD,
    f"<article class='post category-social tag-cookies'>{STORY}</article>": TOLD,
    "<article><pre>x = 1 <span class='comment'># one</span></pre></article>": "x = 1 # one",
    "<div itemprop='articleBody'>Brief</div>": "Brief",
}
CONTENT_LIKE_BOILERPLATE = {
    "<article><p>It goes <span class='ad'>Buy <b>now</b></span> on.</p></article>": "It goes on.",
    f"<div>{STORY}</div><site-footer><p>{ASIDE}</p></site-footer>": TOLD,
    f"<div id='cookieBanner'><p>{ASIDE}</p></div><div>{STORY}</div>": TOLD,
    f"<div>{STORY}</div><div class='left-sidebar'><nav>{MENU}</nav>{('<p>' + ASIDE) * 9}</div>": TOLD,
    f"<article>Brief</article><form><header>Reply</header>{STORY}</form>": "Brief",
    f"<div class='comments-area'><article>{STORY}</article></div>": "",
    f"<header><nav>{MENU}</nav>{STORY}</header>": "",
    f"<form>{STORY}</form>": "",
}


def make_pages_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("text", "html")


def test_min_cut_returns_lowest_cost_labeling_with_fewest_positives():
    for seed in range(300):
        rng = random.Random(seed)
        scores = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 4)) for _ in range(10)]
        candidates = [
            (
                sum(
                    abs(score)
                    for score, label in zip(scores, labels, strict=True)
                    if label != (score > 0)
                )
                + sum(cost for a, b, cost in edges if labels[a] != labels[b]),
                sum(labels),
                list(labels),
            )
            for labels in product([False, True], repeat=7)
        ]
        assert label_by_min_cut(scores, edges) == min(candidates)[2]


def test_extracts_text_from_semantic_malformed_and_edge_case_html(spark):
    rows = [*enumerate(PAGES), (None, list(PAGES)[3]), (None, list(PAGES)[3])]
    extracted_df = extract_main_text(make_pages_df(spark, rows), PRIOR_WEIGHTS)
    assert_rows_equal(
        extracted_df.select("doc_id", "text"),
        [(page_id, PAGES[markup]) for page_id, markup in rows],
    )
    assert_conflicting_columns_preserved(extracted_df)


@pytest.mark.parametrize(
    "pages",
    [BOILERPLATE_LIKE_CONTENT, CONTENT_LIKE_BOILERPLATE],
    ids=["content", "furniture"],
)
def test_keeps_content_and_drops_boilerplate_despite_misleading_markup(spark, pages):
    extracted_df = extract_main_text(
        make_pages_df(spark, enumerate(pages)), PRIOR_WEIGHTS
    )
    assert_rows_equal(
        extracted_df.select("doc_id", "text"), list(enumerate(pages.values()))
    )


def test_ambiguous_blocks_are_labeled_by_neighbors_without_semantic_markup(
    spark, sample_data
):
    trained_weights = train_block_classifier(
        spark.read.parquet(str(sample_data / "sf0.01" / "pages.parquet"))
    )
    assert trained_weights != pytest.approx(PRIOR_WEIGHTS)
    for weights in (PRIOR_WEIGHTS, trained_weights):
        extracted_df = extract_main_text(
            make_pages_df(spark, [(1, NON_SEMANTIC_PAGE)]), weights
        )
        assert extracted_df.first()["text"] == f"{FIRST}\nYes indeed\n{SECOND}"


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    assert train_block_classifier(make_pages_df(spark, [])) == pytest.approx(
        PRIOR_WEIGHTS
    )
    assert extract_main_text(make_pages_df(spark, []), PRIOR_WEIGHTS).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_data):
    expected = []
    for page_id, url, markup in read_sample_rows(
        sample_data / "sf0.1", "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        ]
        expected.append(
            (page_id, url, text := "\n".join(filter(None, blocks)), len(text))
        )
    assert_rows_equal(queries.main_texts(spark, str(sample_data / "sf0.1")), expected)

"""Tests that the block labeller extracts only article text. Hand-written pages are synthetic."""

import html
import re

import numpy as np
import pytest

from railboard.llm import lstm, queries
from railboard.llm.html_blocks import extract_leaf_blocks
from railboard.llm.main_text import BlockLabeller
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import read_fixture_rows, with_conflicting_columns

FIRST_PARAGRAPH = (
    "The first paragraph tells of a tram that ran through the old town at dawn."
)
SECOND_PARAGRAPH = (
    "The second one says, at some length, how it came back in the evening."
)
BOILERPLATE_TEXT = (
    "Some other people wrote this long and fluent sentence, which is not the article."
)
ARTICLE_HTML = f"<h1>A tram</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About</a><li><a href='/n'>News</a></ul>"

LAYOUTS = [
    f"<header>{BOILERPLATE_TEXT}</header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>",
    f"<div class='cookie-notice'>{BOILERPLATE_TEXT}</div><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_TEXT}</aside>",
    f"<article>{ARTICLE_HTML}<section id=comments><article><p>{BOILERPLATE_TEXT}</p></article></section></article>",
    f"<article><header><h1>A tram</h1></header><p>{FIRST_PARAGRAPH}<div class=ad>{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}",
    f"<div id=menu>{NAV_LINKS_HTML}</div><div class=content>{ARTICLE_HTML}</div><div class=sidebar>{BOILERPLATE_TEXT}</div>",
    f"<form><div>{BOILERPLATE_TEXT}</div><article>{ARTICLE_HTML}<form><p>{BOILERPLATE_TEXT}</p></form></article></form>",
    f"<div>{BOILERPLATE_TEXT}</div><div class='post has-comments'>{ARTICLE_HTML}</div><div>{BOILERPLATE_TEXT}</div>",
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>&copy; A site</div>",
    ARTICLE_HTML,
]


def pages(spark, htmls):
    rows = [(page_id, None, page) for page_id, page in enumerate(htmls)]
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows).coalesce(1)
    )


def extract_texts(spark, labeller, htmls) -> list[str]:
    texts_df = pages(spark, htmls).select("page_id", labeller.main_text().alias("text"))
    return [text for _, text in collect_sorted(texts_df)]


@pytest.fixture(scope="module")
def labeller(spark, data_sets) -> BlockLabeller:
    return BlockLabeller.fit(queries.read_table(spark, data_sets["medium"], "pages"))


def test_extracts_exact_article_text_from_unseen_fixture_pages(
    spark, data_sets, labeller
):
    htmls = [page["html"] for page in read_fixture_rows(data_sets["large"], "pages")]
    articles = (re.search("<article>(.*)</article>", page, re.S)[1] for page in htmls)
    blocks = (
        [html.unescape(b).split() for b in re.split("<[^>]*>", article)]
        for article in articles
    )
    expected = [
        "\n".join(" ".join(words) for words in page if words) for page in blocks
    ]
    assert extract_texts(spark, labeller, htmls) == expected


def test_generalizes_to_unseen_layouts(spark, labeller):
    assert extract_texts(spark, labeller, LAYOUTS) == [
        f"A tram\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ] * len(LAYOUTS)


def test_handles_null_blank_duplicate_and_very_long_pages(spark, labeller):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p><b>{FIRST_PARAGRAPH}' * 5000}</article><footer>{BOILERPLATE_TEXT}"
    htmls = [
        None,
        "",
        "<html> </html>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        long_page,
        long_page,
    ]
    assert (
        extract_texts(spark, labeller, htmls)
        == [""] * 4 + ["\n".join([FIRST_PARAGRAPH] * 5000)] * 2
    )


def test_learns_article_surrounded_by_long_boilerplate(spark):
    boilerplate = f"<div>{BOILERPLATE_TEXT}</div>" * 70
    htmls = [f"{boilerplate}<article>{ARTICLE_HTML}</article>{boilerplate}"]
    labeller = BlockLabeller.fit(pages(spark, htmls))
    assert extract_texts(spark, labeller, htmls) == [
        f"A tram\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ]


@pytest.mark.parametrize("htmls", [[], [None, "<br>"]])
def test_handles_tables_without_text(spark, tmp_path, htmls):
    pages(spark, htmls).write.parquet(f"{tmp_path}/pages.parquet")
    expected = [(page_id, None, "", 0) for page_id in range(len(htmls))]
    assert collect_sorted(queries.page_texts(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b> &amp;lt;\n c<br>d&#233;</p>e", ["ab &lt; c dé", "e"]),
        (
            "<script>x='</p>'</script><style>p{}</style><!-- <p>x --><p title='a>b'>1 < 2",
            ["1 < 2"],
        ),
        (
            "<P>a</div></i><svg><text>x</text></svg>b<div hidden>x</div><hr>c",
            ["a", "b", "c"],
        ),
        ("<td>a<td>b<title>x</title><p class='cut", ["a", "b"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=["inline", "raw", "stray", "cut_off", "deep"],
)
def test_extracts_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in lstm.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(8, 3))
    lengths = np.array([2, 0, 5, 1])
    labels = rng.random(8) < 0.5

    def compute_loss() -> float:
        probabilities = lstm.predict(weights, inputs, lengths)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in lstm.compute_gradients(
        weights, inputs, lengths, labels
    ).items():
        for index in np.ndindex(gradient.shape):
            loss_before = compute_loss()
            weights[name][index] += 1e-6
            assert (compute_loss() - loss_before) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )

"""Tests for main-text extraction. All inline HTML pages are synthetic."""

import html
import random
import re
import time

import numpy as np
import pytest

from jobloom.llm import block_labeller, main_text, queries
from jobloom.llm.html_blocks import extract_leaf_blocks
from jobloom.llm.html_examples import SyntheticLayoutGenerator
from tests.llm.support import get_physical_plan, generate_text, add_conflicting_columns
from tests.support import read_input_rows, to_sorted_tuples

FIRST_PARAGRAPH = "The river rose for three days before the engineers opened the upper gates of the old dam."
SECOND_PARAGRAPH = "Farmers downstream had moved their cattle, and most of the rice was already in the barns."
BOILERPLATE_TEXT = "This other sentence is long and well formed, and it still is no part of the story at all."
ARTICLE_HTML = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/w>World</a><li><a href=/s>Sport</a></ul>"
)
LAYOUTS = [
    f"<header><h1>The Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{BOILERPLATE_TEXT}</p></article></section></main><aside><p>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}",
    f"<div class=cookie-notice>{BOILERPLATE_TEXT}</div><div id=menu>{NAV_LINKS_HTML}</div><div class='wrap has-sidebar'>"
    f"<div class=postBody>{ARTICLE_HTML}</div><div class=sidebar><p>{BOILERPLATE_TEXT}</div></div>"
    f"<div class=comment><p>{BOILERPLATE_TEXT}</div><div id=footer>{BOILERPLATE_TEXT}</div>",
    f"<article><header><h1>High water</h1></header><p>{FIRST_PARAGRAPH}<div class=ad-box>{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}"
    f"<form><p>{BOILERPLATE_TEXT}<input></form><div class=comments><p>{BOILERPLATE_TEXT}</div></article>",
    f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3><p>© All rights reserved. <a>Terms</a></div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table>",
    ARTICLE_HTML,
]


def create_pages_df(spark, html_pages):
    return spark.createDataFrame(enumerate(html_pages), "page_id long, html string")


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return main_text.fit_main_text_model(queries.read_table(spark, small_dir, "pages"))


def extract_main_texts(spark, labeller, html_pages):
    extracted_df = main_text.extract_main_text(
        add_conflicting_columns(create_pages_df(spark, html_pages), "text", "n_chars"),
        labeller,
    )
    rows = to_sorted_tuples(extracted_df, "page_id", "text", "n_chars")
    assert all(len(text) == n_chars for _, text, n_chars in rows)
    return [text for _, text, _ in rows]


def test_extracts_article_text_from_stored_pages(spark, data_dir):
    def extract_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return page["page_id"], "\n".join(filter(None, lines))

    expected = sorted(map(extract_article, read_input_rows(data_dir, "pages")))
    assert (
        to_sorted_tuples(queries.page_texts(spark, data_dir), "page_id", "text")
        == expected
    )


def test_labeller_generalizes_to_unseen_layouts(spark, labeller):
    assert extract_main_texts(spark, labeller, LAYOUTS) == [
        f"High water\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ] * len(LAYOUTS)


def test_block_probability_depends_on_preceding_heading(labeller):
    def predict_last_block_probability(heading):
        page = f"<div>{ARTICLE_HTML}<div><h3>{heading}</h3><div><p>{BOILERPLATE_TEXT}</div></div></div>"
        return labeller.probabilities([extract_leaf_blocks(page)])[-1]

    assert (
        predict_last_block_probability("Comments")
        < predict_last_block_probability("Upstream") - 0.05
    )


def test_handles_edge_cases_and_long_pages_without_shuffle(spark, labeller):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article><footer>{BOILERPLATE_TEXT}"
    actual = extract_main_texts(
        spark,
        labeller,
        [
            None,
            "",
            f"<nav>{NAV_LINKS_HTML}</nav><script>x</script>",
            FIRST_PARAGRAPH,
            FIRST_PARAGRAPH,
            long_page,
        ],
    )
    assert actual == [
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert "Exchange" not in get_physical_plan(
        main_text.extract_main_text(create_pages_df(spark, [ARTICLE_HTML]), labeller)
    )


def test_fitting_on_empty_table_returns_usable_labeller(spark):
    fallback_labeller = main_text.fit_main_text_model(
        create_pages_df(spark, []), layouts=200, steps=80
    )
    assert extract_main_texts(spark, fallback_labeller, []) == []
    assert extract_main_texts(
        spark,
        fallback_labeller,
        [f"<nav>{NAV_LINKS_HTML}</nav><article><p>{FIRST_PARAGRAPH}"],
    ) == [FIRST_PARAGRAPH]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>caf&eacute; <b>a</b>b&nbsp;&lt;i&gt;<br>c\n d<p>1 < 2 &#x41;&#0066;",
            ["café ab <i> c d", "1 < 2 AB"],
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>x'</script>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<svg><title/><text>x</text></svg>a<svg/><div hidden>b</div><p style='display: none'>c<p>d",
            ["a", "d"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul>e<a href='x>y'>f</a><a href='cut",
            ["a", "b", "c", "d", "ef"],
        ),
        (f"a&#{'9' * 5000};", ["a\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_blocks_contain_only_visible_text(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


def test_parser_handles_malformed_and_deeply_nested_html_efficiently():
    rng = random.Random(1)
    fragments = [
        "<",
        "</",
        ">",
        "/>",
        "<!",
        "--",
        "=",
        '"',
        " ",
        "&#",
        "0" * 5000,
        *"p li td tr a b svg script hidden".split(),
    ]
    for _ in range(3000):
        assert all(
            block.text
            for block in extract_leaf_blocks("".join(rng.choices(fragments, k=30)))
        )
    start_time = time.process_time()
    nested_html = "".join(
        f"<div class={generate_text(rng, 1)}><span>x</i>" for _ in range(20_000)
    )
    assert len(extract_leaf_blocks(nested_html)) == 20_000
    assert time.process_time() - start_time < 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    generator = SyntheticLayoutGenerator([generate_text(random.Random(1), 300)], seed=0)
    examples = [generator.example() for _ in range(4)]
    model = block_labeller.fit_block_labeller(examples, steps=3, seed=0)
    inputs = model.known(block_labeller.Pages.of([blocks for blocks, _ in examples]))
    labels = np.concatenate([page_labels for _, page_labels in examples])
    weights = {
        name: values.astype(np.float64) for name, values in model.weights.items()
    }

    def compute_loss(weight_overrides):
        logits = block_labeller.ForwardPass(weights | weight_overrides, inputs).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in (
        block_labeller.ForwardPass(weights, inputs).gradients(labels).items()
    ):
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + perturbation}) - compute_loss(
            {name: weights[name] - perturbation}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name

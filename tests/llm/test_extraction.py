from dataclasses import fields, replace
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import queries
from stationcast.llm.extraction import (
    featurize_blocks,
    extract_main_text,
    fit_block_labeller,
)
from stationcast.llm.html_blocks import ALL_ROLES_MASK, extract_leaf_blocks
from stationcast.llm.layouts import SyntheticPageGenerator
from stationcast.llm.lstm import BiLstm
from tests.llm.corpora import documents, generate_words, text, with_conflicting_columns

# All test pages are synthetic.
PAGE_SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, THIRD, OTHER = (text(generate_words(seed, 45)) for seed in range(4))
MENU_HTML = "<ul><li><a href='/'>Home</a></li><li><a href='/a'>News</a></li><li><a href='/b'>About us</a></li></ul>"
ARTICLE_HTML = (
    f"<h1>The headline</h1><p>{FIRST}</p><h2>A part</h2><p>{SECOND}</p><p>{THIRD}</p>"
)
EXPECTED_TEXT = f"The headline {FIRST} A part {SECOND} {THIRD}"


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(
        documents(
            spark,
            [(1, None, f"<article>{text(generate_words(7, 3000))}</article>")],
            PAGE_SCHEMA,
        )
    )


def run_extraction(spark, labeller, htmls):
    pages_df = documents(
        spark,
        [(page_id, None, html) for page_id, html in enumerate(htmls)],
        PAGE_SCHEMA,
    )
    return [
        row.text
        for row in extract_main_text(pages_df, labeller).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a<b>b</b>c<br>d \n e<p>f", ["abc d e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;x", ["<p> &amp; éA x"]),
        pytest.param(
            f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"], id="overlong reference"
        ),
        (
            "<title>t</title><SCRIPT>var t='</p>'</SCRIPT ><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            """<div title="a > b" x='"'>1 < 2</div></div></p>tail<svg/>s""",
            ["1 < 2", "tails"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>d<hr>e<script>never closed",
            ["a", "b", "c", "d", "e"],
        ),
    ],
)
def test_splits_html_into_blocks_and_decodes_entities(html, expected):
    assert [block.text for block in extract_leaf_blocks(html)] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>'& pa", "</", "div ", "li", '="', "<!--", "-->", "script"])
    )
)
def test_malformed_html_parses_into_normalized_non_empty_blocks(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_leaf_blocks("".join(fragments))
    )


def test_gradients_match_finite_differences_and_sequences_are_independent():
    rng = np.random.default_rng(0)
    network = BiLstm(
        *(weights.astype(float) for weights in BiLstm.untrained(5, 3, rng).parameters)
    )
    x = rng.normal(size=(11, 5))
    offsets = np.array([0, 3, 3, 10, 11])
    labels = rng.integers(2, size=11)

    def compute_loss(model):
        return np.mean(np.logaddexp(0, model.logits(x, offsets) * (1 - 2 * labels)))

    for field, gradient in zip(
        fields(network), network.gradients(x, offsets, labels), strict=True
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(
            replace(network, **{field.name: getattr(network, field.name) + step})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)
    perturbed_logits = network.logits(x + (np.arange(11) == 6)[:, None], offsets)
    assert np.flatnonzero(
        perturbed_logits != network.logits(x, offsets)
    ).tolist() == list(range(3, 10))


def test_extracts_article_from_unseen_layouts(spark, labeller):
    article_with_ad = ARTICLE_HTML.replace(
        "<h2>", f"<div class='adSlot'><p>{OTHER}</p></div><h2>"
    )
    htmls = [
        f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{article_with_ad}</article>
            <section id=comments><article><p>{OTHER}</article></section></main><aside><p>{OTHER}</aside><footer>c""",
        f"""<div id="cookie-bar">We use cookies</div><div class="wrap has-sidebar"><div class=top-menu>{MENU_HTML}</div>
            <div class="entry-content">{ARTICLE_HTML}<form><label>Mail</label><button>Send</button></form></div>
            <div class="comment-body"><p>{OTHER}</div><div style="display: none">{OTHER}</div></div>""",
        f"<div class=x1>{MENU_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3><a>Terms</a> <a>Contact</a> 2031</div>",
        f"<form><nav>{MENU_HTML}</nav><div class=sidebar-right><main>{ARTICLE_HTML}</main><aside>{OTHER}</aside></div></form>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a>Terms</a> 2031</table>",
        ARTICLE_HTML,
    ]
    assert run_extraction(spark, labeller, htmls) == [EXPECTED_TEXT] * len(htmls)


def test_preserves_article_text_with_boilerplate_like_markup(spark, labeller):
    articles = [
        f"<article><h1>The headline</h1><p>{FIRST}</p><section id={name}><h2>A part</h2><p>{SECOND}</section><p>{THIRD}"
        for name in ("discussion", "side-effects")
    ]
    articles += [
        f"<article>{ARTICLE_HTML.replace('<h2>', '<section id=discussion><h2>')}</section>",
        f"<article>{ARTICLE_HTML.replace('<h2>', '<h2 id=binary-search>')}",
        f"<article><header>{ARTICLE_HTML.replace('<h2>', '</header><h2>')}",
        f"<article class='post comments-open'>{ARTICLE_HTML.replace('h1', 'h2')}",
        f"<article>{ARTICLE_HTML}<section id=comments><h2>Comments</h2><p>{OTHER}</section>",
    ]
    htmls = [
        f"<nav>{MENU_HTML}</nav>{article}</article><footer>Terms</footer>"
        for article in articles
    ]
    assert run_extraction(spark, labeller, htmls + articles) == [
        EXPECTED_TEXT
    ] * 2 * len(articles)


def test_removes_inline_ads_and_hidden_text_without_extra_whitespace(spark, labeller):
    cases = {
        f"{FIRST} <ins class=adsense>Buy <ins>this</ins> now</ins> {SECOND}": f"{FIRST} {SECOND}",
        f"{FIRST}<span class=ad><a href=/x>Buy now</a></span>, {SECOND}": f"{FIRST}, {SECOND}",
        f"{FIRST} un<span hidden>{OTHER}</span>seen {SECOND}": f"{FIRST} unseen {SECOND}",
        f"{FIRST} (<span class=search-hit>found</span>) {SECOND}": f"{FIRST} (found) {SECOND}",
    }
    htmls = [
        f"<nav>{MENU_HTML}</nav><article><p>{line}</p><p>{THIRD}</p></article>"
        for line in cases
    ]
    assert run_extraction(spark, labeller, htmls) == [
        f"{line} {THIRD}" for line in cases.values()
    ]


def test_query_matches_reference_lstm(spark, data_dir):
    pages_df = queries.read_corpus_table(spark, data_dir, "pages")
    network = fit_block_labeller(pages_df).network

    def run_lstm(features: np.ndarray, direction: int) -> np.ndarray:
        hidden = cell = np.zeros(network.recurrent.shape[1])
        outputs = []
        for vector in features:
            *gates, candidate = np.split(
                vector @ network.inputs[direction]
                + hidden @ network.recurrent[direction],
                4,
            )
            input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-np.array(gates)))
            cell = input_gate * np.tanh(candidate) + forget_gate * cell
            outputs.append(hidden := output_gate * np.tanh(cell))
        return np.array(outputs) @ network.readout[direction]

    for row in (
        queries.html_extraction(spark, data_dir).join(pages_df, "page_id").collect()
    ):
        features = featurize_blocks([blocks := extract_leaf_blocks(row.html)])[0]
        logits = (
            run_lstm(features, 0)
            + run_lstm(features[::-1], 1)[::-1]
            + features @ network.direct
        )
        assert row.text == " ".join(
            block.text for block, logit in zip(blocks, logits, strict=True) if logit > 0
        )


def test_held_out_accuracy_with_and_without_role_features(labeller):
    generator = SyntheticPageGenerator(generate_words(8, 500), Random(99))
    pages, labels = zip(*(generator.labelled_page() for _ in range(300)), strict=True)
    labels = np.concatenate(labels)
    pages_without_roles = [
        [block._replace(path=block.path & ~ALL_ROLES_MASK) for block in blocks]
        for blocks in pages
    ]
    assert (
        np.mean((labeller.network.logits(*featurize_blocks(pages)) > 0) == labels)
        > 0.995
    )
    assert (
        np.mean(
            (labeller.network.logits(*featurize_blocks(pages_without_roles)) > 0)
            == labels
        )
        > 0.88
    )


def test_handles_edge_case_and_very_long_pages(spark, labeller):
    long_html = f"<nav>{MENU_HTML}</nav><article>{f'<p>{FIRST}' * 5000}</article><footer>end</footer>"
    htmls = [
        None,
        "",
        "<script>x</script>",
        f"<nav>{MENU_HTML}</nav>",
        "<div>" * 50_000,
        "<a " * 50_000,
        long_html,
    ]
    assert run_extraction(spark, labeller, htmls) == [""] * 6 + [
        " ".join([FIRST] * 5000)
    ]
    duplicates_df = with_conflicting_columns(
        documents(
            spark, [(None, None, "<article><p>é😀 &lt;</article>")] * 2, PAGE_SCHEMA
        )
    )
    assert (
        extract_main_text(duplicates_df, labeller)
        .select("text", "n_chars", "id")
        .collect()
        == [("é😀 <", 4, "own")] * 2
    )


def test_fit_on_empty_table_returns_usable_labeller(spark):
    empty_df = documents(spark, [], PAGE_SCHEMA)
    labeller = fit_block_labeller(empty_df)
    assert extract_main_text(empty_df, labeller).count() == 0
    assert run_extraction(
        spark, labeller, [f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>"]
    ) == [EXPECTED_TEXT]

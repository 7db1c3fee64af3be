import html
import re

import numpy as np
import pytest

from shelfledger.llm import extraction, lstm, queries
from shelfledger.llm.markup import extract_text_blocks
from shelfledger.llm.page_labels import SyntheticLayout, label_blocks_from_markup
from tests.llm.support import create_df, prose

PAGE_SCHEMA = "page_id long, html string, text string"
FIRST = prose(1, 60)
SECOND = prose(2, 45)
OTHER = prose(3, 30)
NAV_LINKS = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/c'>Contact</a></ul>"

# Synthetic pages that contain the same article in different layouts.
PAGE_TEMPLATES = [
    f"""<header><h1>Site</h1><nav>{NAV_LINKS}</nav></header><div id="cookieNotice">{OTHER}<button>OK</button></div>
    <main><article><header><h1>Title</h1></header><p>{FIRST}<div class="ad-slot">Buy this now</div><p>{SECOND}
    <footer>Filed under news</footer></article><section id=comments><article><p>{OTHER}</p></article></section>
    </main><aside><p>{OTHER}</p></aside><form><label>Your address</label><input></form><footer>Imprint</footer>""",
    f"""<body class="has-sidebar"><div class="top-menu">{NAV_LINKS}</div><div class="post"><h1>Title</h1><p>{FIRST}</p>
    <p>{SECOND}</p></div><div class="comment-list"><div><p>{OTHER}</p></div></div><div class="sidebar">{OTHER}</div>""",
    f"<div>{NAV_LINKS}</div><div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div><div>{NAV_LINKS}<p>All rights kept</p></div>",
    f"""<form><div class="content-sidebar-wrap"><nav>{NAV_LINKS}</nav><div><h1>Title</h1></div><div><p>{FIRST}</p></div>
    <div><p>{SECOND}</p></div><aside>{OTHER}</aside></div></form>""",
    f"<table><tr><td>{NAV_LINKS}<td><h1>Title</h1><p>{FIRST}<p>{SECOND}<tr><td>All rights kept</table>",
]


@pytest.fixture(scope="module")
def model(spark, small):
    return extraction.fit_block_labeller(queries.table(spark, small, "pages"))


def extract_texts(spark, model, pages):
    pages_df = create_df(
        spark,
        [(page_id, page, "replaced") for page_id, page in enumerate(pages)],
        PAGE_SCHEMA,
    )
    return [
        text
        for _, text in sorted(
            extraction.extract_main_text(pages_df, model)
            .select("page_id", "text")
            .collect()
        )
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a <b>b</b>c\n\t d<br>e<p>f</div>g", ["a bc d e", "f", "g"]),
        (
            "<p>&lt;i&gt; &amp;amp; &#x1F642;&nbsp;&eacute; 1 < 2 & 3",
            ["<i> &amp; 🙂 é 1 < 2 & 3"],
        ),
        (
            "<title>t</title><SCRIPT>x='</p>'</SCRIPT><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<a title='1 > 0' href=x>a</a><span hidden>b</span><i style='display: none'>c</i><svg/>d",
            ["ad"],
        ),
        (
            "<table><tr><td>a<td hidden>b<td>c<tr><td>d</table><select><option>e</select>",
            ["a", "c", "d"],
        ),
        ("<h1>a</h2>b<p class='cut off", ["a", "b"]),
        ("a<script>never closed", ["a"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_extract_text_blocks_handles_html_edge_cases(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


@pytest.mark.parametrize("page", PAGE_TEMPLATES, ids=range(len(PAGE_TEMPLATES)))
def test_markup_labels_identify_article_blocks(page):
    blocks = extract_text_blocks(page)
    assert [
        block.text
        for block, is_content in zip(blocks, label_blocks_from_markup(blocks))
        if is_content
    ] == ["Title", FIRST, SECOND]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=array.shape)
        for name, array in lstm.init_weights(4, 3, rng).items()
    }
    inputs = rng.normal(size=(9, 4))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(2, size=9)

    def loss(name, delta):
        probabilities = lstm.predict(
            {**weights, name: weights[name] + delta}, inputs, offsets
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in lstm.compute_gradients(
        weights, inputs, offsets, labels
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (loss(name, delta) - loss(name, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_batched_predictions_match_reference_lstm():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=array.shape)
        for name, array in lstm.init_weights(4, 3, rng).items()
    }
    inputs = rng.normal(size=(12, 4))
    offsets = np.array([0, 2, 2, 9, 12])

    def sigmoid(value):
        return 1 / (1 + np.exp(-value))

    def iter_logits(sequence, direction):
        hidden = cell = np.zeros(3)
        for vector in np.tanh(sequence @ weights["embedding"]):
            preactivation = (
                vector @ weights["from_input"][direction]
                + hidden @ weights["from_state"][direction]
            )
            input_gate, forget_gate, output_gate, candidate = np.split(
                preactivation + weights["gate_bias"][direction, 0], 4
            )
            cell = (
                sigmoid(input_gate) * np.tanh(candidate) + sigmoid(forget_gate) * cell
            )
            hidden = sigmoid(output_gate) * np.tanh(cell)
            yield hidden @ weights["readout"][direction]

    logits = [
        np.add([*iter_logits(seq, 0)], [*iter_logits(seq[::-1], 1)][::-1])
        for seq in np.split(inputs, offsets[1:-1])
    ]
    assert lstm.predict(weights, inputs, offsets) == pytest.approx(
        sigmoid(np.concatenate(logits) + weights["bias"])
    )


def test_preserves_content_with_misleading_ids_wrappers_and_unclosed_buttons(
    spark, model
):
    def build_page(section_id, section_html=f"<p>{SECOND}</p>", title="h1"):
        article = f"<article><{title}>Title</{title}><p>{FIRST}</p><section id='{section_id}'>{section_html}</section></article>"
        return f"<nav>{NAV_LINKS}</nav>{article}<section id=discussion><p>{OTHER}</p></section>"

    content_cases = [
        build_page(section_id)
        for section_id in (
            "results",
            "discussion",
            "related-work",
            "binary-search",
            "market-share",
        )
    ]
    content_cases += [
        f"<form>{build_page('results', title='h2')}</form>",
        f"<button>Menu{build_page('results')}",
    ]
    boilerplate_cases = [
        build_page("related", NAV_LINKS),
        build_page("comments"),
        build_page("discussion", f"<div><b>Ann</b><p>{OTHER}</p></div>"),
    ]
    expected = [f"Title\n{FIRST}\n{SECOND}"] * len(content_cases) + [
        f"Title\n{FIRST}"
    ] * len(boilerplate_cases)
    assert extract_texts(spark, model, content_cases + boilerplate_cases) == expected


def test_generalizes_to_unseen_layouts(spark, model):
    assert extract_texts(spark, model, PAGE_TEMPLATES) == [
        f"Title\n{FIRST}\n{SECOND}"
    ] * len(PAGE_TEMPLATES)


def test_labels_held_out_layouts_without_naming_hints(model):
    layouts = (
        SyntheticLayout(seed, prose(4, 2_000).split()) for seed in range(10_000, 10_600)
    )
    samples = [
        layout.page([FIRST, SECOND, OTHER])
        for layout in layouts
        if layout.naming == "nothing"
    ]
    predicted = (
        lstm.predict(
            model,
            *extraction._featurize_pages(
                [extract_text_blocks(page) for page, _ in samples]
            ),
        )
        >= 0.5
    )
    assert (
        np.mean(predicted == np.concatenate([labels for _, labels in samples])) > 0.95
    )


def test_handles_null_empty_and_very_long_pages(spark, model):
    long_page = f"<nav>{NAV_LINKS}</nav><article><h1>Title</h1>{f'<p>{OTHER}<p>Yes.' * 3_000}</article><footer>End</footer>"
    actual = extract_texts(
        spark,
        model,
        [None, "", "<html></html>", f"<nav>{NAV_LINKS}</nav>", long_page, long_page],
    )
    assert actual == [
        "",
        "",
        "",
        "",
        *["\n".join(["Title", *[OTHER, "Yes."] * 3_000])] * 2,
    ]


def test_handles_empty_input(spark):
    assert (
        extract_texts(
            spark, extraction.fit_block_labeller(create_df(spark, [], PAGE_SCHEMA)), []
        )
        == []
    )


def test_main_texts_query_returns_article_text(spark, test_data):
    data_dir, expected = f"{test_data}/sf0.1", {}
    for page_id, url, page in queries.table(spark, data_dir, "pages").collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected[page_id] = (page_id, url, text, len(text))
    assert {
        row.page_id: tuple(row) for row in queries.main_texts(spark, data_dir).collect()
    } == expected

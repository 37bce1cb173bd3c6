"""Test message passing against enumeration, and text extraction on synthetic pages, mostly with held-out layouts."""

from itertools import product

import numpy as np
import pytest
from pytest import approx

from tests.llm.corpus import to_multiset, generate_text
from zonewatt.llm.main_text import (
    PRIOR_MODEL,
    fit_extractor,
    label_pages_by_landmarks,
    with_main_text,
)
from zonewatt.llm.tree_model import Nodes, TreeModel

MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About"))
    + "</ul>"
)
LAYOUTS = {
    "landmarks": "<nav>{menu}</nav><div class=ad>{other}</div><article>{article}</article>"
    "<footer>&copy; {other}</footer>",
    "bare": "<div>{menu}</div><div>{other}</div><div>{article}</div><div>&copy; {other}</div>",
    "named": '<div id="header"><h2>{other}</h2></div><div class="has-sidebar"><div class="postContent">{article}</div>'
    '<div class="sidebar"><p>{other}</p></div></div><div class="cookie-notice"><p>{other}</p></div>',
    "unnamed": "<form><div>{menu}</div><div>{article}</div>"
    "<div><div><p>{other}</div><div><p>{other}</div></div></form>",
    "nested": "<header><h1>{other}</h1></header><div class='with-sidebar'><main><article>{article}</article>"
    "<div><p>{other}</p></div><article><p>{other}</p></article></main></div>",
    "commented": "<header><p>{other}</p></header><main><article>{article}<aside><p>{other}</p></aside>"
    '<form><p>{other}</p><button>Send</button></form></article><section id="comments"><h2>Replies</h2>'
    "<article><p>{other} {other}</p></article></section></main>",
}
TRAINING_LAYOUTS = ["landmarks", "commented"]


def build_page(layout, seed):
    lines = [
        " ".join(generate_text(seed * 10 + i, n_words).split())
        for i, n_words in enumerate([5, 60, 2, 30 + seed])
    ]
    article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}" for line in lines[1:])
    return LAYOUTS[layout].format(
        menu=MENU, other=generate_text(-seed, 4 + seed % 9), article=article
    ), "\n".join(lines)


def extract_main_texts(spark, model, html_pages):
    pages_df = spark.createDataFrame(
        [(html, 0, 0) for html in html_pages], "html string, text int, computed int"
    ).coalesce(2)
    return to_multiset(with_main_text(pages_df, model).select("html", "text"))


@pytest.fixture(scope="module")
def model(spark):
    html_pages = [
        None,
        "<p>no landmark</p>",
        *(
            build_page(layout, seed)[0]
            for layout in TRAINING_LAYOUTS
            for seed in range(1, 20)
        ),
    ]
    return fit_extractor(
        label_pages_by_landmarks(
            spark.createDataFrame([(html,) for html in html_pages], "html string")
        )
    )


def test_marginals_and_gradient_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parent = np.array([0, 0, 0, 1, 1, 4, 6, 6])
    depth = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    nodes = Nodes(parent, depth, rng.integers(2, size=8), rng.normal(size=(8, 3)))
    labels = np.array([0, 0, 1, -1, 0, 1, 0, -1])
    states = np.array(list(product((0, 1), repeat=8)))
    parameters = rng.normal(size=11)

    def compute_probabilities(parameters):
        edge_scores = parameters[3:].reshape(2, 2, 2)[
            nodes.kind, states[:, parent], states
        ] * (depth > 0)
        scores = np.exp(
            states @ nodes.features @ parameters[:3] + edge_scores.sum(axis=1)
        )
        return scores / scores.sum()

    def compute_log_likelihood(parameters):
        return np.log(
            compute_probabilities(parameters)[
                ((2 * states - 1) * labels >= 0).all(axis=1)
            ].sum()
        )

    model = TreeModel(parameters[:3], parameters[3:].reshape(2, 2, 2))
    assert model.marginals(nodes) == approx(compute_probabilities(parameters) @ states)
    numerical_gradient = [
        (compute_log_likelihood(parameters + step) - compute_log_likelihood(parameters))
        / 1e-6
        for step in 1e-6 * np.eye(11)
    ]
    assert model.gradient(nodes, labels) == approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_held_out_pages(spark, model, layout):
    pages = [build_page(layout, seed) for seed in range(100, 120)]
    for extractor in (model, PRIOR_MODEL):
        assert extract_main_texts(
            spark, extractor, [html for html, _ in pages]
        ) == to_multiset(pages)


def test_training_labels_can_override_the_prior(spark):
    labeled_pages = [
        (f"<p>{generate_text(seed)}</p>{MENU}", "Home\nNews\nAbout")
        for seed in range(30)
    ]
    training_rows = [*labeled_pages[1:], (None, "x"), ("x", None)]
    model = fit_extractor(
        spark.createDataFrame(training_rows, "html string, main_text string")
    )
    assert extract_main_texts(spark, model, [labeled_pages[0][0]]) == to_multiset(
        labeled_pages[:1]
    )


def test_handles_edge_cases_and_malformed_html(spark, model):
    cases = [
        (None, ""),
        (None, ""),
        ("", ""),
        ("<title>Only a title</title><!-- <p>gone</p>", ""),
        (
            '<article><p>a &amp; <b>b</b>c&#33;\n\t d<br>e<script>x="</p>"</script> <i hidden>f</i>',
            "a & bc! d e",
        ),
        (
            "<article></div><![odd[x]]><p>one<br> <br>two<p><b>three</article></p>",
            "one\ntwo\nthree",
        ),
        (
            "<article><p>no such &#" + "9" * 5000 + "; character.",
            "no such \ufffd character.",
        ),
        ("<article>" + "<div>" * 3000 + "<p>deep down.", "deep down."),
        ("<article>" + "<p>line.</p>" * 20_000, "\n".join(["line."] * 20_000)),
    ]
    assert extract_main_texts(spark, model, [html for html, _ in cases]) == to_multiset(
        cases
    )


def test_empty_input_returns_prior_model_and_no_rows(spark):
    assert (
        fit_extractor(
            label_pages_by_landmarks(spark.createDataFrame([], "html string"))
        )
        is PRIOR_MODEL
    )
    assert not extract_main_texts(spark, PRIOR_MODEL, [])

import html
import re
from random import Random

import numpy as np
import pytest

from postingmill.llm import queries
from postingmill.llm.block_lstm import ForwardPass, Sequences, init_weights
from postingmill.llm.corpus import read_corpus_table
from postingmill.llm.html_blocks import parse_leaf_blocks
from postingmill.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    label_blocks,
)
from postingmill.llm.page_layouts import generate_synthetic_page
from tests.helpers import create_df, sorted_rows, collect_tuples
from tests.llm.texts import PAGES_SCHEMA, generate_text, with_conflicting_columns

# Hand-written templates. {title} and {text} are main content; {line}, {other} and {link} are boilerplate.
TEMPLATES = {
    "semantic": """<header><h1>{link}</h1><p>{line}</p></header><nav>{link} {link} {link}</nav><main><article>
        <h1>{title}</h1><p>{text}<h2>{title}</h2><p>{text}<div class="advert">{line}</div>
        <ul><li>{title}<li>{title}</ul><blockquote>{text}</blockquote></article>
        <section id="comments"><h3>{line}</h3><article><p>{other}</article>
        <article><p>{other}</article></section></main><aside><p>{other}</aside><footer><p>{line}</footer>""",
    "named boxes": """<div id="cookieBar"><p>{other}</p><button>OK</button></div>
        <div class="top-menu">{link} {link}</div>
        <div class="l-wrap"><div class="blog-post"><h2>{title}</h2><p>{text}</p><p>{text}</p><p>{text}</p></div>
        <div class="user-comments"><div class="comment"><b>Kim</b><p>{other}</p></div></div>
        <form><p>{line}</p><input><button>Send</button></form><div class="right sidebar"><p>{other}</p></div></div>
        <div class="page-footer">{line}</div>""",
    "anonymous boxes": """<div class="x1"><ul><li>{link}<li>{link}<li>{link}</ul></div><div class="x2">{line}</div>
        <div class="x3"><div><h1>{title}</h1><p>{text}</p><p>{title}</p><p>{text}</p><p>{text}</p></div>
        <div><h4>More</h4><p>{link}</p><p>{link}</p></div></div><div class="x4">{line} {link}</div>""",
    "table": """<table><tr><td colspan=2>{link} | {link} | {link}<tr><td>{link}<br>{link}<br>{link}
        <td><h2>{title}</h2><p>{text}<p>{text}<p>{text}<tr><td colspan=2>&copy; {line}</table>""",
    "bare": "<h1>{title}</h1><p>{text}</p><p>{text}</p>",
    "unboxed article": "<nav>{link} {link}</nav><h1>{title}</h1><p>{text}</p><p>{text}</p><footer>{other}</footer>",
    "no article": "<nav><ul><li>{link}<li>{link}</ul></nav><div class='ad'>{line}</div><footer>{other}</footer>",
}


def render_template(template: str, rng: Random) -> tuple[str, str]:
    article_blocks = []

    def fill_placeholder(match: re.Match) -> str:
        n_words = {
            "title": 5,
            "text": rng.randint(20, 80),
            "line": 8,
            "other": 35,
            "link": 2,
        }[match[1]]
        text = generate_text(rng, n_words).replace("\n", " ")
        if match[1] in ("title", "text"):
            article_blocks.append(text)
        return f'<a href="/x">{text}</a>' if match[1] == "link" else text

    return (
        f"<html><body>{re.sub(r'{([a-z]+)}', fill_placeholder, template)}</body></html>",
        "\n".join(article_blocks),
    )


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_block_labeller(read_corpus_table(spark, sample_dir, "pages"))


@pytest.fixture
def small_network():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in init_weights(3, 4, rng).items()
    }
    pages = Sequences(
        np.array([5, 1, 3]),
        np.full(9, 2),
        rng.integers(4, size=18),
        rng.normal(size=(9, 3)),
    )
    return weights, pages


def test_parses_blocks_from_malformed_html():
    page = """\ufeff<title>No</title><script>a = "</p>"</script><style>p{}</style><!-- no --><![if x]>Loose
        <p>A&amp;B <b>bo</b>ld<br>next&#33;<script>no</script> on<p><a href=x>Link</a> text</i></div>
        <div hidden>No</div><ul><li>One<li>Two</ul>1 < 2"""
    blocks = parse_leaf_blocks(page)
    assert [block.text for block in blocks] == [
        "Loose",
        "A&B bold next! on",
        "Link text",
        "One",
        "Two",
        "1 < 2",
    ]
    assert blocks[2].link_share == 4 / 9 and blocks[4].element.path == {"ul", "li"}


def test_gradients_match_finite_differences(small_network):
    weights, pages = small_network
    labels = np.arange(9) % 2
    sample_weights = np.linspace(0, 2, 9)

    def compute_loss(overrides: dict) -> float:
        probabilities = ForwardPass({**weights, **overrides}, pages).probabilities
        return -(
            sample_weights * np.log(np.where(labels, probabilities, 1 - probabilities))
        ).sum()

    for name, gradient in (
        ForwardPass(weights, pages).gradients(labels, sample_weights).items()
    ):
        perturbation = np.random.default_rng(1).normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + perturbation}) - compute_loss(
            {name: weights[name] - perturbation}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name


def test_block_features_affect_all_predictions_on_their_page_only(small_network):
    weights, pages = small_network
    baseline = ForwardPass(weights, pages).probabilities
    pages.vectors[2] += 1
    assert (ForwardPass(weights, pages).probabilities != baseline).tolist() == [
        True
    ] * 5 + [False] * 4


def test_accuracy_on_held_out_layouts_with_unseen_text(labeller):
    rng = Random(99)
    texts = [generate_text(rng, rng.randint(4, 90)) for _ in range(200)]
    pages, true_labels = zip(*(generate_synthetic_page(texts, rng) for _ in range(300)))
    assert (
        np.mean(
            np.concatenate(label_blocks(labeller, pages)) == np.concatenate(true_labels)
        )
        > 0.97
    )


def test_extracts_main_text_from_hand_written_templates(spark, labeller):
    cases = [
        (name, *render_template(template, Random(seed)))
        for name, template in TEMPLATES.items()
        for seed in range(10)
    ]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, name, page) for page_id, (name, page, _) in enumerate(cases)],
    )
    result = extract_main_text(pages_df, labeller).collect()
    assert [row.url for row in result if row.text != cases[row.page_id][2]] == []


def test_edge_case_rows(spark, labeller):
    page, text = render_template(
        TEMPLATES["semantic"].replace("<p>{text}", "<p>{text}" * 3_000, 1), Random(1)
    )
    deeply_nested_page = "<div>" * 20_000 + "<nav><a href=x>Home</a></nav>"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p> </p>"),
        (3, "u", page),
        (3, "u", page),
        (4, "u", deeply_nested_page),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)), labeller
    )
    expected = [
        (page_id, url, text, len(text)) if page_id == 3 else (page_id, url, "", 0)
        for page_id, url, _ in rows
    ]
    assert sorted_rows(
        result_df.select("page_id", "url", "text", "n_chars")
    ) == sorted_rows(expected)


def test_empty_input(spark):
    assert collect_tuples(extract_main_text(create_df(spark, PAGES_SCHEMA, []))) == []


def test_query_on_sample_data(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_corpus_table(spark, sample_dir, "pages").collect()
    }
    assert (
        dict(
            collect_tuples(
                queries.page_main_text(spark, sample_dir).select("page_id", "text")
            )
        )
        == expected
    )

import random
from itertools import product

import numpy as np
import pytest

from stationflow.llm import plans
from stationflow.llm.dom import PageBatch
from stationflow.llm.extraction import extract, train
from stationflow.llm.tree_model import CONTENT, WRAPPER, Forest, TreeModel
from tests.llm.corpus import generate_text

LABELLED_SCHEMA = "html string, text string"


def made_up_page(seed: int) -> tuple[str, str]:
    """Generate an HTML page and its article text. Comments resemble the article's paragraphs and are often longer."""
    rng = random.Random(seed)

    def generate_paragraphs() -> list[str]:
        return [
            generate_text(rng.getrandbits(32), rng.randint(2, 60))
            for _ in range(rng.randint(1, 5))
        ]

    article = generate_paragraphs()
    comments = generate_paragraphs()
    blocks = [f"<p>{text}</p>" for text in article]
    blocks.insert(
        rng.randrange(len(blocks) + 1),
        f"<div class='ad'><p>{generate_text(-seed, 12)}</p></div>",
    )
    menu = "".join(f"<li><a href='/'>{word}</a>" for word in article[0].split()[:2])
    return (
        f"<ul>{menu}</ul><div><div>{''.join(blocks)}</div><div id='comments'><div><div><p>{'<p>'.join(comments)}",
        " ".join(article),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(
        spark.createDataFrame(
            [(None, "x"), ("x", None), *map(made_up_page, range(80))], LABELLED_SCHEMA
        ),
        60,
    )


def enumerate_labellings(
    model: TreeModel, forest: Forest
) -> tuple[np.ndarray, np.ndarray]:
    """Return every assignment of states to nodes, one per row, and the unnormalised probability of each."""
    n_nodes = len(forest.parents)
    states = np.array(
        [(*assignment, WRAPPER) for assignment in product(range(3), repeat=n_nodes)]
    )
    log_potentials = model.log_potentials(forest)[
        np.arange(n_nodes), states[:, forest.parents], states[:, :n_nodes]
    ]
    return states[:, :n_nodes], np.exp(log_potentials.sum(axis=1))


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    forest = Forest(
        np.array([-1, 0, 1, 1, 0, -1, 5]),
        np.array([0, 1, 2, 2, 1, 0, 1]),
        rng.normal(size=(7, 4)),
    )
    model = TreeModel(rng.normal(size=(4, 5)))
    states, weights = enumerate_labellings(model, forest)
    assert model.infer(forest)[1] == pytest.approx(np.log(weights.sum()))
    assert model.content_marginals(forest) == pytest.approx(
        weights @ (states == CONTENT) / weights.sum()
    )


def test_extracts_text_runs_with_content_marginal_above_half(spark, model):
    blocks = [
        f"<p>{generate_text(1, 40)}</p>",
        f"<p>{generate_text(2, 3)}</p>",
        f"<div class='ad'>{generate_text(3, 12)}</div>",
    ]
    blocks += ["<li><a href='/'>home</a></li>"]
    expected = {}
    for page_blocks in product(blocks, repeat=3):
        html = f"<div>{''.join(page_blocks)}"
        page = PageBatch([html])
        states, weights = enumerate_labellings(model, page.forest())
        is_content = weights @ (states == CONTENT) > weights.sum() / 2
        expected[html] = " ".join(
            run for node, run in page.texts.items() if is_content[node]
        )
    pages_df = spark.createDataFrame([(html,) for html in expected], "html string")
    assert len(set(expected.values())) > 5
    assert dict(extract(pages_df, model).select("html", "text").collect()) == expected


@pytest.mark.parametrize(
    "html, runs",
    [
        (
            "<p>a&amp;b&#233; &lt;i&gt;\n un<b>bro</b>ken<br>line",
            ["a&bé <i> unbroken line"],
        ),
        (
            "<head><title>t</title><script>x='</p>'</script><style>p{}</style><p><b>one<p>two",
            ["one", "two"],
        ),
        ("<div>a<p>b</p>c</div>d<!-- e --></span></p>f", ["a", "b", "c", "d", "f"]),
        (
            "<p>a<span hidden>x<span>y</span>z</span>b<button>c</p><div style='display: none'><p>d</div>e",
            ["ab", "e"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><![if x]><![weird[ y ]]>d",
            ["a", "b", "c", "d"],
        ),
        pytest.param(f"a&#{'9' * 5000};", ["a\ufffd"], id="endless reference"),
        pytest.param(
            f"&#{'0' * 5000}65;&#0001114109;", ["A\U0010fffd"], id="leading zeros"
        ),
    ],
)
def test_parses_html_into_text_runs(html, runs):
    assert list(PageBatch([html, None]).texts.values()) == runs


def test_accuracy_on_held_out_pages(spark, model):
    pages_df = spark.createDataFrame(
        map(made_up_page, range(1000, 1200)), "html string, wanted string"
    )
    assert (
        extract(pages_df, model)
        .filter("text = wanted and n_chars = length(wanted)")
        .count()
        >= 196
    )


def test_main_text_plan_trains_on_provided_pages(spark, tmp_path):
    html, article = made_up_page(1000)
    pages_df = spark.createDataFrame(
        [(1, "https://example.org/1", html), (2, None, None)],
        ["page_id", "url", "html"],
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    result_df = plans.main_text(
        spark,
        str(tmp_path),
        spark.createDataFrame(map(made_up_page, range(60)), LABELLED_SCHEMA),
    )
    assert sorted(result_df.collect()) == [
        (1, "https://example.org/1", article, len(article)),
        (2, None, "", 0),
    ]


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(0, 200_000)
    html_inputs = [
        None,
        "",
        "<<>",
        f"<div><p>{long_text}",
        f"<div><p>{long_text}",
        "<div>" * 3000,
    ]
    pages_df = spark.createDataFrame(
        [(html, "clash") for html in html_inputs], LABELLED_SCHEMA
    )
    texts = [row.text for row in extract(pages_df, model).collect()]
    assert texts[:2] + texts[3:] == ["", "", long_text, long_text, ""]
    assert extract(pages_df.limit(0), model).collect() == []
    with pytest.raises(ValueError):
        train(pages_df.limit(0))

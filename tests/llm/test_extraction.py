"""Tests for the extraction tree model: exact inference, training and generalization to unseen layouts."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from guildhall.llm import queries
from guildhall.llm.extraction import (
    TreeModel,
    extract_main_text,
    marked_text,
    train_extractor,
)
from guildhall.llm.extraction.features import FEATURES
from guildhall.llm.extraction.main_text import extract_main_texts
from guildhall.llm.extraction.tree_model import Forest
from guildhall.operators.frames import create_literal_df
from tests.llm.support import (
    create_corpus_database,
    random_text,
    with_conflicting_columns,
)
from tests.support.results import assert_rows_equal

# Synthetic layouts. The article is the headline and paragraphs; the rest is boilerplate to remove.
LAYOUTS = {
    "semantic": "<header><h1>{site}</h1>{menu}</header><main><article><header><h1>{title}</h1>"
    "</header>{paragraphs}<aside>{other}</aside><footer>{other}</footer></article>"
    "<section id=comments><h2>Comments</h2>{comments}</section></main><footer>{other}</footer>",
    "named": "<div id=top>{menu}</div><div class='cookie-bar'><p>{other}</p></div>"
    "<div class='wrap has-sidebar'><div class=post><h1>{title}</h1>{paragraphs}"
    "<div class='ad slot'>{other}</div></div><div class=sidebar><p>{other}</p></div>"
    "<div class=commentList>{comments}</div></div><div id=footer>{other}</div>",
    "unnamed": "<div class=q1>{menu}</div><div class=zx>{other}</div><div class=k><div class=w>"
    "<h1>{title}</h1>{paragraphs}</div><div class=r>{comments}</div><div><h3>{site}</h3>"
    "<p>{other}</p>{menu}</div></div><div class=e>&copy; {other}</div>",
    "table": "<table><tr><td colspan=2>{site}<tr><td>{menu}<td><h2>{title}</h2>{lines}"
    "<tr><td>{other}</table>",
    "in a form": "<form><nav>{menu}</nav><div role=main><h1>{title}</h1><div>{paragraphs}</div>"
    "{menu}<form><label>{other}</label><input></form></div><p>{other}</p></form>",
    "comments in the article": "<article><h1>{title}</h1>{paragraphs}<section>"
    "<article><p>{other}</p></article><article><p>{other}</p></article></section></article>",
    "paragraphs as boxes": "<div>{menu}</div><div><h1>{title}</h1>{boxes}</div><div>{other}</div>",
    "numbered classes": "<div class=b1><div>{site}</div>{menu}</div><div class=b2><h1>{title}</h1>"
    "<div class=b3>Try <a href=x>our new offer</a></div>{paragraphs}</div>"
    "<div class=b4><div>More</div><p>{other}</p></div><div class=b5>{comments}</div>",
    "in two parts": "<div class=story><h1>{title}</h1>{first}</div><div>{other}</div>"
    "<div class=story>{rest}</div><div>{other}</div>",
    "unnamed comments in the article": "<article><h1>{title}</h1>{paragraphs}<div><h3>Talk</h3>"
    + "<div><div>A name</div><p>{other}</p></div>" * 3
    + "</div></article>",
    "misleading names": "<div class=sidebar-layout><h2>{title}</h2><div class=x7ad3>{paragraphs}"
    "</div></div><div class=content-footer>{other}</div>",
    "with a chapter": "<div><h1>{title}</h1>{first}<section>{rest}</section></div><p>{other}",
    "flat": "<div>{other}</div>{menu}<h1>{title}</h1>{paragraphs}<div>{other}</div>",
    "no headline": "<div>{menu}</div><div>{site}</div><div><p>{title}{paragraphs}</div>",
}


def make_page(layout: str, seed: int, num_paragraphs: int) -> tuple[str, str]:
    title = random_text(seed, 6)
    texts = [
        random_text(seed + i, (45, 2, 70)[i % 3]) + "." for i in range(num_paragraphs)
    ]
    comment_template = "<div class=c><div>{}</div><p>{}.</p></div>"
    body = layout.format(
        site="The Example Times",
        title=title,
        menu="<ul>"
        + "".join(f"<li><a href=/{i}>{random_text(i, 1)}</a>" for i in range(6))
        + "</ul>",
        paragraphs="".join(f"<p>{text}</p>\n" for text in texts),
        first=f"<p>{texts[0]}</p>",
        rest="".join(f"<p>{text}" for text in texts[1:]),
        lines="<br><br>".join(texts),
        boxes="".join(f"<div class=p>{text}</div>" for text in texts),
        other=random_text(seed + 500, 25) + ".",
        comments="".join(
            comment_template.format(random_text(i, 2), random_text(600 + i, 90))
            for i in range(12)
        ),
    )
    return f"<title>{title} | Example</title>{body}", "\n".join([title, *texts])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    pages_df = queries.read_table(spark, sample_dir, "pages")
    return train_extractor(
        pages_df.select("html", marked_text("html").alias("main_text"))
    )


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    parents = np.array([-1, 0, 1, 1, 0, 4, -1, 6])
    forest = Forest(
        parents, np.array([0, 1, 2, 2, 1, 2, 0, 1]), rng.random((8, len(FEATURES)))
    )
    model = TreeModel(rng.normal(size=(len(FEATURES), 3)))
    enter, stay, leave = (forest.features @ model.weights).T
    states = np.array(list(product([0, 1], repeat=8)))
    parent_states = np.where(parents < 0, 0, states[:, parents])
    scores = (
        (1 - parent_states) * states * enter
        + parent_states * (states * stay + (1 - states) * leave)
    ).sum(1)
    assert np.allclose(
        model.marginals(forest), np.exp(scores) @ states / np.exp(scores).sum()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(model, layout):
    html_pages, expected = zip(
        *(make_page(LAYOUTS[layout], 7 * count, count) for count in (1, 2, 5, 40))
    )
    assert extract_main_texts(html_pages, model) == list(expected)


def test_extracts_summary_and_body_from_sibling_elements(model):
    texts = ["Title", "A summary.", *(random_text(seed, 30) for seed in range(3))]
    html = "<div><h1>{}</h1><p>{}</div><div><p>{}<div><a>Buy</a></div><p>{}<p>{}</div><div>End"
    assert extract_main_texts([html.format(*texts)], model) == ["\n".join(texts)]


def test_training_labels_override_prior(spark):
    layout = "<article><h1>{title}</h1>{paragraphs}</article><footer>{other}</footer>"
    pages = [make_page(layout, seed, 4) for seed in range(0, 1_500, 10)]
    *train_rows, (html, body) = [
        (html, text.partition("\n")[2]) for html, text in pages
    ]
    train_df = create_literal_df(
        spark, [*train_rows, (None, "x"), ("x", None)], "html string, main_text string"
    )
    assert (
        extract_main_texts([html], TreeModel())
        != [body]
        == extract_main_texts([html], train_extractor(train_df))
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just text, 1 < 2", "just text, 1 < 2"),
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&eacute;&nbsp;d </p><p> </p>",
            "a bc &lt; éé d",
        ),
        (
            "<article><P title='a>b'>one<p>two<ul><li>x<li>y</ul></div>z",
            "one\ntwo\nx\ny\nz",
        ),
        (
            "<script>var t='</p><p>no';</script><style>p{}</style><p>a<!-- <p>no -->b",
            "ab",
        ),
        (
            "<p>a<span hidden>no</span><button>no</button><svg><text>no</text></svg>b",
            "ab",
        ),
        (
            "<article><p>See <a href=x>this page</a>.<p><a href=y>Source</a>",
            "See this page.\nSource",
        ),
        ("<p>kept<script>never closed", "kept"),
        ("<p>kept<a href='never closed", "kept"),
        ("<nav>Home</nav><article></article><footer>Legal</footer>", ""),
    ],
)
def test_handles_markup_edge_cases(model, html, text):
    assert extract_main_texts([html], model) == [text]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "&#" + "9" * 5_000,
                "<!--",
                "'",
                "word ",
                "A sentence.",
                "<div class=c>",
            ]
            + [
                f"<{slash}{tag}>"
                for slash in ("", "/")
                for tag in "a article div h1 header li main nav p svg td title".split()
            ]
        ),
        max_size=40,
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    (text,) = extract_main_texts(["".join(fragments)], TreeModel())
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows_and_empty_input(spark, model):
    long_page = make_page(LAYOUTS["semantic"], 1, 6_000)
    nested_html = "<div>" * 5_000 + "deep"
    expected = [(None, ""), ("", ""), long_page, long_page, (nested_html, "deep")]
    pages_df = create_literal_df(spark, [row[:1] for row in expected], "html string")
    extracted_df = with_conflicting_columns(pages_df, "text").select(
        "html", extract_main_text("html", model)
    )
    assert_rows_equal(extracted_df, expected)
    assert extracted_df.limit(0).count() == 0
    untrained_model = train_extractor(
        create_literal_df(spark, [], "html string, main_text string")
    )
    assert (untrained_model.weights == TreeModel().weights).all()


def test_query_extracts_article_from_every_sample_page(spark, large_sample_dir):
    expected = []
    for page_id, url, html in (
        create_corpus_database(large_sample_dir).sql("FROM pages").fetchall()
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.extract_page_texts(spark, large_sample_dir), expected)

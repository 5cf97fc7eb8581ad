"""Main text of web pages; every page here is made up for the tests."""

from __future__ import annotations

from itertools import product
from math import exp
from random import Random

import pytest

from nextword.llm.main_text import extract_main_text, main_text, train_page_model
from nextword.llm.page_tree import PageTree, marginals

SURROUNDINGS = (
    "<nav><ul><li><a href='/'>{}</a></li><li><a href='/'>{}</a></li></ul></nav>", "<div class='ad'>{}.</div>", "<footer>&copy; {}.</footer>",
    "<form><p>{}.</p><input name='q'></form>", "<div class='comments'><div class='comment'><p>{}.</p></div></div>", "<aside><p>{}.</p></aside>",
)


def _labelled(seed: int) -> str:
    """A labelled page: a few paragraphs in an article or a named block, with things around and inside."""
    chance = Random(seed)
    words = lambda: " ".join("".join(chance.choices("abcdefg", k=5)) for _ in range(chance.randint(3, 30)))
    extra = lambda: "".join(chance.choice(SURROUNDINGS).format(words(), words()) for _ in range(chance.randint(0, 3)))
    inside = extra().replace(">", " data-main='0'>", 1) if chance.random() < 0.3 else ""
    inside = chance.choice(SURROUNDINGS).format(words(), words()).replace(">", " data-main='0'>", 1) if inside else ""
    text = "".join(f"<p>{words()}.</p>" for _ in range(chance.randint(1, 8)))
    holder = chance.choice(("article", "div class='content'"))
    return f"<body>{extra()}<{holder} data-main='1'><h1>{words()}</h1>{text}{inside}</{holder.split()[0]}>{extra()}</body>"


@pytest.fixture(scope="module")
def model(spark):
    return train_page_model(spark.createDataFrame([(_labelled(i),) for i in range(150)] + [(None,)], "html string"))


def test_marginals_equal_the_sum_over_all_labellings():
    chance = Random(4)
    for _ in range(20):
        parents = [-1] + [chance.randrange(i) for i in range(1, 8)]
        evidence, enter, leave = [chance.gauss(0, 2) for _ in parents], chance.gauss(-1, 1), chance.gauss(-1, 1)
        total, main, entered, left = 0.0, [0.0] * 8, 0.0, 0.0
        for rest in product((0, 1), repeat=7):
            labels = (0, *rest)
            edges = [(labels[p], y) for p, y in zip(parents[1:], rest)]
            ins, outs = edges.count((0, 1)), edges.count((1, 0))
            weight = exp(sum(e for e, y in zip(evidence[1:], rest) if y) + ins * enter + outs * leave)
            total, entered, left = total + weight, entered + ins * weight, left + outs * weight
            main = [m + weight * y for m, y in zip(main, labels)]
        found = marginals(parents, evidence, enter, leave)
        assert found[0] == pytest.approx([m / total for m in main], abs=1e-9)
        assert found[1:] == pytest.approx((entered / total, left / total))


def test_unseen_pages_are_read_right(model):
    wrong = 0
    for seed in range(1000, 1200):
        tree = PageTree(_labelled(seed))
        wrong += main_text(_labelled(seed), model) != "\n".join(t for t, label in zip(tree.texts, tree.labels) if t and label)
    assert wrong <= 10


def test_markup_is_read_as_browsers_do():
    lines = lambda html: [text for text in PageTree(html).texts if text]
    assert lines("<p>a&nbsp;&amp;\n <b>b</b>c<br>d<p>e") == ["a & bc d", "e"]
    assert lines("<!-- <p>no --><script>var t='</p><p>no';</script><style>p{}</style><title>no</title>yes") == ["yes"]
    assert lines("<ul><li>one<li>two <i>2</i></ul>after<table><tr><td>x<td>y<tr><td>z</table>") == ["one", "two 2", "after", "x", "y", "z"]
    assert lines("<a title='x > y' href=\"q\">text</a> 1 < 2 <p class=>open <div <p>") == ["text 1 < 2", "open"]
    assert lines("a</b></p></section>b<select><option>no<option>no</select><button>no</button>c") == ["abc"]


def test_odd_pages(spark, model):
    long = "<article><h1>t</h1>" + "<p>some words of a story, and so on.</p>" * 50_000 + "</article>"
    deep = "<div>" * 30_000 + "text"
    rows = [(1, "u", None), (1, "u", ""), (2, None, "no markup\n at all"), (None, "v", "<nav><a href='/'>Home</a></nav>"), (3, "w", long), (4, "x", deep)]
    pages = spark.createDataFrame([(*row, "clash", 7) for row in rows], "page_id bigint, url string, html string, text string, n_chars int")
    found = extract_main_text(pages, model).collect()
    assert [row[:2] for row in found] == [row[:2] for row in rows]
    assert [row["text"] for row in found[:4]] == ["", "", "no markup at all", ""]
    assert found[4]["text"].count("\n") == 50_000 and found[4]["n_chars"] == len(found[4]["text"])
    assert extract_main_text(pages.limit(0), model).count() == 0


def test_without_labelled_pages_nothing_is_main_text(spark):
    assert main_text("<article><p>Text.</p></article>", train_page_model(spark.createDataFrame([], "html string"))) == ""

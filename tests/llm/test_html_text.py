"""Page text: exact results on small pages, and beliefs against all joint states."""

from __future__ import annotations

import math
from itertools import product

import pytest

from caseflow.llm.html_text import PageModel, extract_text, labelled_pages, parse

MODEL = PageModel(labelled_pages())

# Pages made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Alpha</a><li><a href="/b">Beta</a></ul></nav><!-- ad <p>no</p> --><div class="ad">Buy this. Now.</div>
<article><h1>A  title &amp; more</h1><p><b>First line,<br>second&nbsp;line.</b><p>Is 3 &lt; 4? Yes, and 2 < 3.</p>
<div class="comments"><p>Nice one, thanks.</p></div></article><footer>&copy; Site &middot; All rights, reserved.</footer>"""


def test_page():
    assert MODEL.main_text(PAGE) == "A title & more\nFirst line, second line.\nIs 3 < 4? Yes, and 2 < 3."
    for empty in (None, "", " ", "<html></html>", "<", "<p", "<div class='x>"):
        assert MODEL.main_text(empty) == ""


def test_elements_without_closing_tag():
    def page(text):
        return f"<body><article><h1>A title</h1>{text}<p>First line, second line.</p></article></body>"
    want = "A title\nFirst line, second line."
    for text in ("<object data=x>", "<svg><path d='M0'/>", "<select><option>One<option>Two</option>",
                 "<svg><text>no</text></svg>", "<object><p>no</p><object>no</object>no</object>", "<select><option>no</select>"):
        assert MODEL.main_text(page(text)) == want, text
        assert MODEL.main_text(page(text) + "<svg></svg><object></object><select></select>") == want, text
    assert MODEL.main_text(page("<script>")) == "A title"


def test_formulas_stay_in_their_sentence():
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>a=2</annotation></semantics></math>"
    page = f"<body><article><p>Here, {formula} holds, as shown.</p></article></body>"
    assert MODEL.main_text(page) == "Here, a=2 holds, as shown."


def test_marginals_equal_the_sum_over_all_states():
    nodes = parse("<body><nav><a>x</a></nav><div class=post><p>One, two.</p><p>Three.</p></div><footer>f</footer></body>")[0]
    found = MODEL.marginals(nodes)
    weight = dict.fromkeys(nodes, 0.0)
    total = 0.0
    for states in product((0, 1), repeat=len(nodes)):
        state = dict(zip(nodes, states))
        p = 1e-3 if states[0] else 1.0
        for node, s in state.items():
            p *= math.exp(sum(MODEL.shows.get(f, (0, 0))[s] for f in node.features()))
            p *= MODEL.child[state[node.parent]][s] if node.parent else 1
        total += p
        for node, s in state.items():
            weight[node] += p * s
    assert [found[n] for n in nodes] == pytest.approx([weight[n] / total for n in nodes])


def test_held_out_labelled_pages():
    pages = labelled_pages()
    for i, page in enumerate(pages):
        model = PageModel(pages[:i] + pages[i + 1:])
        nodes, blocks = parse(page)
        content = model.marginals(nodes)
        wrong = [text for node, text in blocks if (content[node] >= 0.5) != node.label]
        assert sum(map(len, wrong)) <= 0.1 * sum(len(t) for _, t in blocks), wrong


def test_odd_rows(spark):
    rows = [(1, PAGE, "u"), (1, PAGE, "u"), (2, None, None), (3, "<div>" * 3000 + "deep", "x")]
    out = extract_text(spark.createDataFrame(rows, "page_id long, html string, url string"), MODEL)
    assert out.columns == ["page_id", "url", "text"] and out.count() == 4
    assert extract_text(spark.createDataFrame([], "page_id long, html string"), MODEL).collect() == []

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantlake.llm.html_extraction import extract_main_text, extract_article
from tests.llm.corpus import TextGenerator, table, add_conflicting_columns

text_generator = TextGenerator(1)


def prose(num_sentences):
    return " ".join(text_generator.prose(num_sentences).split())


# All of these pages are synthetic.
BLOCKS = [
    "The headline",
    prose(5),
    "A subheading",
    prose(4),
    "one",
    "two",
    prose(1),
    "Short.",
]
BODY_TEMPLATE = "<p>{1}</p><h2>{2}</h2><p>{3}<ul><li>{4}<li>{5}</ul><blockquote><p>{6}</blockquote><p>{7}</p>"
TITLE = f"<h1>{BLOCKS[0]}</h1>"
TEXT = BODY_TEMPLATE.format(*BLOCKS)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">{text_generator.words(2)}</a></li>' for n in range(12)
    )
    + "</ul>"
)
READER_COMMENTS = "".join(
    f'<div class="k7"><h4>Reader {n}</h4><p>{prose(5)}</p></div>' for n in range(9)
)
TEASERS = f"<h3>More</h3><p>{prose(2)}</p><p>{prose(2)}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>
        <header>{TITLE}<p>By somebody</p></header>{TEXT}<footer>{prose(1)}</footer></article>
        <section id="comments">{READER_COMMENTS}</section></main><aside>{TEASERS}</aside>""",
    "named": f"""<div class="topMenu">{MENU}</div><div class="cookie-bar">{prose(3)}</div>
        <div class="post">{TITLE}<div class="entry">{TEXT}
        <div class="ad">{prose(2)}</div></div></div>
        <div class="comment-list">{READER_COMMENTS}</div><div id="sidebar">{TEASERS}</div>""",
    "opaque": f"""<div class="k1">{MENU}</div><div class="k2"><p>{prose(2)}</p></div>
        <div class="k3"><div class="k4">{TITLE}{TEXT}</div><div class="k5">{TEASERS}</div></div>
        <div class="k6">{READER_COMMENTS}</div><div class="k8">{prose(1)}</div>""",
    "nameless": f"""<div><div>{MENU}</div><div>{TITLE}{TEXT}{MENU}</div><div>{TEASERS}</div></div>
        <div>{prose(1)}</div>""",
    "table": f"""<table><tr><td>{MENU}<td>{TITLE}{TEXT}<td>{TEASERS}<tr><td>{prose(1)}</table>""",
    "wrapped": f"""<form><div class="has-sidebar"><div>{TITLE}{TEXT}<form><p>{prose(2)}</p></form>
        <p hidden>{prose(2)}</p>
        <div style="display: none"><div>x</div>y</div></div></div></form>""",
    "enclosing": f"""<div><h1>Site</h1><p>{prose(1)}</p></div><div class="k4">{TITLE}
        <div class="k2">{prose(1)}</div>{TEXT}<div class="k6">{READER_COMMENTS}</div></div>""",
    "lines": f"""<div>{MENU}</div><div>{TITLE}{"<br><br>".join(BLOCKS[1:])}</div><p>{prose(1)}""",
    "boxed": f"""<div class="story">{TITLE}{"".join(f"<div><p>{b}</p></div>" for b in BLOCKS[1:])}
        </div><div class="k5">{TEASERS}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = '<head><title>Title</title><style>p{}</style><script>x = "</p>" < 1</script></head>'
    assert (
        extract_article(f"<!DOCTYPE html>{head}<body>{LAYOUTS[layout]}").split("\n")
        == BLOCKS
    )


def test_extracts_article_without_headline_using_only_ratios():
    assert (
        extract_article(LAYOUTS["nameless"].replace(TITLE, "")).split("\n")
        == BLOCKS[1:]
    )


def test_normalizes_inline_markup_entities_and_whitespace():
    html = """<p> Fish &amp; <b>ch<i>ip</i>s,\n\t&#233;&#x1D11E; &lt;b&gt;<!-- not this -->
        <a href="x">here</a>.<p>Un<span>closed &amp;amp; fine.</div></p>"""
    assert extract_article(html) == "Fish & chips, é𝄞 <b> here.\nUnclosed &amp; fine."


HTML_FRAGMENTS = "<p> </p> <div> </div> <h1> <li> <td> <a href> <svg> <![ <!-- <script> &# < > text. <nav>"


@given(
    st.lists(
        st.sampled_from(HTML_FRAGMENTS.replace("a href", "a\thref").split(" ")),
        max_size=25,
    )
)
@settings(deadline=None, max_examples=300)
def test_arbitrary_markup_yields_trimmed_nonempty_blocks(fragments):
    text = extract_article("".join(fragments))
    assert all(line == line.strip() != "" for line in text.splitlines())


def test_extract_main_text_handles_edge_cases(spark):
    paragraphs = [prose(1) for _ in range(5000)]
    nested_html = "<div>" * 20_000 + "Deep down."
    expected = [
        (1, None, None, ""),
        (2, "b", "", ""),
        (3, "c", f"<nav>{MENU}</nav>", ""),
        *[(4, "d", "No markup.", "No markup.")] * 2,
        (5, "e", "<p>".join(paragraphs), "\n".join(paragraphs)),
        (None, "f", nested_html, "Deep down."),
    ]
    pages_df = table(
        spark, [row[:3] for row in expected], "page_id long, url string, html string"
    )
    actual = (
        extract_main_text(add_conflicting_columns(pages_df, "text"))
        .orderBy("url")
        .collect()
    )
    assert actual == [(*row[:2], row[3]) for row in expected]
    assert extract_main_text(pages_df.limit(0)).collect() == []

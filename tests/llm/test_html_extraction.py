"""All pages here are made up for the tests."""

import pytest

from clipmood.llm.html_extraction import LineBlockExtractor, extract_main_text
from tests.llm.corpora import generate_text

ONE = generate_text(1, 60)
TWO = generate_text(2, 40)
OTHER = generate_text(3, 18)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
BODY = f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>End.</p>"
ARTICLE = f"{ONE}\n\nShort.\n\n{TWO}\n\nEnd."

PAGES = {
    "semantic": (
        f"""<!DOCTYPE html><head><title>Tab</title><style>p {{}}</style>
        <script>let a = "</p><p>no";</script></head><header>Site</header><nav>{MENU}</nav>
        <div class="cookie-notice">{OTHER}</div><main><article><header><h1>Title</h1></header>
        <p>{ONE}<div class="ad">{OTHER}</div><p>Short.<!-- <p>no --><div><div><p>{TWO}</div></div>
        <form><label>Mail</label><input></form><p hidden>no</p><p>End.</article>
        <section id="comments"><article><p>{ONE * 3}</p></article></section></main>
        <aside>{ONE}</aside><footer>{OTHER}""",
        f"Title\n\n{ARTICLE}",
    ),
    "unnamed boxes": (
        f"<div>{MENU}</div><div>{OTHER}</div><div>{BODY}</div><div><p>{OTHER}</p></div><p>2024",
        ARTICLE,
    ),
    "title in its own box": (
        f"""<body class="sidebar"><div>{OTHER}</div><div class="has-sidebar"><div><h1>Title</h1>
        </div><div>{BODY}</div></div><div><p>{ONE}</p></div>""",
        f"Title\n\n{ARTICLE}",
    ),
    "table layout": (
        f"<table><tr><td>{MENU}<td><div>{ONE}<br><br>{TWO}</div><td><p>{OTHER}</table>",
        f"{ONE}\n\n{TWO}",
    ),
    "tiny article": (f"<div>{OTHER}</div><article><h1>A</h1><p>b</article>", "A\n\nb"),
    "references and spacing": (
        '<P title="a > b"> 1 &lt; 2 &amp;&#32;&#x1F600;\n\t<b>bo</b>ld<br>3 < 4 &amp;lt; </P>',
        "1 < 2 & 😀 bold 3 < 4 &lt;",
    ),
    "all in a form": (
        f"<form><nav>{MENU}</nav><article>{BODY}</article><p>{OTHER}",
        ARTICLE,
    ),
    "no article": (
        f"<nav>{MENU}</nav><div class=ad>{ONE}</div><footer>{OTHER}</footer>",
        "",
    ),
    "endless reference": (f"<p>a&#{'9' * 5000};b", "a\ufffdb"),
    "cut off": (f"</div></p><p>{ONE}<a href='", ONE),
    "deep and long": ("<div>" * 3000 + BODY * 500, "\n\n".join([ARTICLE] * 500)),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name):
    page, expected = PAGES[name]
    assert LineBlockExtractor().main_text(page) == expected


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None, "old"),
        (None, "", "old"),
        (3, "<p>é😀", None),
        (3, "<p>é😀", None),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    actual = extract_main_text(pages_df).select("page_id", "text", "n_chars").collect()
    assert list(map(tuple, actual)) == [
        (1, "", 0),
        (None, "", 0),
        (3, "é😀", 2),
        (3, "é😀", 2),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []

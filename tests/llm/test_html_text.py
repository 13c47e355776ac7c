"""Tests for main-text extraction on synthetic HTML pages and the pages table."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmate.llm import html_text
from shelfmate.llm.html_text import extract_text, main_text, smooth, threshold
from shelfmate.llm.queries import page_texts
from tests.helpers import make_df
from tests.llm.corpus import run_corpus_sql, random_text, with_clashing_columns

BLOCKS = [
    "A headline",
    random_text(1, 70),
    "Short.",
    "A subheading",
    random_text(2, 50),
    random_text(3, 40),
    "End.",
]
BODY = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p><p>{}</p>".format(
    *BLOCKS
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
ASIDE = random_text(4, 14)
COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{random_text(n, 60)}</p></div>" for n in range(9)
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}"
        f"<aside>{ASIDE}</aside><section id='comments'>{COMMENTS}</section></article></main>"
        f"<form><p>{ASIDE}</p><button>Send</button></form><footer><p>{ASIDE}</p></footer>"
    ),
    "named boxes": (
        f"<div class='cookieNotice'><p>{ASIDE}</p></div><div class='page has-sidebar'>"
        f"<div class='story'>{BODY}<div class='share-bar'>Share this</div></div>"
        f"<div id='sidebar'><p>{ASIDE}</p></div><div class='comment-list'>{COMMENTS}</div></div>"
    ),
    "unnamed boxes": (
        f"<div><div>{LINKS}</div><div>{ASIDE}</div></div><div class='x1'>{BODY}</div>"
        f"<div class='x2'><h3>More</h3>{LINKS}<p>{ASIDE}</p></div><div><span>© Site</span></div>"
    ),
    "flat": f"<div><b>Site</b></div>{LINKS}{BODY}{LINKS}<p><i>©</i> <b>Site</b></p>",
    "table": f"<table><tr><td>{LINKS}<td class='c'>{BODY}<tr><td><small>© Site</small></table>",
    "article with a state": f"{LINKS}<article class='post comments-open'>{BODY}</article>",
    "plainly misnamed article": f"<h3>Site</h3><article class='post sidebar'>{BODY}</article>",
    "headline above a wrapper": "<h1>{}</h1><div class='content-sidebar-wrap'><main><article>{}"
    "</article></main></div>".format(BLOCKS[0], BODY.partition("</h1>")[2]),
    "loose ends in main": (
        f"<main><div>Log in</div><p><a href='/p'>Print</a></p>{BODY}<p>Print</p>"
        "<p>© 2025 The Daily Example and its partners. All rights reserved.</p></main>"
    ),
    "boxed ends in main": (
        f"<main><p>Log in</p><div>{BODY}</div><div>Print</div>"
        "<div>Copyright 2025 The Daily Example and its partners</div></main>"
    ),
    "discussion by readers": (
        f"<article>{BODY}<section id='discussion'><h2>Your say</h2>{COMMENTS}</section></article>"
    ),
    "unnamed comments": f"<article>{BODY}<h3>9 Comments</h3>{COMMENTS}</article>",
    "related links": f"<article>{BODY}<div class='related-reading'>More{LINKS}</div></article>",
    "one form": f"<form><div class='menu'>{LINKS}</div><div>{BODY}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Site</title><style>p{}</style><script>var p='<p>x</p>'</script></head>"
    assert (
        main_text(f"<html>{head}<body>{LAYOUTS[layout]}</body></html>").split("\n")
        == BLOCKS
    )


def test_keeps_article_with_state_class_and_no_h1():
    body = BODY.replace("h1>", "h2>")
    page = f"<header><h1>Site</h1></header><article class='post comments-open'>{body}</article>"
    assert main_text(f"{page}<div id='comments'>{COMMENTS}</div>").split("\n") == BLOCKS


def test_keeps_untagged_article_inside_sidebar_named_wrapper():
    texts = ["Title", f"{BLOCKS[1]}.", f"{BLOCKS[4]}."]
    article = "<div><h2>{}</h2><p>{}</p><p>{}</p></div>".format(*texts)
    page = f"<div class='content-sidebar-wrap'>{article}<div class='sidebar'>{ASIDE}.</div></div>"
    assert main_text(page).split("\n") == texts


TOPICS = [
    "discussion",
    "related-work",
    "social-history",
    "cookie-recipes",
    "market-share",
]


@pytest.mark.parametrize(
    ("name", "tag"), [*product(TOPICS, ["article", "div"]), ("advertising", "article")]
)
def test_keeps_content_section_with_boilerplate_like_id(name, tag):
    section = f"<section id='{name}'><h2>Title</h2><p>{BLOCKS[1]}.</p></section>"
    lines = main_text(f"{LINKS}<{tag}>{BODY}{section}</{tag}>").split("\n")
    assert lines == [*BLOCKS, "Title", f"{BLOCKS[1]}."]


@pytest.mark.parametrize(
    "markup",
    [
        "It has a <span class='side-effect'>serious risk of bleeding</span> in adults",
        "By <a href=1>Ann Arbor</a>, <a href=2>Bo Bergen</a> and <a href=3>Cy Clark</a>.",
        "<div></div>" * 200
        + "<p>"
        + " ".join(f"<i>{word}</i>" for word in BLOCKS[1].split()),
    ],
    ids=["named span", "linked names", "heavy markup"],
)
def test_keeps_body_text_regardless_of_markup(markup):
    lines = main_text(f"<article>{BODY}<p>{markup}</p></article>").split("\n")
    assert lines == [*BLOCKS, re.sub("<[^>]*>", "", markup)]


def test_density_threshold_controls_extracted_text(spark, tmp_path, monkeypatch):
    ticker = (
        "<div>"
        + "".join(f"<span><b>{word}</b></span> " for word in ASIDE.split())
        + "</div>"
    )
    page = (
        f"<main>{BODY}<p>Also.</p>{ticker * 4}<p>Lastly.</p><p>{BLOCKS[1]}</p></main>"
    )
    pages = make_df(spark, "page_id long, url string, html string", [(1, None, page)])
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    text = page_texts(spark, str(tmp_path)).first().text
    assert text.split("\n") == [*BLOCKS, "Also.", "Lastly.", BLOCKS[1]]
    monkeypatch.setattr(html_text, "threshold", min)
    assert ASIDE in main_text(page)
    monkeypatch.setattr(html_text, "threshold", max)
    assert len(main_text(page)) < len(text)


def test_keeps_headline_and_all_article_sections():
    sections = "".join(
        f"<div class='part'><p>{BLOCKS[n]}</p><p>Short.</p></div>" for n in (1, 4)
    )
    page = f"<body>{LINKS}<div><h1>Title</h1><div class='text'>{sections}</div></div>{LINKS}"
    assert main_text(page).split("\n") == [
        "Title",
        BLOCKS[1],
        "Short.",
        BLOCKS[4],
        "Short.",
    ]


def part(name, paragraphs):
    return (
        f"<div class='{name}'>"
        + "".join(f"<p>{text}</p>" for text in paragraphs)
        + "</div>"
    )


@pytest.mark.parametrize("sizes", [(5, 3), (3, 5), (2, 5, 1), (5, 2, 2)])
@pytest.mark.parametrize("gap", ["", "<div class='ad'>Buy now</div>"])
def test_keeps_article_split_across_siblings_with_different_classes(sizes, gap):
    parts = [
        [random_text(9 * n + k, 50) for k in range(size)] + ["End."]
        for n, size in enumerate(sizes)
    ]
    article = gap.join(map(part, ["body", "more", "rest"], parts))
    page = f"<body>{LINKS}<h1>Title</h1>{article}<h3>More</h3>{LINKS}</body>"
    assert main_text(page).split("\n") == [
        "Title",
        *(text for texts in parts for text in texts),
    ]


def test_keeps_subheading_between_sections():
    first = [random_text(n, 50) for n in range(5)]
    second = [random_text(n, 50) for n in range(5, 8)]
    page = f"<body>{LINKS}{part('body', first)}<h2>Later</h2>{part('more', second)}{LINKS}</body>"
    assert main_text(page).split("\n") == [*first, "Later", *second]


def test_keeps_headline_when_lead_has_subheading():
    lead = f"<div class='lead'><h2>Subtitle</h2><p>{BLOCKS[1]}</p></div>"
    body = [random_text(n, 50) for n in range(5)]
    page = f"<body>{LINKS}<h1>Title</h1>{lead}{part('body', body)}{LINKS}</body>"
    assert main_text(page).split("\n") == ["Title", "Subtitle", BLOCKS[1], *body]


@pytest.mark.parametrize("border", [LINKS, "<div class='footer'>Imprint</div>"])
def test_excludes_dense_text_outside_article_boundaries(border):
    other = part("other", [random_text(n, 40) for n in range(2)])
    page = f"<body>{other}<div class='story'>{BODY}</div>{border}{other}</body>"
    assert main_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("no markup", "no markup"),
        (f"<nav>{LINKS}</nav><footer>Imprint</footer>", ""),
        (
            "<p> a &amp;\n\t b&#233; &lt;i&gt; un<b>bro</b>ken </p>",
            "a & bé <i> unbroken",
        ),
        (
            "<p>one line<br>and another<p><b>left open",
            "one line\nand another\nleft open",
        ),
        ("<p>see <a href='x'>this</a> for much more</p>", "see this for much more"),
        ("<p>shown<span hidden>no</span><!-- no --><![odd]></p>", "shown"),
        ("<p class='ad'>Buy now<p>The story itself", "The story itself"),
        ("<pre>x = 1 <span class='comment'># why</span></pre>", "x = 1 # why"),
    ],
)
def test_small_pages(page, text):
    assert main_text(page) == text


def test_long_deeply_nested_page_is_not_truncated():
    paragraphs = [random_text(n, 1 + n % 40) for n in range(5000)]
    page = "<div>" * 5000 + "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    assert main_text(page).split("\n") == paragraphs


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <b> </b> <a\thref=x> </a> <nav> </nav> <article> "
            "</article> <h1> <br> <body> </body> <script> <!-- <![ & &#x < word some\tmore\twords".split(
                " "
            )
        )
    )
)
def test_malformed_html_yields_nonempty_normalized_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_smoothing_fills_gaps_and_suppresses_isolated_peaks():
    ratios = np.array([0, 3, 0, 0, 0, 0, 5, 5, 0.5, 5, 5, 0])
    smoothed = smooth(ratios, 1.0)[ratios > 0]
    assert (smoothed >= threshold(smoothed)).tolist() == [False] + [True] * 5


def test_page_texts_returns_article_text_for_each_page(spark, odd_corpus):
    actual = {row.page_id: row for row in page_texts(spark, odd_corpus).collect()}
    pages = run_corpus_sql("FROM pages", odd_corpus).to_pylist()
    assert len(actual) == len(pages)
    for page in pages:
        article = (page["html"] or "").split("<article>")[-1].split("</article>")[0]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        assert actual[page["page_id"]][1:] == (page["url"], text, len(text))


def test_handles_duplicates_extra_columns_and_empty_input(spark):
    pages = with_clashing_columns(
        make_df(spark, "html string", [("<p>a b</p>",)] * 2), "text"
    )
    assert [(row.text, row.key) for row in extract_text(pages).collect()] == [
        ("a b", "extra")
    ] * 2
    assert extract_text(pages.limit(0)).isEmpty()

import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelftrace.llm.html_text import (
    extract_text,
    extract_main_text,
    find_density_regions,
)
from shelftrace.llm.markup import strip_markup
from tests.llm.support import text
from tests.support import assert_same_rows, make_df

# All pages in this module are synthetic.
BLOCKS = ["Yes.", text(1, 40), "A short one.", text(2, 30), "The end."]
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS)
TITLE = "<h1>A title</h1>"
LINKS = "".join(f'<li><a href="/{i}">{text(10 + i, 6)}</a></li>' for i in range(6))
MENU = f"<ul>{LINKS}</ul>"
OTHER = f"<p>{text(3, 25)}</p>"
COMMENTS = "".join(
    f"<div class=c><b>Reader</b><p>{text(20 + i, 30)}</p></div>" for i in range(5)
)
SHARE_LINKS = "<p>Share this: <a href=a>By mail</a> <a href=b>With friends</a></p>"
COOKIE_NOTICE = f"<p>We use cookies to {text(7, 25)}. <a href=ok>Accept</a></p>"
REPLIES = "".join(f"<div><p>Ann says:<p>{text(30 + i, 60)}</div>" for i in range(3))
FIRST = BODY[: BODY.index("<p>A short")]
REST = BODY[BODY.index("<p>A short") :]

LAYOUTS = {
    "semantic": f"""<html><head><title>Site</title><script>var t = "</p>";</script></head><body>
        <header><h1>Site</h1>{OTHER}</header><nav>{MENU}</nav><!-- <p>old</p> --><main><article>
        <header><div>{TITLE}</div>by Someone</header>{BODY}<footer>{OTHER}</footer>
        <section><article>{OTHER}</article></section></article></main>
        <aside>{OTHER * 9}</aside><form><label>Name</label>{OTHER}</form><footer>{OTHER}""",
    "named": f"""<div class="cookie-notice">{OTHER}</div><div class="page has-sidebar">
        <div id=content>{TITLE}{BODY}<div class="shareBox">{OTHER}</div></div>
        <div id="comments">{COMMENTS * 5}</div><div class="sidebar">{OTHER}</div></div>""",
    "unnamed": f"""<div>{MENU}</div><div>{OTHER}</div><div>{TITLE}{BODY}</div>
        <div>{COMMENTS}</div><div><h3>About</h3>{OTHER}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}<td>{OTHER}<tr><td>&copy; 2024</table>",
    "title apart": f"<div class=a>{TITLE}</div><div class=b>{BODY}</div><div class=d>{OTHER}</div>",
    "a part per block": f"<div>{MENU}</div><div class=a>{TITLE}"
    + "".join(f"<div class=t>{block}</div>" for block in BLOCKS)
    + f"</div><div class=b>{OTHER}</div>",
    "line breaks": f"<div>{MENU}</div><div>{TITLE}{'<br><br>'.join(BLOCKS)}</div><div>2024</div>",
    "interrupted": f"<div>{TITLE}"
    + BODY.replace("<p>A short", f'<div class="ad">{OTHER}</div>{MENU}<p>A short')
    + f'<p style="display: none">{text(4, 9)}</p></div>',
    "wrapped in a form": f"<form><nav>{MENU}</nav><div>{TITLE}{BODY}</div></form>",
    "bare": f"{MENU}{TITLE}{BODY.replace('</p>', '')}{MENU}",
    "teasers": f"<article>{OTHER}</article><article>{TITLE}{BODY}</article><article>{OTHER}",
    "comments in the article": f"<article>{TITLE}{BODY}<section><h2>Comments (5)</h2>{COMMENTS}",
    "comments with a header": f"""<article>{TITLE}{BODY}
        <section><header><h2>Comments</h2></header>{COMMENTS}</section></article>""",
    "kicker": f"<article><header><h3>Opinion</h3>{TITLE}</header>{BODY}</article>",
    "comments run on": f"<div>{TITLE}<h4>2 comments</h4>{BODY}<h3>2 Comments</h3>{OTHER * 2}</div>",
    "comments as articles": f"<div>{TITLE}{BODY}</div>"
    + f"<article>{OTHER}</article>" * 3,
    "sections": f"""<section>{OTHER}</section><section>{TITLE}{BODY}</section>
        <section><h2>Kommentare</h2><h3>Reader</h3>{OTHER * 9}</section>""",
    "main": f"<div>{OTHER * 30}</div><main>{TITLE}{BODY}</main><div>{OTHER * 30}</div>",
    "main by role": f"<div>{OTHER * 30}</div><div role=main>{TITLE}{BODY}</div>",
    "header in main": f"<main><header>{TITLE}by Someone</header>{BODY}</main>",
    "header of an entry": f"<div><div class=entry-header>{TITLE}</div><div>{BODY}</div></div>",
    "further reading": f"<div>{TITLE}{BODY}<h3>Read on</h3>{MENU}</div>",
    "names run together": f"""<p class=cookiebar>{text(5, 200)}</p>{TITLE}{BODY}
        <ol class=commentlist><li>{OTHER}</ol><p class=sitefooter>{text(6, 20)}</p>""",
    **{
        f"a section on {topic}": f"<article>{TITLE}{FIRST}<section id={topic}>{REST}</section>"
        for topic in ("discussion", "related-work", "binary-search", "cookies")
    },
    **{
        f"a body named {name}": f"""<nav>{MENU}</nav>{TITLE}<div class="{name}">{BODY}</div>
            <div>{OTHER}</div><footer>{OTHER}</footer>"""
        for name in ("article-body ad-free", "content-sidebar-wrap")
    },
    "nothing but a misnamed body": f"<article>{TITLE}<div class=ad-free>{BODY}</div></article>",
    "a doubtful name within": f"""<article>{TITLE}{FIRST}<p>{BLOCKS[2]}</p>
        <div class=discussion>{BLOCKS[3]}</div><p>{BLOCKS[4]}</p></article>""",
    "a lead and a body": f"""<div><div>{TITLE}<div class=a>{FIRST}</div><div class=b>{REST}</div>
        <div>{COMMENTS}</div></div><div class=d>{OTHER}</div></div>""",
    "an article in another": f"<article><article>{TITLE}{BODY}</article></article>{OTHER}",
    "a body as an article": f"<article>{TITLE}<article>{BODY}</article></article>{OTHER}",
    "an unclosed menu": f"<body><nav>{MENU}<article>{TITLE}{BODY}</article>{OTHER}</body>",
    "unnamed furniture": f"<div>{COOKIE_NOTICE}{TITLE}{SHARE_LINKS}{BODY}{SHARE_LINKS}{REPLIES}{COOKIE_NOTICE}</div>",
    "unnamed furniture inside": f"<article>{TITLE}{SHARE_LINKS}{BODY}{SHARE_LINKS}{REPLIES}{COOKIE_NOTICE}</article>",
}


def test_density_regions_end_at_fully_blank_window():
    assert list(find_density_regions([0, 5, 0, 0, 90, 4, 0, 0, 0, 7], 3)) == [
        (range(1, 6), 94),
        (range(9, 10), 7),
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == ["A title", *BLOCKS]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<P title='a>b'> x &amp;lt;\n\t y&#233;&nbsp;z </P>", "x &lt; yé z"),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a>, 1 < 2 &lt;p&gt;",
            "unbroken link, 1 < 2 <p>",
        ),
        ("<p>one<p><a href=x>only a link</a><p><b>two<br>", "one\nonly a link\ntwo"),
        ("<p>kept<script>never closed", "kept"),
        ('<p>kept<a href="never closed', "kept"),
        (
            f"<div class=ad>{OTHER}</div><article><h1>Hi</h1></article><div>{OTHER}</div>",
            "Hi",
        ),
        (f"<nav>{MENU}</nav><footer>{OTHER}</footer>", ""),
        (
            "<div class=content-sidebar><article><h2>Hi</h2>there</article></div>",
            "Hi\nthere",
        ),
        ("<h1>Comments</h1><p class=commentary>on a law</p>", "Comments\non a law"),
        (
            "<article>Above<h1>Hi</h1>and more below</article>",
            "Above\nHi\nand more below",
        ),
        ("<p>one<h2>Comments</h2><p>first!<h2>Notes</h2><p>two", "one\nNotes\ntwo"),
        (
            "<pre><code>x = 1 <span class=hljs-comment># one</span></code></pre>",
            "x = 1 # one",
        ),
        ("<article><table><tr class=header><th>Year<tr><td>2024</table>", "Year\n2024"),
        ("<table><tr class=header><td>Site<tr><td>Text</table>", "Text"),
        ("<article><header><h2>Hi</h2>by Someone</header>there</article>", "Hi\nthere"),
        ("<article><h1>A</h1>b<section><header><h2>C</h2></header>d", "A\nb\nC\nd"),
        (
            "<article><h1>A</h1>b<header class=share-header><h3>Share</h3></header>",
            "A\nb",
        ),
        (
            '<p>It rose to <span class="share-price">$12</span> today',
            "It rose to $12 today",
        ),
        ('<p>Run <span class="ad">this</span> twice', "Run this twice"),
        (f"<form><div>{MENU}</div><div><h2>Hi</h2><p>there</div></form>", "Hi\nthere"),
        (
            "<p>Read<li>See <a>this one</a> or <a>that one</a>",
            "Read\nSee this one or that one",
        ),
        (f"<form><nav>{MENU}</nav><div>No heading</div></form>", "No heading"),
        (f"<nav>{MENU}<p>never closed", "never closed"),
    ],
)
def test_text_is_decoded_and_trimmed(page, expected):
    assert extract_main_text(page) == expected


def reference_line_blocks(page: str) -> str:
    """Extract the first high-density text region, treating only links and block breaks specially."""
    page = re.sub("<a .*?</a>", "", re.sub("</?div>", "\n" * 4, page))
    lines = re.sub("<.*?>", "", re.sub("</p>|</li>", "\n", page)).split("\n")
    densities = [len("".join(lines[i : i + 3])) for i in range(len(lines))]
    first_dense_index = next(i for i, density in enumerate(densities) if density >= 80)
    start = max(i for i in range(first_dense_index) if densities[i] == 0)
    return "\n".join(filter(None, lines[start : densities.index(0, first_dense_index)]))


@pytest.mark.parametrize("seed", range(20))
def test_uses_only_text_density_without_markup_hints(seed):
    rng = random.Random(seed)

    def make_section(depth: int, *word_counts: int) -> str:
        blocks = "".join(
            f"<p>{text(rng.randrange(10**6), count)}</p>" for count in word_counts
        )
        return "<div>" * depth + blocks + "</div>" * depth

    boilerplate = [
        f"<div>{MENU}</div>",
        make_section(2, 6),
        make_section(2, 2, 3),
        make_section(3, 1),
        f"<div>{MENU}</div>",
    ]
    article = make_section(1, *rng.sample([1, 2, 5, 9, 30, 45, 80], 5))
    page = "".join(rng.sample([*boilerplate, article], 6))
    assert all(line.weight == 1 for line in strip_markup(page))
    assert (
        extract_main_text(page)
        == reference_line_blocks(page)
        == extract_main_text(article)
    )


def test_respects_density_threshold_and_window_size():
    page = f"<div class=a>{BODY}</div>" + f"<div class=b>{text(8, 5)}</div>" * 30
    assert extract_main_text(page).split("\n") == BLOCKS
    assert extract_main_text(page, surge=1).split("\n") == [text(8, 5)] * 30
    assert text(10, 6) in extract_main_text(f"{BODY}{MENU}{BODY}", window=7)
    assert text(10, 6) not in extract_main_text(f"{BODY}{MENU}{BODY}")


@pytest.mark.parametrize(
    "opening", ["<div class=related>", "<div class=ad>", "<aside>"]
)
def test_high_text_density_overrides_markup_hints(opening):
    def make_page(word_count: int) -> str:
        closing = f"</{opening[1:-1].split()[0]}>"
        return f"<article>{TITLE}{FIRST}{opening}{text(9, word_count)}{closing}{REST}</article>"

    assert extract_main_text(make_page(12)).split("\n") == ["A title", *BLOCKS]
    assert extract_main_text(make_page(9000)).split("\n")[1:] == [
        *BLOCKS[:2],
        text(9, 9000),
        *BLOCKS[2:],
    ]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> <h1> <article> <td> < > & x =".split()
        )
    )
)
def test_handles_arbitrary_malformed_html(parts):
    assert isinstance(extract_main_text(" ".join(parts)), str)


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>x</i>", "<a ", '<a b="', "<!--", "<div>x</div>"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    start = time.process_time()
    extract_main_text(unit * 50_000)
    assert time.process_time() - start < 10


def test_extracts_text_for_every_row(spark):
    paragraphs = [text(i, 50) for i in range(4000)]
    pages = [
        (1, None),
        (None, ""),
        (2, "plain"),
        (2, "plain"),
        (3, "<p>".join(paragraphs)),
    ]
    pages_df = make_df(spark, "page_id long, html string", pages).selectExpr(
        "*", "7 AS text"
    )
    expected = [
        (1, ""),
        (None, ""),
        (2, "plain"),
        (2, "plain"),
        (3, "\n".join(paragraphs)),
    ]
    assert_same_rows(extract_text(pages_df).drop("html"), expected)
    assert extract_text(pages_df.limit(0)).collect() == []

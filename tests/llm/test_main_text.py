"""Tests for article text extraction. All pages, adverts and reader comments here are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.main_text import extract_article_text
from shoptrail.llm.page_trees import PageTree
from shoptrail.llm.queries import page_texts

FIRST_PARAGRAPH = "The harbour was quiet, the boats were in, and nobody on the long grey quay expected the weather to turn."
SECOND_PARAGRAPH = "By noon, however, the wind had risen, and the first heavy drops were drumming on the roofs of the sheds."
BOILERPLATE = (
    "Buy now, pay later, save more, and tell your friends, your family, and your neighbours about this offer. "
    * 4
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(
    f"<li><a href='/{n}'>Another long headline, with commas, about something else</a>"
    for n in range(9)
)
BODY_WITH_TITLE = f"<h1>Storm</h1>{BODY}"


def make_posts_html(byline):
    return f"<div class=q7>{byline}<p>{BOILERPLATE}</p></div>" * 12


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{BOILERPLATE}</nav><article>{BODY}</article><aside><p>{BOILERPLATE}</aside><footer>{BOILERPLATE}",
        f"<header><h1>Site</h1><p>{BOILERPLATE}</p></header><div>{BODY}</div><form><p>{BOILERPLATE}</p></form>",
        f"<div class='cookieBanner'>{BOILERPLATE}</div><div>{BODY}</div><div id=comments><div><p>{BOILERPLATE}</div></div>",
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>Imprint</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Imprint</table>",
        f"<div class='page has-sidebar'><div class=post>{BODY}</div><div class=sidebar><div><p>{BOILERPLATE}",
        f"<form id=everything><div class=menu>Home</div><div>{BODY}</div></form>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>{BOILERPLATE}</div><ul>{LINKS}</ul><p hidden>{BOILERPLATE}<p>{SECOND_PARAGRAPH}</article>",
        f"<title>{BOILERPLATE}</title><style>p{{}}</style><script>a = '</p><p>{BOILERPLATE}'</script><!-- <p>{BOILERPLATE} -->{BODY}",
        f"<div><div><div><p>{FIRST_PARAGRAPH}</div></div><div><a href=/>Home</a></div><div><div><p>{SECOND_PARAGRAPH}</div></div></div>",
        f"<div><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i></span><a href='/broken",
    ],
)
def test_extracts_article_without_boilerplate(page):
    assert extract_article_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_heading_and_paragraph_siblings_of_best_container():
    page = f"<div><h1>Storm</h1><p>{FIRST_PARAGRAPH}</p><div>{BODY * 9}</div><h2>More</h2><ul>{LINKS}</ul></div>"
    assert extract_article_text(page).split("\n") == [
        "Storm",
        FIRST_PARAGRAPH,
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 9,
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<article class='post comments-open'>{BODY_WITH_TITLE}</article><div>Imprint, terms, and privacy</div>",
        f"<div class=ad-free><main>{BODY_WITH_TITLE}</main><div class=ad>{BOILERPLATE}</div></div>",
        f"<div class=layout-sidebar-right><div>{BODY_WITH_TITLE}</div></div><div>Imprint, terms, and privacy</div>",
        f"<article><header class=entry-header><h1>Storm</h1></header><div class=entry>{BODY}</div></article>",
        f"<title>Storm | Site</title><div class=top-header><h1>Site</h1>{BOILERPLATE}</div><div>{BODY_WITH_TITLE}</div>",
        f"<title>Storm | Site</title><div class=post><header><h1>Storm</h1></header>{BODY}</div>",
        f"<div><a name=top>{BODY_WITH_TITLE}</div>",
        f"<section><header><h1>Site</h1>All the news</header><div>{BODY_WITH_TITLE}</div></section>",
        f"<div id=main><header><h1>Site</h1>All the news</header><div><h2>Storm</h2>{BODY}</div></div>",
        f"<title>Site: Storm</title><div id=main><header><h1>Site</h1></header><div><h2>Storm</h2>{BODY}</div></div>",
    ],
)
def test_extracts_article_despite_misleading_tags_and_attributes(page):
    assert extract_article_text(page) == f"Storm\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "rest",
    [
        f"<div>{make_posts_html('<b>ann</b> <time>Monday</time>')}</div>",
        f"<div>{make_posts_html('<div>ann wrote on 2024-03-01:</div>')}</div>",
        f"<div><h3>Have your say</h3><div>{make_posts_html('<a href=/ann>ann</a>')}</div></div>",
        f"<section><h2>12 Comments</h2><p>{BOILERPLATE}<p>{BOILERPLATE}</section>",
        make_posts_html("<cite>ann</cite>"),
    ],
)
def test_drops_reader_comments_without_class_or_id_hints(rest):
    assert (
        extract_article_text(f"<div><div class=x1>{BODY_WITH_TITLE}</div>{rest}</div>")
        == f"Storm\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_prefers_text_under_headline_to_longer_text_elsewhere():
    page = f"<div><div>{BODY_WITH_TITLE}</div><div>Print</div></div><div><div>About</div><div><p>{BOILERPLATE[:210]}</div></div>"
    assert extract_article_text(page) == f"Storm\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div><h1>Storm</h1><p>Brief.<ul>{f'<li>{FIRST_PARAGRAPH}' * 9}</ul><p>End.</div>",
        f"<div><h1>Storm</h1><p>Brief.<blockquote>{f'<p>{FIRST_PARAGRAPH}' * 9}</blockquote><p>End.</div>",
        f"<article><h1>Storm</h1><div><p>Brief.<div><div>{f'<p>{FIRST_PARAGRAPH}' * 9}</div></div></div><p>End.</article>",
        f"<div class=k><h1>Storm</h1><p>Brief.</div><div class=k>{f'<p>{FIRST_PARAGRAPH}' * 9}</div><div class=k>End.</div>",
        f"<h1>Storm</h1><ul><li>Brief.</ul><div class=k>{f'<p>{FIRST_PARAGRAPH}' * 9}</div><div class=k>End.</div>",
    ],
)
def test_keeps_short_article_blocks(page):
    assert extract_article_text(f"{page}<div>Imprint</div>").split("\n") == [
        "Storm",
        "Brief.",
        *[FIRST_PARAGRAPH] * 9,
        "End.",
    ]


def test_preserves_code_blocks_tables_and_dated_sections():
    sections = "".join(
        f"<section><h2>2024-03-0{day}</h2><p>{FIRST_PARAGRAPH}</section>"
        for day in (1, 2, 3)
    )
    rows = "".join(
        f"<tr><td><a href=/boats>Boat {number}</a><td>lost in the storm"
        for number in (1, 2, 3)
    )
    page = f"<article><pre>x = 1 <span class=comment># one</span></pre>{sections}<table>{rows}</table></article>"
    expected = [
        "x = 1 # one",
        *(f"2024-03-0{day}\n{FIRST_PARAGRAPH}" for day in (1, 2, 3)),
    ]
    assert extract_article_text(page) == "\n".join(
        [*expected, *(f"Boat {number}\nlost in the storm" for number in (1, 2, 3))]
    )


def test_drops_heading_before_link_list_but_not_before_advert():
    page = f"<article><h2>Storm</h2><div class=ad>{BOILERPLATE}</div>{BODY}<h2>More</h2><ul>{LINKS}</ul></article>"
    assert extract_article_text(page) == f"Storm\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_decodes_entities_and_normalises_whitespace_in_every_block():
    page = """<div class=ad>An advert, longer than all the rest</div><article><header><h1> A &amp; B </h1></header>
        <p>caf&eacute;&nbsp;&#x41;<b>B</b>\n c<br>d &amp;lt;</p><p></p>loose<ul><li>one<li><a href=/>t</a>wo too</ul>
        <blockquote><p>So, so, so, so, so, so, so, so, so, so, so, so.</blockquote></article>"""
    assert (
        extract_article_text(page)
        == f"A & B\ncafé AB c d &lt;\nloose\none\ntwo too\nSo{', so' * 11}."
    )


def test_selects_first_container_on_tie():
    assert (
        extract_article_text(
            "<article><p>one</article><div>-</div><article><p>two</article>"
        )
        == "one"
    )


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<li><i>", "<b>x<hr>"])
def test_parses_deeply_nested_html_without_truncation(opening):
    assert extract_article_text(opening * 30_000 + BODY).endswith(SECOND_PARAGRAPH)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< </ > /> <! <![ <? -- & # ; = ' p li a td nav div class script x".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_normalised_lines_without_raising(parts):
    text = extract_article_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


TAGS = st.sampled_from(
    "div p h1 h2 ul li table tr td article main header section form time".split()
    + ["a href=/"]
)
ATTRIBUTES = st.sampled_from(
    ["", "", " class=ad", " class=menu", " class=post", " class=header", " role=main"]
)
WORDS = st.sampled_from([FIRST_PARAGRAPH, "x", "Comments"])


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.builds("<{}{}>".format, TAGS, ATTRIBUTES) | TAGS.map("</{}>".format) | WORDS,
        min_size=8,
    )
)
def test_output_is_subsequence_of_page_blocks(parts):
    page = "".join(parts)
    blocks = (block.text for block in PageTree(page).blocks)
    assert all(line in blocks for line in extract_article_text(page).splitlines())


def test_page_texts_handles_edge_case_pages(spark, tmp_path):
    htmls = [BODY, BODY, None, "", "<nav>Home</nav>", "no markup 😀", BODY * 5000]
    pages = pa.table(
        {
            "page_id": [1, 1, None, 3, 4, 5, 6],
            "url": ["u", "u", *[None] * 5],
            "html": htmls,
            "text": range(7),
        }
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    article = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    expected = [
        article,
        article,
        "",
        "",
        "",
        "no markup 😀",
        "\n".join([article] * 5000),
    ]
    assert [row[2:] for row in page_texts(spark, str(tmp_path)).collect()] == [
        (text, len(text)) for text in expected
    ]

"""Test that article extraction recovers the exact text from synthetic site templates."""

import html
import json
import re

import pytest

from tests.llm.support import assert_input_preserved, prose, with_clashing_columns
from tests.support import read_arrow
from treewright.llm import jobs
from treewright.llm.html_pages import parse_page
from treewright.llm.html_templates import infer_templates, extract_articles
from treewright.llm.tables import SCHEMAS
from treewright.sources.tables import create_small_dataframe

# This layout has no semantic hints, and its boilerplate is longer than any article.
OPAQUE_CLASS_LAYOUT = (
    "<div class=a><ul><li><a href=/>Home</a><li><a href=/x>{noise}</a></ul></div><div class=b><p>"
    + prose("terms", 400)
    + "</div><div class=c><h1>{title}</h1><div class='d post-10{no}'><div class=e>Read on below</div>{paragraphs}"
    "<p>Thanks for reading.</p></div><div class=f>{comments}</div></div><div class=g>{noise}</div>"
)
SEMANTIC_LAYOUT = (
    "<!DOCTYPE html><title>{title}</title><body class='has-sidebar'><form><header><h1>Site</h1></header>"
    "<div id='cookie-notice'>{noise}</div><div class='sidebar-layout'><main><article><header><h1>{title}</h1></header>"
    "<div class='ad'>{noise}</div>{paragraphs}<form><p>{noise}</p></form><section id=comments>{comments}</section>"
    "<script>if (a < b) write('</p>')</script></article></main><aside>{noise}</aside></div>"
    "<footer>{noise}</footer></form>"
)
TABLE_LAYOUT = "<table><tr><td><a href='a>b'>{noise}</a><td><h1>{title}</h1>{paragraphs}<td>Open daily</table>"
CLASSLESS_LAYOUT = (
    "<div><p>{noise}</div><div><h1>{title}</h1><p hidden>{noise}{paragraphs}<div><a>{noise}</a></div></div>"
    "<div>{comments}</div>"
)


def generate_site(host, layout, page_numbers):
    """Yield (url, html, article) rows. Every third article ends with the same line."""
    for page_no in page_numbers:
        title, lines = prose(f"title {page_no}", 5), prose(
            page_no, 30 + 15 * (page_no % 4)
        ).split("\n")
        lines += ["All rights <&> wrongs reserved."] * (page_no % 3 == 0)
        fragments = {
            "paragraphs": "".join(
                f"<p>\n <b>{html.escape(line).replace(' ', '</b>  ', 1)}"
                for line in lines
            ),
            "comments": "".join(
                f"<div class=h><p>{prose((page_no, i), 20)}</p></div>"
                for i in range(page_no % 7)
            ),
        }
        markup = layout.format(
            no=page_no, title=title, noise=prose(f"noise {page_no}", 6), **fragments
        )
        yield f"https://{host}/{page_no}", markup, "\n".join([title, *lines])


def create_pages_df(spark, rows):
    return create_small_dataframe(
        spark,
        [(i or None, url, markup) for i, (url, markup, _) in enumerate(rows)],
        SCHEMAS["pages"],
    )


def test_extracts_articles_from_all_layouts(spark):
    rows = [
        *generate_site("a.example", OPAQUE_CLASS_LAYOUT, range(24)),
        *generate_site("b.example", SEMANTIC_LAYOUT, range(9)),
    ]
    rows += [
        *generate_site("both.example", TABLE_LAYOUT, range(10)),
        *generate_site("both.example", OPAQUE_CLASS_LAYOUT, range(10, 30)),
    ]
    rows += [
        *generate_site("alone.example", SEMANTIC_LAYOUT, [6]),
        *generate_site("copies.example", SEMANTIC_LAYOUT, [5] * 12),
    ]
    rows += generate_site("nameless.example", CLASSLESS_LAYOUT, range(12))
    actual = extract_articles(create_pages_df(spark, rows)).collect()
    assert sorted((row.url, row.text, row.n_chars) for row in actual) == sorted(
        (u, t, len(t)) for u, _, t in rows
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    ((_, markup, text),) = generate_site("any.example", SEMANTIC_LAYOUT, [7])

    def with_suffix(host, page_no, tag, suffix):
        return (
            f"https://{host}/{page_no}",
            markup.replace("</article>", f"<{tag}>{suffix}</article>"),
            f"{text}\n{suffix}",
        )

    rows = [with_suffix("edits.example", i, "p", f"Edition {i}") for i in range(12)]
    rows += [
        with_suffix("b.example", i, "blockquote", "Only this article quotes")
        for i in range(20, 32)
    ]
    rows += generate_site("b.example", SEMANTIC_LAYOUT, range(6))
    actual = (
        extract_articles(create_pages_df(spark, rows)).select("url", "text").collect()
    )
    assert sorted(actual) == sorted((url, text) for url, _, text in rows)


def test_infers_template_for_rare_layout_on_large_host(spark):
    wrappers = "<div class=wrap>" * 6
    terms = f"<div class=b><p>{prose('terms', 400)}</div>"
    rows = [
        *generate_site("both.example", TABLE_LAYOUT, range(30, 480)),
        *generate_site("both.example", OPAQUE_CLASS_LAYOUT, range(10, 30)),
    ]
    rows += generate_site("deep.example", wrappers + TABLE_LAYOUT, range(30, 480))
    rows += generate_site("deep.example", wrappers + OPAQUE_CLASS_LAYOUT, range(10, 30))
    rows += [
        *generate_site("extra.example", TABLE_LAYOUT, range(3, 100)),
        *generate_site("extra.example", terms + TABLE_LAYOUT, range(3)),
    ]
    actual = (
        extract_articles(create_pages_df(spark, rows)).select("url", "text").collect()
    )
    assert sorted(actual) == sorted((url, text) for url, _, text in rows)


def test_few_duplicates_with_unique_elements_are_not_treated_as_layout(spark):
    def generate_unique_class_page(page_no):
        return generate_site(
            "named.example",
            OPAQUE_CLASS_LAYOUT.replace("class=c", f"class=story{page_no}x"),
            [page_no],
        )

    rows = [
        *generate_site("boxed.example", OPAQUE_CLASS_LAYOUT, range(100)),
        *(row for i in range(100) for row in generate_unique_class_page(i)),
    ]
    infobox_layout = OPAQUE_CLASS_LAYOUT.replace(
        "{paragraphs}", "{paragraphs}<div class=facts>Only this article has a box</div>"
    )
    originals = [
        *generate_site("boxed.example", infobox_layout, [105]),
        *generate_site("named.example", "<div class=g>{noise}</div>", [105]),
    ]
    rows += [(f"{originals[0][0]}?{i}", originals[0][1], None) for i in range(3)]
    story = "<div class=copied><p>All of a copied story, which is a good deal longer than what stands beside it</div>"
    rows += [
        (f"{originals[1][0]}?{i}", story + originals[1][1], None) for i in range(3)
    ]
    actual = {
        row.text
        for row in extract_articles(create_pages_df(spark, rows)).collect()
        if "?" in row.url
    }
    assert actual == {
        f"{originals[0][2]}\nOnly this article has a box",
        re.sub("<[^>]*>", "", story),
    }


def test_inferred_template_matches_boilerplate_exactly(spark):
    rows = list(generate_site("a.example", OPAQUE_CLASS_LAYOUT, range(24)))
    fixed_tokens = json.loads(
        infer_templates(create_pages_df(spark, rows)).first().template
    )["fixed"]
    boilerplate = [
        block.text for block in parse_page(rows[0][1])[1] if block.token in fixed_tokens
    ]
    assert boilerplate == [
        "Home",
        " ".join(prose("terms", 400).split()),
        "Read on below",
        "Thanks for reading.",
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("a &amp;lt; b&#x21;&nbsp;&eacute; 1 < 2", ["a &lt; b! é 1 < 2"]),
        ("<P>one<BR/>tw<i>o</I><!-- <p>hidden --><p>three", ["one", "two", "three"]),
        ("</div></p>kept<style>p {}</style><script>never closed", ["kept"]),
        ("<svg/>shown<svg><text>hidden</text></svg><a title='cut", ["shown"]),
        ("<div>" * 50_000 + "deep" + "</p>" * 5_000, ["deep"]),
        ("<a b='" * 50_000, []),
        ("&#" + "9" * 5_000 + ";", ["�"]),
    ],
    ids=["references", "blocks", "unclosed", "graphics", "deep", "quotes", "number"],
)
def test_parses_malformed_html_like_a_browser(markup, blocks):
    assert [block.text for block in parse_page(markup)[1]] == blocks


def test_job_returns_article_element_text(spark, data_dir):
    html_by_id = {
        row["page_id"]: row["html"] for row in read_arrow(data_dir, "pages").to_pylist()
    }
    for row in jobs.page_articles(spark, data_dir).collect():
        blocks = re.split(
            "<[^>]*>",
            re.search(
                "<article>(.*)</article>", html_by_id.pop(row.page_id), re.DOTALL
            )[1],
        )
        assert row.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
    assert not html_by_id


def test_edge_case_rows_without_broadcast(spark, no_broadcasts):
    long_text, (regular_page, *other_pages) = prose("long", 60_000), generate_site(
        "a.example", SEMANTIC_LAYOUT, range(6)
    )
    rows = [
        ("https://a.example/null", None, ""),
        ("https://a.example/empty", "", ""),
        ("https://a.example/bare", "<nav>Home</nav><footer>Bye</footer>", ""),
        (
            "https://a.example/long",
            "<article><p>" + long_text.replace("\n", "<p>"),
            long_text,
        ),
        ("no host", "<div id=a>first</div><div id=b>equal</div>", "first"),
        ("", "just  text", "just text"),
        (None, *regular_page[1:]),
        *[regular_page] * 2,
        *other_pages,
    ]
    pages = with_clashing_columns(create_pages_df(spark, rows))
    expected = {url: text for url, _, text in rows}
    for row in assert_input_preserved(
        pages, extract_articles(pages), "text", "n_chars"
    ):
        assert row.text == expected[row.url]


def test_empty_table(spark):
    assert extract_articles(create_pages_df(spark, [])).collect() == []

"""Tests for extracting complete article text and removing boilerplate. All pages are synthetic."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import get_executed_plan, prose, table, with_conflicting_columns
from tillhouse.llm.html_blocks import split_blocks
from tillhouse.llm.main_text import extract_main_text, classify_blocks
from tillhouse.llm.queries import page_texts

FIRST = prose(1)
SECOND = prose(2)
OTHER = prose(3)
NAV_LINKS_HTML = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>The news of the day</a></ul>"
)


def make_pages_df(spark, pages: list):
    return table(spark, enumerate(pages), "page_id long, html string")


def extract_lines(spark, *pages: str | None) -> list[list[str]]:
    return [
        row.text.split("\n")
        for row in sorted(extract_main_text(make_pages_df(spark, pages)).collect())
    ]


def test_removes_marked_boilerplate_even_when_it_contains_prose(spark):
    boilerplate = [
        f"<{tag}><p>{OTHER}</p></{tag}>"
        for tag in ("header", "nav", "aside", "form", "footer", "noscript")
    ]
    boilerplate += [
        f"<div {attribute}><p>{OTHER}</div>"
        for attribute in ("class='x ad'", "id=cookieNotice", "role=dialog", "hidden")
    ]
    boilerplate += [f"<section><h3>12 Comments</h3><div><p>{OTHER}</p></div></section>"]
    boilerplate += ["<script>a='</p>b'</script><!--c-->"]
    body = f"<h1>Title</h1><p>{FIRST}</p>{''.join(boilerplate)}<p>{SECOND}</p>"
    templates = [
        "{}",
        "<body class='has-sidebar menu'><main>{}</main>",
        f"<p>{OTHER}<article>{{}}</article><p>{OTHER}",
    ]
    assert (
        extract_lines(spark, *(template.format(body) for template in templates))
        == [["Title", FIRST, SECOND]] * 3
    )


def test_keeps_content_inside_page_level_form_or_layout_wrapper(spark):
    article = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
    pages = [
        f"<form id=page><nav>{NAV_LINKS_HTML}</nav><div>{article}</div><footer>{OTHER}</footer></form>",
        f"<div class=content-sidebar-wrap><div>{article}</div><div class=sidebar><p>{OTHER}</div></div>",
        f"<form><article>{article}<form><p>{OTHER}</p></form></article></form>",
        f"<article class='post comments-open'>{article}<div class=comment-list><p>{OTHER}</div></article>",
    ]
    assert extract_lines(spark, *pages) == [["Title", FIRST, SECOND]] * len(pages)


def test_boilerplate_with_own_headline_is_not_treated_as_page_wrapper(spark):
    boilerplate = f"<h1>Site</h1><nav>{NAV_LINKS_HTML}</nav><p>{OTHER}</p>"
    boilerplate_pages = [
        f"<form><h1>Sign in</h1><p>{OTHER}</p><button>Go</button></form>"
    ]
    boilerplate_pages += [
        f"<div class={class_name}>{boilerplate}</div>"
        for class_name in ("site-header", "sidebar")
    ]
    page_with_sidebar = f"<div class=left-sidebar>{boilerplate * 3}</div><article><p>{FIRST}</p></article>"
    assert extract_lines(spark, *boilerplate_pages, page_with_sidebar) == [[""]] * len(
        boilerplate_pages
    ) + [[FIRST]]


def test_unmarked_short_blocks_inherit_label_from_nearest_classified_neighbours(spark):
    keywords = FIRST.replace(" ", "x ")
    page = f"""<div><p>Welcome!</p>{NAV_LINKS_HTML}<p>Log in</p></div>
        <div><h2>Headline</h2><p>{FIRST}</p><div>Between.</div><p>{SECOND}</p><p>The end.</p></div>
        <div><h4>More</h4>{NAV_LINKS_HTML}<p>{keywords}</p><p>© Nobody</p></div>"""
    pages_df = make_pages_df(spark, [page])
    labels_by_text = {
        block.text: block[1:]
        for block in pages_df.select(classify_blocks(pages_df)).first()[0]
    }
    assert labels_by_text["Between."] == ("short", "good") and labels_by_text[
        "Log in"
    ] == ("short", "bad")
    assert labels_by_text[keywords] == labels_by_text["Home"] == ("bad", "bad")
    assert extract_lines(spark, page) == [
        ["Headline", FIRST, "Between.", SECOND, "The end."]
    ]


def test_keeps_unmarked_article_with_short_paragraphs(spark):
    paragraphs = [prose(seed)[:100].strip() for seed in range(4)]
    assert extract_lines(
        spark, f"{NAV_LINKS_HTML}<div><p>{'<p>'.join(paragraphs)}</div>{NAV_LINKS_HTML}"
    ) == [paragraphs]


def test_marked_article_keeps_short_and_non_prose_blocks_but_drops_link_lists(spark):
    page = f"""<article><header><h1>A &amp; B</h1><p>By Nobody</p></header><p><b>un</b>broken&nbsp;&#x1F600;<br>
        line<p>See <a href=/x>this</a> for more.<table><tr><td>1<td>2</table><h3>Read next</h3>{NAV_LINKS_HTML}</article>"""
    assert extract_lines(spark, page) == [
        ["A & B", "unbroken 😀 line", "See this for more.", "1", "2"]
    ]


def test_removes_unmarked_prose_outside_headline_container(spark):
    article = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
    aside = OTHER[:160]
    comments = f"<div class=k4><div class=k5><b>Nobody</b><p>{aside}</p></div></div>"
    pages = [
        f"<div class=k1><p>{aside}</p></div><div class=k2><div class=k3>{article}</div>{comments}</div>",
        f"<h1>Site</h1>{NAV_LINKS_HTML}<table><tr><td class=k1>{aside}<td class=k2>{article}<td class=k3>{aside}</table>",
        f"<main><div><div><h1>Title</h1></div><div><p>{FIRST}<p>{SECOND}</div></div>{comments}</main>",
    ]
    assert extract_lines(spark, *pages) == [["Title", FIRST, SECOND]] * len(pages)


def test_keeps_full_article_that_extends_beyond_headline_container(spark):
    article = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
    pages = [
        f"<div class=part>{article}</div>{NAV_LINKS_HTML}<div class=part><p>{OTHER}</p></div>",
        f"<div class=row><div class=cell>{article}</div></div><div class=row><div class=cell>{OTHER}</div></div>",
        f"<div class=lead>{article}</div><p>{OTHER}</p>",
        f"<div class=lead><h1>Title</h1><p>{FIRST}</p></div><div class=rest><p>{SECOND}<p>{OTHER}</div>",
    ]
    multi_chapter_page = (
        f"<div class=one><h1>One</h1><p>{OTHER}</p></div><div class=two>{article}</div>"
    )
    expected = [["Title", FIRST, SECOND, OTHER]] * len(pages) + [
        ["One", OTHER, "Title", FIRST, SECOND]
    ]
    assert extract_lines(spark, *pages, multi_chapter_page) == expected


def test_keeps_article_continuation_in_sibling_with_different_class(spark):
    lead = f"<div class=lead><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div>"
    pages = [
        f"{lead}<div class=rest><p>{OTHER}</p></div>",
        f"<main>{lead}<section><div class=rest><p>{OTHER}</p></div></section></main>",
        f"{lead}<div class=rest><h2>Later</h2><p>{OTHER}<p>The end.</div><div><p>© Nobody</p></div>{NAV_LINKS_HTML}",
    ]
    endings = [[OTHER], [OTHER], ["Later", OTHER, "The end."]]
    assert extract_lines(spark, *pages) == [
        ["Title", FIRST, SECOND, *ending] for ending in endings
    ]


def test_class_and_id_on_headings_and_in_code_do_not_mark_boilerplate(spark):
    page = f"""<main><header><h1 class=page-header>Title</h1></header><p>{FIRST}</p><h2 id=related-work>Before</h2>
        <pre>x = 1 <span class=comment># one</span></pre><h2><span id=Social_life>After</span></h2><p>{SECOND}</p>
        <h3 class=widget-title>Elsewhere</h3></main>"""
    assert extract_lines(spark, page) == [
        ["Title", FIRST, "Before", "x = 1 # one", "After", SECOND]
    ]


def test_code_and_short_sentences_without_stop_words_inherit_neighbour_labels(spark):
    sentence = " ".join(["Bakelo"] * 14)
    code = " ".join(["total += 1;"] * 30)
    page = f"<p>{sentence}</p>{NAV_LINKS_HTML}<div><h1>{sentence}</h1><p>{FIRST}<pre>{code}</pre><p>{SECOND}<p>{sentence}</div>"
    assert extract_lines(spark, page) == [[sentence, FIRST, code, SECOND, sentence]]


def test_handles_edge_case_pages(spark):
    long_page = f"<article>{'<p>Short.' * 20_000}"
    texts = extract_lines(
        spark,
        None,
        "",
        NAV_LINKS_HTML,
        "<![if x]><<</",
        FIRST,
        "<div>" * 5000 + FIRST,
        long_page,
    )
    assert texts == [[""]] * 4 + [[FIRST]] * 2 + [["Short."] * 20_000]


def test_preserves_other_columns_and_duplicate_rows(spark):
    pages_df = with_conflicting_columns(
        table(
            spark, [(None, FIRST, "old")] * 2, "page_id long, html string, text string"
        )
    )
    assert (
        extract_main_text(pages_df).select("page_id", "text", "row").collect()
        == [(None, FIRST, "mine")] * 2
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <a> </a> <h2> Comments <td/> <div </div> <![ <!-- &#9; & > x".split()
        )
    )
)
def test_parser_handles_malformed_html(fragments):
    (blocks,) = split_blocks(pa.array(["".join(fragments)])).to_pylist()
    assert all(block["text"] and 0 <= block["link_density"] <= 1 for block in blocks)


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([FIRST, *"<h1>x </h1> <p> <b> </b> <div> </div> <td>".split()]),
        min_size=12,
    )
)
def test_headline_container_search_never_drops_all_blocks(fragments):
    (blocks,) = split_blocks(pa.array([" ".join(fragments)])).to_pylist()
    assert bool(blocks) == (FIRST in fragments or "<h1>x" in fragments)


def test_oversized_numeric_character_reference_becomes_replacement_character():
    assert (
        split_blocks(pa.array([f"a&#{'9' * 5000};b"])).to_pylist()[0][0]["text"]
        == "a\ufffdb"
    )


def test_query_extracts_each_article_without_shuffle(spark, medium_data):
    expected = []
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = page_texts(spark, medium_data)
    assert sorted(result_df.collect()) == sorted(expected)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )

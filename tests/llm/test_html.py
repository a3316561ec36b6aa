import html
import re
import time

import numpy as np
import pytest

from panelcast.llm import jobs
from panelcast.llm.html import dom, layouts, training
from panelcast.llm.html.extraction import decode, extract_text, extract_main_texts
from panelcast.llm.html.features import Forest
from panelcast.llm.html.model import NodeClassifier
from panelcast.sources.tables import read_table
from tests.llm.corpus import create_pages_df, prose
from tests.support import assert_same_rows

# Handwritten synthetic pages, independent of the generator used to train the bundled model.
ARTICLE_LINES = [
    "Harbour bridge reopens",
    f"The bridge opened again on Monday, {prose(1, 60)}.",
    "What changes",
    f"Cyclists & walkers get a lane, {prose(2, 45)}.",
    "Tolls stay the same.",
]
TITLE_HTML = f"<h1>{ARTICLE_LINES[0]}</h1>"
FIRST_PARAGRAPH_HTML = (
    f"<p>{ARTICLE_LINES[1].replace('Monday', '<a href=/m>Mon<i>day</i></a>')}</p>"
)
REMAINING_BODY_HTML = f"<h2>{ARTICLE_LINES[2]}</h2><p>{html.escape(ARTICLE_LINES[3])}<p>\n  {ARTICLE_LINES[4]}</p>"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6)) + "</ul>"
)
COMMENT_HTML = f"<p>I crossed it every day for years, {prose(3, 70)}.</p>"
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Daily</a></h1><nav>{NAV_LINKS_HTML}</nav></header>
        <main><article><header>{TITLE_HTML}</header>{FIRST_PARAGRAPH_HTML}<aside>{COMMENT_HTML}</aside>{REMAINING_BODY_HTML}</article>
        <section id=comments><h2>Comments</h2>{f"<article><b>Ann</b>{COMMENT_HTML}</article>" * 9}
        </section></main><footer><p>&copy; Daily. All rights reserved.</p></footer>""",
    "classes": f"""<div class=cookie-banner><p>We use cookies to improve this site.</p>
        <button>Accept</button></div><div id=topMenu>{NAV_LINKS_HTML}</div><div class="page has-sidebar">
        <div class=post>{TITLE_HTML}<div class=entry-content>{FIRST_PARAGRAPH_HTML}<div class=ad>Buy boats today.</div>
        {REMAINING_BODY_HTML}</div><div class=comments><div class=comment>{COMMENT_HTML}</div></div></div>
        <div class=sidebar><h3>About us</h3>{COMMENT_HTML}{NAV_LINKS_HTML}</div></div>
        <form><p>Get our letter every week.</p><label>Mail<input></label></form>""",
    "bare": f"<div>{NAV_LINKS_HTML}</div><div><div>{TITLE_HTML}{FIRST_PARAGRAPH_HTML}{REMAINING_BODY_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div>"
    "</div><div>&copy; Daily <a href=/i>Imprint</a></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{TITLE_HTML}{FIRST_PARAGRAPH_HTML}{REMAINING_BODY_HTML}</table><center><a href=/>Home</a>",
    "form": f"<form><div id=nav>{NAV_LINKS_HTML}</div><div id=content>{TITLE_HTML}{FIRST_PARAGRAPH_HTML}{REMAINING_BODY_HTML}</div></form>",
    "page table": f"<table><tr><td colspan=2>The Daily<tr><td>{NAV_LINKS_HTML}<td>{TITLE_HTML}{FIRST_PARAGRAPH_HTML}{REMAINING_BODY_HTML}"
    "<tr><td colspan=2>&copy; Daily, Harbour Street</table>",
    "instalments": f"<nav>{NAV_LINKS_HTML}</nav><div class=text>{TITLE_HTML}{FIRST_PARAGRAPH_HTML}</div><div class=promo>Buy "
    f"boats today.</div><div class=text>{REMAINING_BODY_HTML}</div><footer>Daily</footer>",
    "custom elements": f"<site-nav>{NAV_LINKS_HTML}</site-nav><article>{TITLE_HTML}{FIRST_PARAGRAPH_HTML}<ins class=advert>Buy "
    f"boats today.</ins>{REMAINING_BODY_HTML}</article><reader-comments>{COMMENT_HTML}</reader-comments>",
    "fragment": TITLE_HTML + FIRST_PARAGRAPH_HTML + REMAINING_BODY_HTML,
}


def extract_text_nodes(page: str) -> list[str]:
    return [node.text for node in dom.parse(page) if node.text]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>a <B>b</B>c<BR>d&nbsp;\n e &lt;p&gt; &#233;&amp;amp;",
            ["a bc", "d e <p> é&amp;"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<p title='a>b'>1 < 2</p><p hidden>x<p style='display: none'>y<p>z",
            ["1 < 2", "z"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul></div>e<a href='",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<b><p>a</b>b</p><select><option>x</select><svg><path/><text>y</svg>c",
            ["ab", "c"],
        ),
        ("&#" + "9" * 5000 + ";a<!-- never closed", ["�a"]),
    ],
    ids=range(6),
)
def test_extracts_visible_text_from_malformed_html(page, expected):
    assert extract_text_nodes(page) == expected


def test_trailing_slash_in_unquoted_url_does_not_self_close_tag():
    page = (
        "<a href=/news/>News</a><a id='x'/>!<iframe src=/ad/>no frames</iframe><svg/>?"
    )
    assert [(n.text, n.link_chars) for n in dom.parse(page) if n.text] == [
        ("News!?", 4)
    ]


def test_inline_element_names_propagate_to_fully_wrapped_text_and_nested_blocks():
    nodes = dom.parse(
        "<b class=x>A</b>b<hr><ins class=ad>c</ins> <ad-slot><p id=y>d</p></ad-slot>"
    )
    actual = [(node.text, nodes[node.parent].names) for node in nodes if node.text]
    assert actual == [("Ab", ""), ("c", "ad"), ("d", "y ad-slot")]


def test_adversarial_html_is_processed_in_linear_time():
    start = time.process_time()
    pages = [
        snippet * 20_000
        for snippet in ("<div>x", "<a b='", "<!--", "<", "<b></i>", '<a b="x')
    ]
    assert len(extract_text_nodes(pages[0])) == 20_000
    assert len(extract_main_texts(pages, NodeClassifier.bundled())) == len(pages)
    assert time.process_time() - start < 20


def test_decode_excludes_descendants_of_dropped_nodes():
    forest = Forest(
        [dom.parse("<div><p>aaaa</p><p>bbbb</p></div><div><p>cccc</p></div>")]
    )
    # Scores in order: the root, a weakly negative block with two strongly positive paragraphs,
    # and a strongly negative block with a weakly positive paragraph.
    log_odds = np.array([1.0, -1, 5, 5, -5, -5, -9, 1, 1])
    assert decode(forest, log_odds).tolist() == [True] * 4 + [False] * 5


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(layout):
    assert (
        extract_main_texts([LAYOUTS[layout]], NodeClassifier.bundled())[0].split("\n")
        == ARTICLE_LINES
    )


def compute_word_accuracy(classifier: NodeClassifier) -> float:
    """Return the length-weighted Jaccard index of extracted and labeled text on held-out pages."""
    holdout_pages = [layouts.make_page(seed) for seed in range(10**6, 10**6 + 150)]
    intersection_chars = union_chars = 0
    for page, text in zip(holdout_pages, extract_main_texts(holdout_pages, classifier)):
        labeled_lines = {
            node.text for node in dom.parse(page, dom.MARKER) if node.marked
        }
        intersection_chars += sum(
            map(len, labeled_lines.intersection(text.split("\n")))
        )
        union_chars += sum(map(len, labeled_lines.union(text.split("\n"))))
    return intersection_chars / union_chars


def test_bundled_and_retrained_models_are_accurate_on_holdout_pages(spark, tmp_path):
    assert compute_word_accuracy(NodeClassifier.bundled()) > 0.95
    training.train(layouts.generate_pages(spark, 200), 4, 5).save(
        spark, str(tmp_path / "trees")
    )
    assert (
        compute_word_accuracy(NodeClassifier.load(spark, str(tmp_path / "trees"))) > 0.8
    )


def test_extract_text_handles_edge_case_pages(spark):
    paragraphs = [f"{prose(n, 40)}." for n in range(3000)]
    rows = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        *[(None, "u", LAYOUTS["bare"], "\n".join(ARTICLE_LINES))] * 2,
        (
            4,
            "u",
            f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}",
            "\n".join(paragraphs),
        ),
    ]
    result_df = extract_text(create_pages_df(spark, [row[:3] for row in rows]))
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )
    assert extract_text(create_pages_df(spark, [])).count() == 0


def test_job_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page_id, url, page in read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.main_texts(spark, data_dir), expected)

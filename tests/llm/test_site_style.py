"""Tests for main text extraction. All sites, pages and reader comments are synthetic test data."""

from airstrata.llm.corpus import PAGES_SCHEMA
from airstrata.llm.site_style import extract_main_text
from airstrata.operators.lookups import BROADCAST_LIMIT_SETTING
from tests.builders import frame
from tests.llm.builders import random_text, sorted_rows, with_conflicting_columns


def pages(spark, rows):
    return frame(
        spark,
        [dict(zip(("page_id", "url", "html"), row)) for row in rows],
        PAGES_SCHEMA,
    )


def extract_texts(spark, urls_and_html):
    extracted_df = extract_main_text(
        pages(spark, [(i, *page) for i, page in enumerate(urls_and_html)])
    )
    return [row.text for row in sorted(extracted_df.collect())]


def non_semantic_html(body):
    return f"<body><div>Welcome to the site</div><div><p>{body}</p><div>Tell a friend</div></div><div>Imprint</div>"


def test_entropy_detects_boilerplate_without_semantic_markup(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, 0)
    bodies = [random_text(0 if i % 3 == 0 else i, 20) for i in range(30)]
    site_pages = [
        (f"https://user@Site.example:80/{i}", non_semantic_html(body))
        for i, body in enumerate(bodies)
    ]
    *site_texts, single_page_text = extract_texts(
        spark, [*site_pages, ("https://other.example/", non_semantic_html("Alone"))]
    )
    assert site_texts == bodies
    assert single_page_text == "Welcome to the site\nAlone\nTell a friend\nImprint"


def test_keeps_shared_paragraph_and_removes_boilerplate_block(spark):
    html = "<article><h1>{0}</h1><p>{0} on</p><p>Common line</p><div>Standing box</div></article>"
    texts = extract_texts(
        spark,
        [("http://a.example/", html.format(random_text(i, 9))) for i in range(12)],
    )
    assert texts == [
        f"{random_text(i, 9)}\n{random_text(i, 9)} on\nCommon line" for i in range(12)
    ]


def test_keeps_article_when_all_site_pages_are_duplicates(spark):
    assert (
        extract_texts(
            spark,
            [("http://a.example/", "<nav>Menu</nav><main><p>Same</p></main>")] * 9,
        )
        == ["Same"] * 9
    )


def test_keeps_elements_unique_to_a_heavily_duplicated_article(spark):
    duplicate_template = "<div class=ad>Offer {}</div><article><p>Popular</p><ul><li>Its list</ul></article>"
    site_pages = [duplicate_template.format(i) for i in range(10)] + [
        f"<article>{random_text(i, 9)}</article>" for i in range(20)
    ]
    assert (
        extract_texts(spark, [("http://a.example/", html) for html in site_pages])[:10]
        == ["Popular\nIts list"] * 10
    )


def test_extracts_standalone_pages_using_markup(spark):
    cases = {
        """<title>T</title><script>x="</p><p>no"</script><style>p{}</style>
        <header>Site</header><nav><a href=/>Home</a></nav>
        <div class="cookie-notice">Cookies</div>
        <main><article class="tag-social"><header><h1>Fish &amp; chips</h1></header>
        <p>One\n\t <b>bo</b>ld<br>line&#33;<p><b>Open<div class=ad>Buy</div><ul><li>a<li>b &lt;c&gt;</ul><!-- hidden -->
        <form>Search</form><p hidden>no</p>Tail<footer>By us</footer></article>
        <section id=comments><article><p>First!</p></article></section></main><aside>More</aside>""": (
            "Fish & chips\nOne bold line!\nOpen\na\nb <c>\nTail"
        ),
        "<form><nav>Menu</nav><article><p>Wrapped</p></article></form>": "Wrapped",
        "<ul><li><a href=/>Home</a><li><a href=/x>About</a></ul><div>No article element</div>": "No article element",
        "<article><table><tr><td>a<td>b<tr><td>c</table></div><![odd]><p>cut o": "a\nb\nc\ncut o",
        "<nav>Only a menu</nav>": "",
        "just text": "just text",
        "<div>" * 3_000 + "deep": "deep",
    }
    assert extract_texts(spark, [(None, html) for html in cases]) == list(
        cases.values()
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 50_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "<p>a"),
        (3, "http://a/", long_text),
        (3, "http://a/", long_text),
    ]
    extracted_df = extract_main_text(with_conflicting_columns(pages(spark, rows)))
    assert sorted_rows(extracted_df.collect()) == sorted_rows(
        (*row[:2], (row[2] or "").removeprefix("<p>")) for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []

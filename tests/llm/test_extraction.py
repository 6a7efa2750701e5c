import html
import re
from random import Random

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.extraction import extract_articles
from tallyhouse.llm.markup import Page
from tallyhouse.llm.slots import NO_TEMPLATE, Layout, extract_article_texts
from tests.llm.corpora import (
    collect_by_key,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import values
from tests.support.sessions import LARGE_DATA_SETTINGS, settings

PAGES_SCHEMA = "page_id long, url string, html string"
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/about'>About us</a></ul>"

# Synthetic layouts. {fixed} is boilerplate shared by all pages of a host; the other parts vary.
MARKED_LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}"
    "</h1></header>{body}<aside>{advert}</aside><form>{fixed}<input></form></article>"
    "<section id=comments>{comments}</section></main><footer>{fixed}</footer>",
    "classes": "<div class=cookie-notice>{fixed}</div><div class='wrap has-sidebar'><div id=menu>"
    "{menu}</div><div class=post><h1>{title}</h1>{body}<div class=adSlot>{advert}</div></div>"
    "<div class=sidebar><p>{advert}</div></div><div class=comment-list>{comments}</div>",
    "headers": "<div id=header><h1>Site</h1>{advert}</div><div class=story><header><h2>{title}</h2>"
    "</header>{body}</div>",
    "in-a-form": "<form><div>{menu}</div><div><h1>{title}</h1>{body}</div></form>",
}
UNMARKED_LAYOUTS = {
    "boxes": "<div class=a>{menu}</div><div class=b><p>{fixed}</div><div class=c><h1>{title}</h1>"
    "<div class=d>{body}</div><div class=e>{fixed}</div></div><div class=f>{advert}</div>"
    "<div class=g><h3>Readers say</h3>{comments}</div>",
    "one-box": "<div><h1>{title}</h1>{body}<p>{fixed}<h3>Readers say</h3>{comments}</div>{menu}",
    "table": "<table><tr><td>{menu}<p>{fixed}<td><h2>{title}</h2>{body}<tr><td>Imprint</table>",
}


def make_page(rng, layout, boilerplate):
    paragraphs = [
        generate_text(rng, rng.randint(15, 60)) for _ in range(rng.randint(1, 6))
    ]
    title = generate_text(rng, 4)
    comments = "".join(
        f"<div class=h><b>{generate_text(rng, 2)}</b><p>{generate_text(rng, 40)}</p></div>"
        for _ in range(rng.choice([0, 2, 6]))
    )
    parts = {
        "menu": MENU_HTML,
        "advert": generate_text(rng, 12),
        "comments": comments,
        "fixed": boilerplate,
    }
    page = layout.format(
        title=title, body="".join(f"<p>{p}</p>" for p in paragraphs), **parts
    )
    return page, "\n\n".join([title, *paragraphs])


def extract_without_template(page):
    return "\n\n".join(
        text.content for text in extract_article_texts(Layout(Page(page)), NO_TEMPLATE)
    )


@pytest.mark.parametrize("name", MARKED_LAYOUTS)
def test_removes_marked_boilerplate_without_template(name):
    rng = Random(0)
    for _ in range(20):
        page, article = make_page(rng, MARKED_LAYOUTS[name], generate_text(rng, 8))
        assert extract_without_template(page) == article


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain &amp;amp; 1 < 2 &#x1F642;&nbsp;&eacute;", "plain &amp; 1 < 2 🙂 é"),
        (
            "<P title='a>b'>un<B>bro</b>ken<br>line<br> <br>c<p>d",
            "unbroken line\n\nc\n\nd",
        ),
        (
            "<script>'</p><p>x'</script><!-- <p>y --><style>p{}</style><p>a<script>open",
            "a",
        ),
        ("<p>a<span hidden>b<span>c</span>d</span>e<svg><title>f</title></svg>", "ae"),
        ("<pre>x = 1 <span class=comment># one</span></pre></div></p>", "x = 1 # one"),
        (
            "<article><h1>a</h1><ul><li>b<li><a href=c>c</a></ul></article>",
            "a\n\nb\n\nc",
        ),
        ("<div>" * 5000 + "deep" + "<a href='", "deep"),
        (
            f"&#{'9' * 5000};&#{'0' * 5000}65;&#{'0' * 5000};&#x{'f' * 5000};",
            "\ufffdA\ufffd\ufffd",
        ),
    ],
    ids=range(8),
)
def test_handles_malformed_and_edge_case_html(page, text):
    assert extract_without_template(page) == text


@pytest.mark.parametrize("tuning", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def test_host_template_removes_unmarked_boilerplate(spark, tuning):
    rng, rows, expected = Random(1), [], []
    for name, layout in (MARKED_LAYOUTS | UNMARKED_LAYOUTS).items():
        boilerplate = generate_text(rng, 400 if name in UNMARKED_LAYOUTS else 8)
        for _ in range(12):
            page, article = make_page(rng, layout, boilerplate)
            assert name in MARKED_LAYOUTS or extract_without_template(page) != article
            rows.append((len(rows), f"https://{name}.example.org:{len(rows)}/x", page))
            expected.append((len(expected), article))
    with settings(spark, tuning):
        articles_df = extract_articles(spark.createDataFrame(rows, PAGES_SCHEMA))
        assert values(articles_df, "page_id", "text") == expected


def assert_single_host_extraction(spark, pages):
    rows = [(n, f"//big.example/{n}", page) for n, (page, _) in enumerate(pages)]
    articles_df = extract_articles(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert values(articles_df, "page_id", "text") == [
        (n, text) for n, (_, text) in enumerate(pages)
    ]


@pytest.mark.parametrize("tuning", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def test_learns_templates_for_rare_layouts_of_large_host(spark, tuning):
    rng = Random(3)
    pages = [make_page(rng, MARKED_LAYOUTS["semantic"], "fixed") for _ in range(400)]
    for name in ("boxes", "table"):
        boilerplate = generate_text(rng, 400)
        pages += [
            make_page(rng, UNMARKED_LAYOUTS[name], boilerplate) for _ in range(12)
        ]
    with settings(spark, tuning):
        assert_single_host_extraction(spark, pages)


def test_boilerplate_in_one_layout_does_not_affect_scoring_in_another(spark):
    rng = Random(4)
    base_layout = "<div class=c><h1>{title}</h1>{body}</div><div class=f>{advert}"
    layouts = [base_layout, base_layout + "<div class=e>{fixed}"] * 12
    boilerplate = generate_text(rng, 2000)
    assert_single_host_extraction(
        spark, [make_page(rng, layout, boilerplate) for layout in layouts]
    )


@pytest.mark.parametrize("name", ["semantic", "boxes"])
def test_duplicated_article_with_unique_markup_is_fully_extracted(spark, name):
    rng = Random(5)
    layout = (MARKED_LAYOUTS | UNMARKED_LAYOUTS)[name]
    boilerplate = generate_text(rng, 400)
    pages = [make_page(rng, layout, boilerplate) for _ in range(150)]
    for tag, num_copies in [("blockquote", 3), ("figure", 10)]:
        custom_layout = layout.replace("{body}", f"<{tag}>{{body}}</{tag}>").replace(
            "{advert}", "ADVERT"
        )
        page, text = make_page(rng, custom_layout, boilerplate)
        pages += [
            (page.replace("ADVERT", generate_text(rng, 12)), text)
            for _ in range(num_copies)
        ]
    assert_single_host_extraction(spark, pages)


def test_duplicated_article_is_not_treated_as_boilerplate(spark):
    rng, rows, expected = Random(2), [], []
    for name, layout in MARKED_LAYOUTS.items():
        for num_unique in (0, 9):
            duplicated_page = make_page(rng, layout, "fixed")
            unique_pages = [make_page(rng, layout, "fixed") for _ in range(num_unique)]
            for page, text in [duplicated_page] * 10 + unique_pages:
                rows.append(
                    (
                        len(rows),
                        f"//{name}{num_unique}.example",
                        f"{page}<!-- {len(rows)} -->",
                    )
                )
                expected.append((len(expected), text))
    articles_df = extract_articles(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert values(articles_df, "page_id", "text") == expected


def test_returns_one_row_per_edge_case_input(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "<p>a"),
        (1, "", None),
        *[(2, "no url", "")] * 2,
        (3, "//h", long_text),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert [text for *_, text in values(extract_articles(pages_df))] == [
        "a",
        "",
        "",
        "",
        long_text.strip(),
    ]
    assert values(extract_articles(pages_df.limit(0))) == []


def test_extracts_article_elements_from_sample_pages(spark, sample_dir):
    articles_by_id = collect_by_key(jobs.page_articles(spark, sample_dir), "page_id")
    for page in read_sample_rows(sample_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        row = articles_by_id[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )

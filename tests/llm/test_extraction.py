"""Wrapper inference and main text. All pages, the broken ones too, are made up for the tests."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import with_conflicting_columns, generate_text, stored
from tillhouse.llm import extraction
from tillhouse.llm.markup import parse_page
from tillhouse.llm.wrappers import Term, generalise, induce_page_wrapper
from tillhouse.operators.frames import literal_frame

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1><p class="byline">{name}</p></header>{body}
        <div class="ad-slot">{advert}</div><form><label>Mail</label><button>Go</button></form>
        </article><section id="comments">{comments}</section></main>
        <aside><p>{side}</p></aside><footer>{legal}</footer>""",
    "named": """<form><div class="page has-sidebar"><div class="top-menu">{menu}</div>{notice}
        <div class="post post-{number}"><h1>{title}</h1><div class="entry">{body}</div></div>
        <div id="sidebar"><p>{side}</p></div><div class="commentList">{comments}</div></form>""",
    "obscure": """<div class="c1">{menu}</div>{notice}<div class="c2"><div class="c3">
        <h1>{title}</h1>{body}<div class="c4">{advert}</div><p>Thanks for reading</p>
        <div class="c5">{menu}</div></div><div class="c6"><p>{side}</p></div></div>
        <div class="c7">{comments}</div><div class="c8">{legal}</div>""",
    "unnamed": """<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div>{side}</div><div>{legal}</div>""",
    "table": """<table><tr><td colspan=2>{legal}<tr><td>{menu}<td><h1>{title}</h1>{body}</table>""",
    "flat": """<div class=a>{menu}</div>{notice}<h1>{title}</h1><div class=b>{body}</div>
        <div class=c><h3>Readers say</h3><ul>{remarks}</ul></div><div class=d><p>{side}</div>""",
    "split": """<div class=w><div class=s><p>{side}</p></div><div class=t><h1>{title}</h1></div>
        <div class=x>{opening}</div><div class=y>{advert}</div><div class=x>{rest}</div>
        <div class=z><ul>{remarks}</ul></div></div><div class=f>{legal}</div>""",
    "open": """<div class="entry comments-open"><article><h1>{title}</h1>
        <div class=u>{opening}</div><section>{rest}</section><div class=v>{comments}</div>
        </article></div><button>{legal}""",
}
BLOCK_TEMPLATES = ["<p>{}</p>"] * 4 + [
    "<h2>{}</h2>",
    "<ul><li>{}</ul>",
    "<blockquote><p>{}</blockquote>",
]


def generate_site(layout, num_pages, adverts=2):
    """Yield (URL, HTML, expected article text) for pages with the given layout."""
    for page_id in range(num_pages):
        rng = random.Random(f"{layout}{page_id}")

        def random_text(num_words):
            return generate_text(rng.random(), num_words)

        blocks = [
            random_text(4),
            *[random_text(rng.randint(30, 60)) for _ in range(rng.randint(2, 7))],
        ]
        comments = [
            f"<div><div>{random_text(2)}</div><p>{random_text(40)}</p></div>"
            for _ in range(page_id % 7)
        ]
        body = [rng.choice(BLOCK_TEMPLATES).format(block) for block in blocks[1:]]
        page = LAYOUTS[layout].format(
            number=page_id,
            title=blocks[0],
            body="".join(body),
            opening=body[0],
            rest="".join(body[1:]),
            remarks="".join(
                f"<li><b>{random_text(2)}</b> {random_text(50)}"
                for _ in range(page_id % 9)
            ),
            menu=" | ".join(
                f'<a href="/{n}">{random_text(2)}</a>' for n in range(rng.randint(3, 9))
            ),
            notice=rng.choice(["", '<div class="n1"><p>We use cookies</p></div>']),
            advert=generate_text(page_id % adverts, 12),
            comments="".join(comments),
            name=random_text(2),
            side=random_text(25),
            legal=generate_text("legal", 20),
        )
        yield f"https://{layout}.example/{page_id}", page, " ".join(blocks)


def build_wrapper(*pages):
    return reduce(
        generalise, [induce_page_wrapper(parse_page(page).tokens) for page in pages]
    )


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>b", "<h1>c</h1><p>d<p>e"], "<h1>#text</h1>(<p>#text</p>)+"),
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#text</h1>)?<p>#text</p>"),
        (["<div>a</div><div>b</div>"] * 2, "<div>#text</div><div>#text</div>"),
        (["<div>a</div>", "<div>b</div><div>c</div>"], "(<div>#text</div>)+"),
        (
            ["<dl><dt>a<dd>b<dt>c<dd>d</dl>"],
            "<dl>((<dt>#text</dt>)?(<dd>#text</dd>)?)+</dl>",
        ),
        (
            ["<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d"],
            "((<dt>#text</dt>)?(<dd>#text</dd>)?)+",
        ),
    ],
)
def test_mismatches_become_optional_or_repeated_groups(pages, expression):
    assert Term.from_json(build_wrapper(*pages).to_json()).expression() == expression


HTML_FRAGMENTS = (
    "<p> </p> <div> <div> </div> <ul><li> <li> </ul> <h2> <td> <nav> x x".split()
)
TAG_SOUP = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=12).map("".join)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(TAG_SOUP, min_size=1, max_size=4))
def test_inferred_wrapper_matches_all_input_pages(pages):
    pattern = re.compile(build_wrapper(*pages).expression())
    for page in pages:
        open_tags, serialized = [], ""
        for token in parse_page(page).tokens:
            if token and not token.name.startswith("#"):
                open_tags.append(token.name)
                serialized += f"<{token.name}>"
            else:
                serialized += token.name if token else f"</{open_tags.pop()}>"
        assert pattern.fullmatch(serialized)


EDGE_CASE_PAGES = {
    None: "",
    "": "",
    "bare &amp; plain &#x1F600;&am": "bare & plain 😀&am",
    "<nav>menu</nav><footer>legal</footer>": "",
    "<p>a<b>b</b>c<br>d\n\t e<!-- <p>no --><P title='>'>1 < 2": "abc d e 1 < 2",
    '<script>"</p>"</script><style>p{}</style><p>kept<p hidden>no<p>cut <a hr': "kept cut",
    "<div>" * 3000 + "deep": "deep",
    "<p>word</p>" * 5000: " ".join(["word"] * 5000),
    "<article>"
    + "".join(f"<div class=k{n}x>w</div>" for n in range(300)): " ".join("w" * 300),
}


def test_preserves_sections_and_text_shared_by_near_duplicates(spark):
    def make_case(page_id):
        blocks = [
            f"{generate_text(0, 90)} {page_id}",
            *[generate_text(n, 20) for n in range(1, 9)],
        ]
        blocks += [
            generate_text((page_id, n), num_words)
            for n, num_words in enumerate([3, 30, 3, 30])
        ]
        template = (
            "<article>"
            + "<p>{}</p>" * 9
            + "<div class=part><h2>{}</h2><p>{}</p></div>" * 2
        )
        return "//a.example", template.format(*blocks), " ".join(blocks)

    pages_df = literal_frame(
        spark, map(make_case, range(9)), "url string, html string, expected string"
    )
    rows = extraction.extract_main_text(
        pages_df, extraction.infer_wrappers(pages_df)
    ).collect()
    assert [row.text for row in rows] == [row.expected for row in rows]


@pytest.mark.usefixtures("like_a_cluster")
def test_extracts_articles_from_all_layouts(spark):
    cases = [case for layout in LAYOUTS for case in generate_site(layout, 15)]
    cases += [(f"http://lone{n}.example", *cases[15 * n + 3][1:]) for n in (0, 1, 3, 4)]
    cases += [("http://copies.example/", *cases[1][1:])] * 8 + cases[30:31] * 20
    cases += [(None, *cases[2][1:]), (None, *cases[17][1:])]
    cases += [
        (f"//odd{n}.example", *case) for n, case in enumerate(EDGE_CASE_PAGES.items())
    ]
    pages_df = with_conflicting_columns(
        literal_frame(spark, cases, "url string, html string, expected string")
    )

    wrappers_df, coalesced_wrappers_df = map(
        extraction.infer_wrappers, (pages_df, pages_df.coalesce(1))
    )
    assert sorted(wrappers_df.collect()) == sorted(coalesced_wrappers_df.collect())
    extracted_df = extraction.extract_main_text(pages_df, wrappers_df)
    rows = extracted_df.collect()
    assert extracted_df.columns == [*pages_df.columns, "text"] and len(rows) == len(
        cases
    )
    assert [(row.url, row.text) for row in rows] == [
        (row.url, row.expected) for row in rows
    ]

    no_wrapper_df = extraction.extract_main_text(
        pages_df.filter("url LIKE '%semantic%'"), wrappers_df.limit(0)
    )
    assert all(row.text == row.expected for row in no_wrapper_df.collect())
    empty_df = pages_df.limit(0)
    assert (
        extraction.extract_main_text(
            empty_df, extraction.infer_wrappers(empty_df)
        ).collect()
        == []
    )


def test_removes_unmarked_rotating_ads_on_large_host(spark):
    cases = generate_site("obscure", 300, adverts=30)
    pages_df = with_conflicting_columns(
        literal_frame(spark, cases, "url string, html string, expected string")
    )
    rows = extraction.extract_main_text(
        pages_df, extraction.infer_wrappers(pages_df)
    ).collect()
    assert sum(row.text == row.expected for row in rows) == 300


@pytest.mark.usefixtures("like_a_cluster")
def test_slot_stats_count_distinct_texts_and_articles_across_layouts_and_duplicates(
    spark,
):
    def make_case(page_id):
        notice = f"<h2>notice {page_id % 140}</h2>" * (page_id % 2)
        page = f"{notice}<h1>title {page_id}</h1><p>{generate_text(page_id, 30)}</p><h3>{page_id % 100}</h3>"
        class_suffix = "".join("abcdefghij"[int(digit)] for digit in str(page_id % 150))
        return "//a.example", f'<div class="one two three x{class_suffix}">{page}</div>'

    cases = map(make_case, [*range(400), *range(50)])
    pages_df = with_conflicting_columns(
        literal_frame(spark, cases, "url string, html string")
    )
    [row] = extraction.infer_wrappers(pages_df).collect()
    slot_stats = [
        term.filling for term in Term.from_json(row.wrapper).walk() if term.filling
    ]
    counts = [(stats.texts, stats.articles) for stats in slot_stats]
    assert counts == [(70, 200), (400, 400), (400, 400), (100, 400)]


def test_sample_crawl_text_matches_article_elements(spark, sample_dir):
    expected = []
    for page_id, url, page in stored(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert (
        sorted(map(tuple, extraction.main_texts(spark, sample_dir).collect()))
        == expected
    )

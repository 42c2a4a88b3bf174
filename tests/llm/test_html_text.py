"""Tests for HTML block parsing, suffix arrays and text extraction. All pages built here are synthetic."""

import re
from collections import Counter
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_replace, replace

from pulseloom.llm import html_text, queries
from pulseloom.llm.host_streams import BoilerplateThresholds
from pulseloom.llm.html_blocks import FURNITURE, parse_blocks
from pulseloom.llm.suffix_array import count_substring_owners, build_suffix_array
from pulseloom.sources.literals import create_dataframe
from tests.builders import collect_as_map
from tests.llm.corpus import count_rows_by, generate_text, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("side_by_side")


def run_text_extraction(spark, rows, **options):
    pages_df = with_conflicting_columns(
        create_dataframe(spark, rows, queries.SCHEMAS["pages"])
    )
    return count_rows_by(html_text.extract_text(pages_df, **options), "page_id", "text")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=80), st.integers(1, 4))
def test_suffix_array_and_substring_owner_counts_match_brute_force(tokens, length):
    positions = range(len(tokens))
    assert build_suffix_array(np.array(tokens)).tolist() == sorted(
        positions, key=lambda start: tokens[start:]
    )
    starts, owner_counts = count_substring_owners(
        np.array(tokens), np.arange(len(tokens)) // 10, length
    )
    expected = Counter(
        substring
        for substring, _ in {
            (tuple(tokens[pos : pos + length]), pos // 10) for pos in positions
        }
    )
    assert sorted(
        (tuple(tokens[pos : pos + length]), n) for pos, n in zip(starts, owner_counts)
    ) == sorted(expected.items())


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a <b>bo</b>ld\n\t&amp;lt; &#233;&nbsp; 1 < 2<p><i>next<br>line",
            ["a bold &lt; é 1 < 2", "next", "line"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</SCRIPT ><style>p{}</style><!-- <p>no -->yes<!-- open',
            ["yes"],
        ),
        (
            "<p title='a > b'>kept<span class=\"ad-slot\">buy</span><button>ok</button>.</p><div cla",
            ["kept."],
        ),
        (
            "<nav><ul><li>a<li>b</nav><div id=cookieNotice>c</div><div class='load has-sidebar'>d</div>",
            ["d"],
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>head</h1>by me</header>text</article>",
            ["head", "text"],
        ),
        (
            "<div id=site-header><h1>site</h1></div><h2 class=header>head</h2>text",
            ["head", "text"],
        ),
        (
            "<section class=comments><article>rude</article></section><form>name</form><p hidden>x<p>y",
            ["y"],
        ),
        (
            "<div><a href=/>Home</a> | <a href='/b'>Archive</a></div><p>See <a href=/c>this</a> too.",
            ["See this too."],
        ),
        (
            "<b><div class=ad></b>buy</div>"
            + "<div>" * 20_000
            + "deep"
            + "</span>" * 20_000,
            ["deep"],
        ),
    ],
    ids=range(9),
)
def test_html_is_parsed_leniently(html, texts):
    assert [
        block.text for block in parse_blocks(html) if block.zone != FURNITURE
    ] == texts


@pytest.mark.parametrize(("size", "shard_bytes"), [("small", 2**22), ("large", 1)])
def test_unmarked_boilerplate_removal_uses_exact_counts_regardless_of_sharding(
    sessions, size, shard_bytes
):
    slogan, offer, rare_offer, quotation = (
        generate_text(-seed, 12) for seed in range(1001, 1005)
    )
    rows, expected = [], Counter()
    for n in range(100):
        paragraphs = [
            generate_text(n, 5),
            generate_text(n + 200),
            *[quotation] * (n < 40),
            generate_text(n + 400),
        ]
        trailing_text = offer if n < 20 else rare_offer if n < 39 else ""
        html = f"<div>{slogan} {n}</div><div>Sign in</div><div>{slogan}</div><div><p>{'<p>'.join(paragraphs)}</div>{trailing_text}"
        rows.append((n, f"https://{'Big' if n % 2 else 'me@big'}.example:80/{n}", html))
        expected[
            n, "\n".join(paragraphs + [rare_offer] * (trailing_text == rare_offer))
        ] += 1
    rows.append(
        (
            100,
            "http://other.example/",
            f"<div>{slogan}</div><div>{generate_text(100)}</div>",
        )
    )
    expected[100, f"{slogan}\n{generate_text(100)}"] += 1
    options = {
        "repeats": BoilerplateThresholds(recurring_pages=20),
        "shard_bytes": shard_bytes,
    }
    assert run_text_extraction(sessions[size], rows, **options) == expected


@pytest.mark.parametrize(
    ("size", "shard_bytes"), [("small", 2**22), ("small", 2**16), ("large", 2**12)]
)
def test_block_shared_by_two_pages_is_removed_regardless_of_host_size(
    sessions, size, shard_bytes
):
    adverts = [generate_text(1000 + n // 2, 12) for n in range(400)]
    remark = generate_text(2000, 12)
    rows = [
        (n, f"//big.example/{n}", f"<div>{generate_text(n)}</div><div>{advert}</div>")
        for n, advert in enumerate(adverts)
    ]
    duplicate_page = (
        400,
        "//big.example/400",
        f"<div>{remark}</div><div>{generate_text(400)}</div><div>{remark}</div>",
    )
    other_host_page = (
        401,
        "//other.example/",
        f"<div>{generate_text(401)}</div><div>{remark}</div>",
    )
    rows += [
        duplicate_page,
        duplicate_page,
        other_host_page,
        (402, "//big.example/402", None),
        (403, "//blank.example/", " "),
    ]
    assert run_text_extraction(
        sessions[size], rows, shard_bytes=shard_bytes
    ) == Counter(
        [(n, generate_text(n)) for n in range(400)]
        + [(400, f"{remark}\n{generate_text(400)}\n{remark}")] * 2
        + [(401, f"{generate_text(401)}\n{remark}"), (402, ""), (403, "")]
    )


def test_removes_only_template_text_from_articles_and_handles_edge_case_pages(spark):
    template_text = generate_text(1001, 12)
    shared_text = generate_text(1002)
    long_text = generate_text(1003, 50_000)
    pages = [
        (
            n,
            f"//a.example/{n}",
            f"<p>{generate_text(n + 50)}<article><p>{generate_text(n)}<p>{template_text}<p>{shared_text * (n < 4)}</article>",
        )
        for n in range(6)
    ]
    duplicate_pages = [
        (
            n,
            f"http://mirror.example/{n}",
            f"<div>{template_text}</div><div>{shared_text}</div>",
        )
        for n in range(10, 17)
    ]
    edge_cases = [
        (20, None, None),
        (21, "no url", ""),
        (None, None, "<nav>menu</nav>"),
        (22, "//b.example", long_text),
        pages[5],
    ]
    assert run_text_extraction(
        spark,
        [*pages, *duplicate_pages, *edge_cases, (23, "http://empty.example", None)],
    ) == Counter(
        [
            (n, generate_text(n) + f"\n{shared_text}" * (n < 4))
            for n in (0, 1, 2, 3, 4, 5, 5)
        ]
        + [(n, shared_text) for n in range(10, 17)]
        + [(20, ""), (21, ""), (None, ""), (22, long_text), (23, "")]
    )


def extract_reference_articles(pages_df):
    def extract_article(html):
        blocks = re.split(
            "</?(?:h1|p|b|br)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    return {
        page_id: extract_article(html)
        for page_id, html in collect_as_map(pages_df, "page_id", "html").items()
    }


def test_page_texts_returns_article_for_every_page(spark, study_dir):
    articles = extract_reference_articles(queries.read_table(spark, study_dir, "pages"))
    expected = Counter((page_id, text, len(text)) for page_id, text in articles.items())
    assert (
        count_rows_by(
            queries.page_texts(spark, study_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_extracts_articles_on_large_host_without_semantic_markup(spark, data_root):
    pages_df = queries.read_table(spark, str(data_root / "sf0.1"), "pages")
    single_host_html = replace(
        "html", html_text.extract_host("url"), lit("one.example")
    )
    unmarked_html = regexp_replace(
        single_host_html, "<(/?)(?:nav|article|footer|div)[^>]*>", "<$1div>"
    )
    single_host_df = pages_df.withColumns(
        {"html": unmarked_html, "url": lit("//one.example")}
    )
    actual = collect_as_map(html_text.extract_text(single_host_df), "page_id", "text")
    assert len(
        actual.items() & extract_reference_articles(pages_df).items()
    ) > 0.98 * len(actual)

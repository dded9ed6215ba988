"""Tests for main text extraction. All pages and their reader comments are synthetic."""

import random
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from playtally.llm import alignment, markup, wrappers
from playtally.llm.main_text import extract_main_text, infer_wrappers, main_text
from tests.llm import corpus
from tests.support import to_multiset, get_final_plan, gathered, table

PAGE_SCHEMA = "page_id long, url string, html string"


def infer_wrapper(*pages: str) -> wrappers.Pattern:
    return reduce(
        wrappers.merge, (markup.parse(page, numbered=False)[0] for page in pages)
    )


def unmarked_page(draw: random.Random) -> tuple[str, str]:
    """Return the HTML and expected article text for a page with no semantic tags or class names."""
    title = corpus.prose(draw, 4)
    paragraphs = [corpus.prose(draw, 40) for _ in range(draw.randint(1, 5))]
    links = "".join(
        f"<li><a href=/x>{corpus.prose(draw, 9)}</a>" for _ in range(draw.randint(2, 6))
    )
    comment_word_counts = [
        draw.choice([5, 10, 15, 300]) for _ in range(draw.randint(0, 4))
    ]
    comments = "".join(
        f"<div class=c><h4>{corpus.prose(draw, 2)}</h4><p>{corpus.prose(draw, n_words)}</div>"
        for n_words in comment_word_counts
    )
    html = (
        f"<div class=a><ul>{links}</ul></div>"
        + draw.choice(
            ["", "<div class=n><p>We keep small files on your device.</p></div>"]
        )
        + f"<div class=b><h1>{title}</h1><p>{'<p>'.join(paragraphs)}<div class=s>Tell your friends</div></div>"
        + f"<div class=d>{comments}</div><div class=e><p>{'All rights are reserved. ' * 40}</p></div>"
    )
    return html, "\n".join([title, *paragraphs])


def marked_page(draw: random.Random) -> tuple[str, str]:
    blocks = [
        (draw.choice(["p", "p", "h2", "blockquote"]), corpus.prose(draw, 12))
        for _ in range(draw.randint(1, 9))
    ]
    title = corpus.prose(draw, 3)
    boilerplate = corpus.prose(draw, 90)
    ads = ["", f"<div class='ad-7'>{boilerplate}</div>"]
    body = "".join(f"<{tag}>{text}</{tag}>{draw.choice(ads)}" for tag, text in blocks)
    html = (
        "<header><h1>The site</h1><nav><a>Home</a></nav></header>"
        f"<main><article><header><h1>{title}</h1></header>{body}"
        f"<section id=comments><article><p>{boilerplate}</article></section></article><aside><p>{boilerplate}</aside></main>"
        f"<form><label>Search</label><button>Go</button></form><footer>{boilerplate}"
    )
    return html, "\n".join([title, *[text for _, text in blocks]])


def test_extracts_all_blocks_from_large_irregular_sections():
    rng = random.Random(2)
    tags = [
        rng.choices(["p", "h2", "h3", "h4", "pre", "blockquote"], k=5000)
        for _ in range(3)
    ]
    sections = [[(tag, corpus.prose(rng, 8)) for tag in section] for section in tags]
    bodies = (
        "".join(f"<{tag}>{text}</{tag}>" for tag, text in section)
        for section in sections
    )
    html = f"<nav>Home</nav><article><section>{'</section><section>'.join(bodies)}</section></article>"
    wrapper = infer_wrapper(
        "<nav>Home</nav><article><section><p>A short one</p></section></article>"
    )
    assert main_text(html, wrapper) == "\n".join(
        text for section in sections for _, text in section
    )


@pytest.mark.parametrize(
    "middle, kept",
    [
        ('<span class="ad"><span>Buy</span> cheap boots now</span>', []),
        ('<a href="/next"><div>Next story</div><div>A teaser for it</div></a>', []),
        (
            '<ul><li><a href="#one">Jump to part one</a><li><a href="#two">Jump to part two</a></ul>',
            [],
        ),
        ('<h2><a href="/other">Another story</a></h2>', []),
        ('<p><a href="/open">A link that is never closed</p>', []),
        ('<a href="/open">A link that is never closed', []),
        ('<a name="part-two">', []),
        ('<h2><a id="part-two">Part two</a></h2>', ["Part two"]),
        ('<h2><a href="#part-two">Part two</a></h2>', ["Part two"]),
    ],
)
def test_removes_links_and_ads_but_keeps_heading_anchor_text(middle, kept):
    first = "The article starts with this sentence."
    last = "It ends with this one."
    html = f"<article><p>{first}</p>{middle}<p>{last}</p></article>"
    assert main_text(html, None).split("\n") == [first, *kept, last]


def test_merge_generalises_mismatches_to_data_fields_optionals_and_repeated_groups():
    wrapper = infer_wrapper(
        "<h1>Books</h1><dl><dt>a<dd>1</dl>",
        "<h1>Books</h1><p>Sale</p><dl><dt>b<dd>2<dt>c<dd>3</dl>",
        "<h1>Books</h1><dl><dt>d<dd>4<dt>e<dd>5<dt>f<dd>6</dl><ul><li>x<li>y</ul>",
        "<h1>Books</h1><dl><dt>g<dd>7</dl><ul><li>z</ul>",
    )
    assert (
        str(wrapper)
        == "page[h1[#literal] p[#literal]? dl[(dt[#data] dd[#data])+] ul[li[#data]+]?]"
    )
    assert wrappers.from_json(wrappers.to_json(wrapper)) == wrapper


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp; b&nbsp;\n\t c &#x1F600; &lt;p&gt; 1 < 2", "a & b c 😀 <p> 1 < 2"),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>no --><P>un<B>bro</b>ken<br>next",
            "unbroken\nnext",
        ),
        (
            '<p title="a > b">kept</p><p style="display: none">gone</p><p>cut <a href="',
            "kept\ncut",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>Body</p></div></form>",
            "Title\nBody",
        ),
        ("<nav><p>only a menu</p></nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("no tags at all", "no tags at all"),
        (
            "<p>one <svg><svg><text>a</text></svg><text>b</text></svg>sentence<svg/> goes on",
            "one sentence goes on",
        ),
        (
            "<p>one <span hidden>a <span>b</span><br>c</span>whole <a class=share href=/s>x</a>block",
            "one whole block",
        ),
        ("<p>one<span hidden>never closed<p>two<template><p>a</template>", "one\ntwo"),
        ("<pre>x = 1 <span class=comment># why</span></pre>", "x = 1 # why"),
        (
            "<article><p>tie one</article><hr><article class=b><p>tie two</article>",
            "tie one",
        ),
        ("<div class=a><p>tie one</div><div class=b><p>tie two</div>", "tie one"),
    ],
    ids=range(13),
)
def test_extracts_main_text_without_wrapper(html, text):
    assert main_text(html, None) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> <div> </div> <ul> <li> </ul> <h2> </h2> <br> x y".split()
            )
        ),
        min_size=2,
    )
)
def test_merging_page_with_wrapper_keeps_each_block_exactly_once(pages):
    *training_pages, html = map("".join, pages)
    page, blocks = markup.parse(html)
    merged = wrappers.merge(wrappers.prune(infer_wrapper(*training_pages), 12), page)
    assert sorted(index for node in merged.walk() for index in node.blocks) == list(
        range(len(blocks))
    )


def test_per_host_wrappers_extract_articles_where_single_page_extraction_fails(spark):
    rng = random.Random(1)
    page_factories = {"a": unmarked_page, "B": marked_page}
    samples = [
        (f"https://{host}.test/{i}", *make_page(rng))
        for i in range(150)
        for host, make_page in page_factories.items()
    ]
    assert sum(main_text(html, None) != text for _, html, text in samples) > 100

    pages = table(
        spark, PAGE_SCHEMA, [(i, url, html) for i, (url, html, _) in enumerate(samples)]
    ).repartition(5)
    assert to_multiset(infer_wrappers(pages).select("host")) == to_multiset(
        [("a.test",), ("b.test",)]
    )
    assert corpus.values(extract_main_text(pages), "text", "page_id") == {
        i: sample[2] for i, sample in enumerate(samples)
    }


def test_keeps_header_only_if_title_varies_across_pages():
    def make_page(page_id: int) -> str:
        return (
            f"<header><h1>The site</h1></header><div class=post-header><h1>Title {page_id}</h1></div>"
            f"<div class=body><p>First of {page_id}<p>Second of {page_id}</div>"
        )

    assert (
        main_text(make_page(1), infer_wrapper(*map(make_page, range(5))))
        == "Title 1\nFirst of 1\nSecond of 1"
    )


# Placeholders: {0} to {3} are article blocks, {4} and {5} are per-page boilerplate, and {6} is long static boilerplate.
SITES = {
    "ninth class": "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<div class='a b c d e f g h sidebar'><p>{4}</div></article>",
    "long name": "<main><h1>{0}</h1><p>{1}<p>{2}<p>{3}<div class=ArticlePageLayoutComponentStyles-module__sidebar>{4}",
    "deep": "<div>" * 3000
    + "<h1>{0}</h1><p>{1}<p>{2}<p>{3}<aside>{4}</aside><nav>{5}</nav>",
    "utility class": "<article><h1>{0}</h1><p>{1}<div class='prose overflow-hidden'><p>{2}<p>{3}</div></article>",
    "category": "<article class='post category-social-media'><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article><p>{4}",
    "section ids": "<div><h1>{0}</h1><p>{1}<section id=related-work><p>{2}</section><section id=social-history><p>{3}",
    "misnamed body": "<article><h2>{0}</h2><div class=sidebar><p>{1}<p>{2}<p>{3}</div><div class=ads>{4}</div>",
    "widgets": "<main><h1>{0}</h1><div class=text-widget><p>{1}<p>{2}<p>{3}<div class=ad-leaderboard>{0}!</div></div>",
    "quoted link": "<article><h1>{0}</h1><p>{1}<blockquote><a href=/q>{2}</a></blockquote><p>{3}</article>",
    "teasers": "<div class=b><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div><article><p>{4}</article><article><p>{5}</article>",
    "teasers in main": "<main><h1>{0}</h1><div><p>{1}<p>{2}<p>{3}</div><article>{4}</article><article>{5}</article>",
    "one short teaser": "<div class=b><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div><article><p>{4:.90}</article>",
    "longer text beside": "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}</article><div class=e>"
    + "<p>{4} {5}" * 5,
    "long footer": "<div class=b><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div><div class=e><p>{6}<p>And also: {6}</div>",
    "long comments": "<div class=b><h1>{0}</h1><p>{1}<p>{2}<p>{3}<h3>Replies</h3><div id=comments>"
    + "{4} {5}" * 30,
}


@pytest.mark.parametrize("site", SITES)
def test_separates_article_from_boilerplate_despite_misleading_names_and_deep_nesting(
    site,
):
    rng = random.Random(4)
    contents = [
        [corpus.prose(rng, n_words) for n_words in (4, 30, 30, 30, 60, 60)]
        for _ in range(12)
    ]
    pages = [
        SITES[site].format(*blocks, "All rights are reserved. " * 40)
        for blocks in contents
    ]
    wrapper = wrappers.from_json(
        wrappers.to_json(wrappers.prune(infer_wrapper(*pages), 1000))
    )
    assert [main_text(page, wrapper) for page in pages] == [
        "\n".join(blocks[:4]) for blocks in contents
    ]


def test_keeps_recurring_subheading_and_excludes_footer_when_body_is_empty():
    def make_page(page_id: int, body: str) -> str:
        return f"<div class=b><h1>Title {page_id}</h1>{body}<h2>Share</h2></div><div class=e><p>All rights are reserved."

    pages = [
        make_page(page_id, f"<p>Intro {page_id}<h2>Method</h2><p>Steps {page_id}")
        for page_id in range(12)
    ]
    assert (
        main_text(pages[1], infer_wrapper(*pages))
        == "Title 1\nIntro 1\nMethod\nSteps 1"
    )
    assert main_text(make_page(12, ""), infer_wrapper(*pages)) == "Title 12"


@pytest.mark.parametrize("seed", range(4))
def test_divide_and_conquer_alignment_matches_full_table_score(seed, monkeypatch):
    def score_alignment(pairs: list[tuple[int, int]]) -> float:
        assert all(left[i][0] == right[j][0] for i, j in pairs)
        assert all(list(indices) == sorted(set(indices)) for indices in zip(*pairs))
        return sum(
            1 + 2 * alignment.jaccard_similarity(left[i][1], right[j][1])
            for i, j in pairs
        )

    rng = random.Random(seed)
    items = [
        (rng.choice("abcd"), set(rng.sample(range(6), rng.randrange(4))))
        for _ in range(500)
    ]
    left = items[:300]
    right = [item for item in items[100:] if rng.random() < 0.8]
    divide_and_conquer_pairs = alignment.align_sequences(left, right)
    monkeypatch.setattr(alignment, "_TABLE_CELLS", 10**6)
    assert score_alignment(divide_and_conquer_pairs) == pytest.approx(
        score_alignment(alignment.align_sequences(left, right))
    )


def test_wrapper_respects_max_patterns_when_pages_share_no_structure(spark):
    class_names = corpus.prose(random.Random(2), 300).split()
    pages = table(
        spark,
        PAGE_SCHEMA,
        [
            (i, "//a.test/", f"<div class={name}>text {i}")
            for i, name in enumerate(class_names)
        ],
    )
    pruned_wrappers = infer_wrappers(pages, max_patterns=20)
    assert len(list(wrappers.from_json(pruned_wrappers.first().wrapper).walk())) <= 20
    assert corpus.values(
        extract_main_text(pages, pruned_wrappers), "text", "page_id"
    ) == {i: f"text {i}" for i in range(300)}


@pytest.mark.parametrize("small_pages", [0, 25])
def test_infers_wrapper_for_site_with_large_menu_even_after_unrelated_pages(
    spark, small_pages
):
    rng = random.Random(3)
    links = "".join(f"<li><a href=/{i}>Topic {i}</a>" for i in range(600))
    footer = f"<div class=e><p>{'All rights are reserved. ' * 40}<p>Printed on no paper.</div>"
    articles = [(corpus.prose(rng, 4), corpus.prose(rng, 40)) for _ in range(40)]
    large_pages = [
        f"<div class=a><ul>{links}</ul></div><div class=b><h1>{title}</h1><p>{body}</div>{footer}"
        for title, body in articles
    ]
    assert "All rights" in main_text(large_pages[0], None)

    html_pages = [
        f"<div class=z>Moved to {i}</div>" for i in range(small_pages)
    ] + large_pages
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(i - small_pages, "//a.test/", html) for i, html in enumerate(html_pages)],
    ).coalesce(1)
    extracted = corpus.values(
        extract_main_text(pages).filter("page_id >= 0"), "text", "page_id"
    )
    assert extracted == {i: "\n".join(article) for i, article in enumerate(articles)}


def test_applies_host_wrappers_regardless_of_broadcast_limit(
    spark, configured, monkeypatch
):
    monkeypatch.setattr("playtally.llm.main_text._PAGES_PER_GROUP", 10)
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(6)
    hosts = ["busy"] * 60 + ["quiet"] * 15 + ["still"] * 10
    samples = [(f"//{host}.test/", *unmarked_page(rng)) for host in hosts]
    assert sum(main_text(html, None) != article for _, html, article in samples) > 40
    training_pages = table(
        spark, PAGE_SCHEMA, [(i, url, html) for i, (url, html, _) in enumerate(samples)]
    )
    host_wrappers = spark.createDataFrame(infer_wrappers(training_pages).toArrow())
    sizes = {
        host: len(host) + len(wrapper) for host, wrapper in host_wrappers.collect()
    }
    pages = training_pages.union(
        table(
            spark,
            PAGE_SCHEMA,
            [(-1, "//rare.test/", "<p>Unknown host"), (-2, None, "<p>No host")],
        )
    )
    expected = {i: article for i, (*_, article) in enumerate(samples) if i % 3} | {
        -1: "Unknown host",
        -2: "No host",
    }

    for limit, broadcast_hosts in (
        (0, []),
        (sizes["busy.test"], ["busy.test"]),
        (sum(sizes.values()), sorted(sizes)),
    ):
        with gathered(spark) as collected:
            extracted = extract_main_text(pages, host_wrappers, limit)
        assert (
            sorted(host for host in sizes if host in repr(collected)) == broadcast_hosts
        )
        assert (
            corpus.values(extracted.filter("page_id % 3 != 0"), "text", "page_id")
            == expected
        )
    assert "Exchange" not in get_final_plan(extracted)


@pytest.mark.parametrize("max_broadcast_bytes", [2**25, 0])
def test_handles_edge_case_rows(spark, max_broadcast_bytes):
    lines = [f"line {i}" for i in range(20_000)]
    near_duplicates = [
        (
            4,
            "http://b.test/",
            f"<div class=ad>advert {i}</div><h1>Same</h1><p>One article",
        )
        for i in range(9)
    ]
    rows = [
        (1, "//a.test", None),
        (None, None, "<p>orphan"),
        (2, "no url", ""),
        (3, "//a.test", "<p>".join(lines)),
    ]
    pages = corpus.with_conflicting_columns(
        table(spark, PAGE_SCHEMA, rows + near_duplicates)
    ).withColumn("text", lit(0))
    extracted = extract_main_text(pages, max_broadcast_bytes=max_broadcast_bytes)
    assert extracted.columns == pages.columns
    expected = [
        (1, ""),
        (None, "orphan"),
        (2, ""),
        (3, "\n".join(lines)),
        *[(4, "Same\nOne article")] * 9,
    ]
    assert to_multiset(extracted.select("page_id", "text")) == to_multiset(expected)
    corpus.assert_preserves_conflicting_columns(extracted)

"""Tests for main-text extraction and WARC archives, using synthetic pages and corruption."""

import gzip
import html
import random
import re
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetflow.llm import html_extraction, warc
from tests.support import assert_matches_sql, create_df, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def test_extracts_exact_article_text_from_sample_pages(spark, sample_corpus):
    expected = []
    for page in pq.read_table(f"{sample_corpus}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(
        html_extraction.main_texts(spark, sample_corpus)
    ) == sorted(expected)


def test_handles_edge_case_pages_and_empty_corpus(spark, awkward_corpus, empty_corpus):
    lengths = collect_sorted_rows(
        html_extraction.main_texts(spark, awkward_corpus), "page_id", "n_chars"
    )
    assert [n for _, n in lengths] == [
        0,
        0,
        99,
        99,
        50,
        50,
        239,
        239,
        239,
        179_999,
        26,
        0,
    ]
    assert html_extraction.main_texts(spark, empty_corpus).isEmpty()


def test_page_diffing_removes_template_without_semantic_markup(spark):
    def make_page(section: str, story: str) -> str:
        return f"<div>Welcome</div><div>{section} desk</div><div>{story}</div><div>Imprint</div>"

    def make_article(story: str) -> str:
        return (
            f"<article><p>{story}<p>Common words.</p><div>Tell a friend</div></article>"
        )

    rows = [
        (1, "https://a.example/news/1", make_page("News", "First<br>Welcome")),
        (2, "http://A.example/news/2#top", make_page("News", "Second")),
        (2, "http://A.example/news/2#top", make_page("News", "Second")),
        (3, "https://a.example/shop/1", make_page("Shop", "Third")),
        (None, "https://a.example/shop/2?x=1", make_page("Shop", "Fourth")),
        (5, "https://alone.example/news/3", make_page("News", "Fifth")),
        (6, "https://mirror.example/a", "<p>Same"),
        (7, "https://mirror.example/a.html", "<p>Same"),
        (8, "https://b.example/1", make_article("Eighth")),
        (9, "https://b.example/2", make_article("Ninth")),
    ]
    result = html_extraction.extract_main_text(create_df(spark, PAGE_SCHEMA, rows))
    assert collect_sorted_rows(result, "page_id", "text") == [
        (None, "Fourth"),
        (1, "First\nWelcome"),
        (2, "Second"),
        (2, "Second"),
        (3, "Third"),
        (5, "Welcome\nNews desk\nFifth\nImprint"),
        (6, "Same"),
        (7, "Same"),
        (8, "Eighth\nCommon words."),
        (9, "Ninth\nCommon words."),
    ]


def test_finds_nearest_urls_across_range_partitions_of_large_host(spark):
    paths = [f"/{n:03}" for n in range(100)]
    urls_df = create_df(
        spark, "host string, path string", [("h", path) for path in paths]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        pairs = html_extraction.find_nearest_urls(urls_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [*zip(paths, paths[1:]), *zip(paths[1:], paths)]
    assert collect_sorted_rows(pairs, "address.path", "neighbour.path") == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<P>a<B>b</B> \n c&nbsp;&lt;d&#62; &amp;lt; 1 < 2<LI>e",
            ["ab c <d> &lt; 1 < 2", "e"],
        ),
        ("<script>'</p><p>x'</script><!-- <p>y --><p title='>'>z<style>", ["z"]),
        (
            "<header>x</header><main><header><h1>T</h1></header>b<form>y</form></main>z",
            ["T", "b"],
        ),
        (
            "<article>a<div id=comments><article>x</article></div>b</article>y",
            ["a", "b"],
        ),
        (
            "<div class='has-sidebar'><p class='cookie-notice'>x<p>a<aside>y</aside></div>",
            ["a"],
        ),
        (
            "<div><a>Home</a> | <a>Shop</a></div><p>See <a>this</a> page",
            ["See this page"],
        ),
        ("<p hidden>x</p></div></span>a<svg/>b<button>y</button>", ["ab"]),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
    ],
    ids=[
        "spaces",
        "raw text",
        "main",
        "comments",
        "classes",
        "links",
        "stray tags",
        "depth",
    ],
)
def test_markup_rules(markup, lines):
    assert [line for line, _ in html_extraction.extract_text_lines(markup)] == lines


ARTICLE_HTML = "<h1>Title</h1><p>The story itself.</p>"
BOILERPLATE_HTML = "<div class='ad'>Buy this, and that, and much more, now!</div><nav><a>Home</a></nav>"


@pytest.mark.parametrize(
    "markup",
    [
        f"<article class='post comments-open'>{ARTICLE_HTML}</article>",
        f"<article class='post sponsored'>{ARTICLE_HTML}</article>",
        f"<div class='content-sidebar-wrap'><article>{ARTICLE_HTML}</article><p id=sidebar>x</div>",
        f"<div class='content-sidebar-wrap'>{ARTICLE_HTML}<div class='sidebar-news'>x</div></div>",
        f"<form><div class='sidebar-left'><article>{ARTICLE_HTML}</article></div></form>",
        f"<main>{ARTICLE_HTML}<div class='related-posts'><article>Next</article></div></main>",
        f"<article>{ARTICLE_HTML}<div class='share-buttons'>x</div><section id=comments>y</section>",
        f"{ARTICLE_HTML}<div id=comments><article>A comment far longer than the story.</article></div>",
        "<main><h1>Title</h1><div>Tags</div><article><p>The story itself.</article></main>",
        "<main><h1><a>Title</a></h1><p>The <a>story itself.</a><div><a>Up</a> <a>On</a></div>",
        "<article><h2 id=related-work>Title</h2><section id=market-share><p>The story itself.",
        "<article><section id=cookies><h2 id=comments>Title</h2><p>The story itself.</section>",
        "<article><dt id=menu>Title</dt><pre>The <span class='token comment'>story itself.</span>",
    ],
)
def test_removes_boilerplate_and_keeps_article_regardless_of_class_or_id(markup):
    lines = html_extraction.extract_text_lines(BOILERPLATE_HTML + markup)
    assert [line for line, _ in lines] == ["Title", "The story itself."]


def test_teaser_does_not_replace_main_content():
    lines = html_extraction.extract_text_lines(
        f"x<main>{ARTICLE_HTML}<article><p>Next</p></article></main>"
    )
    assert [line for line, _ in lines] == ["Title", "The story itself.", "Next"]


@pytest.mark.parametrize(
    "form", ["<main><p>{}</p></main>", "<main>{}</main>", "<div>{}</div>"]
)
def test_adjacent_near_duplicate_pages_keep_all_lines(spark, form):
    shared_lines = [
        f"Paragraph {n} of a story that was published twice, with one change."
        for n in "12"
    ]
    texts = [
        [*shared_lines, f"Updated on {day}, at the request of a reader."]
        for day in ("Mon", "Tue")
    ]
    rows = [
        (n, f"a.example/{n}", "".join(map(form.format, lines)))
        for n, lines in enumerate(texts)
    ]
    result = html_extraction.extract_main_text(create_df(spark, PAGE_SCHEMA, rows))
    assert [
        text.split("\n") for (text,) in collect_sorted_rows(result, "text")
    ] == texts


def test_template_removal_matches_reference_implementation(spark):
    rng, pages = random.Random(5), {}
    for page_number in range(150):
        host, folders = rng.choice("ab"), rng.choices("xyz", k=rng.randrange(3))
        # Line order is the same on every page, so the shared lines form the common subsequence.
        template = [
            f"{host} top",
            *(f"in {folders[: n + 1]}" for n in range(len(folders))),
        ]
        extras = [f"offer {n}" for n in range(5) if rng.random() < 0.6]
        lines = [
            *template,
            f"the own story of page {page_number}",
            *extras,
            f"{host} bottom",
        ]
        pages[host, "/".join(["", *folders, str(page_number)])] = lines

    expected = []
    for (host, path), lines in pages.items():
        paths = sorted(other for other_host, other in pages if other_host == host)
        index = paths.index(path)
        prefix_lengths = {
            other: [a == b for a, b in zip(path.split("/"), other.split("/"))].index(
                False
            )
            for other in paths[max(index - 1, 0) : index + 2]
            if other != path
        }
        nearest = [
            pages[host, other]
            for other in prefix_lengths
            if prefix_lengths[other] == max(prefix_lengths.values())
        ]
        content_lines = [
            line
            for line in lines
            if not all(line in other_lines for other_lines in nearest)
        ]
        expected.append((host + path, "\n".join(content_lines)))

    rows = [
        (0, "".join(url_parts), "<br>".join(lines))
        for url_parts, lines in pages.items()
    ]
    result = html_extraction.extract_main_text(create_df(spark, PAGE_SCHEMA, rows))
    assert collect_sorted_rows(result, "url", "text") == sorted(expected)


def test_lcs_mask_fully_aligns_long_repetitive_pages():
    line_ids = np.arange(6000) % 7
    assert (
        html_extraction.lcs_mask(line_ids, np.delete(line_ids, [10, 3000])).sum()
        == 5998
    )


def test_character_references_of_any_length_are_decoded():
    markup = f"<p>&#{'0' * 5000}233; &#{'9' * 5000}; &#x{'f' * 5000}; &#000000000;"
    assert html_extraction.extract_text_lines(markup) == [
        ("é \ufffd \ufffd \ufffd", False)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_lcs_mask_selects_longest_common_subsequence(left, right):
    lcs_lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, left_value in enumerate(left):
        for j, right_value in enumerate(right):
            extended_length = lcs_lengths[i, j] + (left_value == right_value)
            lcs_lengths[i + 1, j + 1] = max(
                extended_length, lcs_lengths[i, j + 1], lcs_lengths[i + 1, j]
            )
    mask = html_extraction.lcs_mask(np.array(left, int), np.array(right, int))
    remaining = iter(right)
    assert all(value in remaining for value in np.array(left)[mask])
    assert mask.sum() == lcs_lengths[-1, -1]


def test_archived_pages_match_sql(spark, corpus):
    assert_matches_sql(
        warc.archived_pages(spark, corpus), corpus, warc.ARCHIVED_PAGES_SQL
    )


def test_archives_large_duplicate_and_null_id_pages(spark, tmp_path):
    rows = [
        (1, None, "a" * 100),
        (1, None, "a" * 100),
        (None, None, "a" * 100),
        (2, None, "b"),
    ]
    large_html = F.when(F.col("page_id") == 2, F.repeat("html", 2**24)).otherwise(
        F.col("html")
    )
    warc.write_archives(
        create_df(spark, PAGE_SCHEMA, rows).withColumn("html", large_html),
        f"{tmp_path}/out",
    )
    entries = warc.read_archives(spark, f"{tmp_path}/out")
    result = entries.select(F.col("headers")["page-id"], F.length("payload"), "problem")
    assert collect_sorted_rows(result.toDF("page_id", "bytes", "problem")) == [
        (None, 100, None),
        ("1", 100, None),
        ("1", 100, None),
        ("2", 2**24, None),
    ]


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory) -> list[bytes]:
    """Write three WARC records and return them decompressed with the standard library's gzip."""
    folder = tmp_path_factory.mktemp("warc") / "archives"
    rows = [(n, f"https://a.example/{n}", f"page {n}") for n in range(3)]
    warc.write_archives(create_df(spark, PAGE_SCHEMA, rows), str(folder))
    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.glob("part-*")
    )
    return sorted(
        re.split(rb"(?=WARC/1\.1\r\n)", data)[1:], key=lambda record: record[-10:]
    )


@pytest.mark.parametrize("encode", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_corrupt_record_does_not_affect_other_records(records, encode):
    first, second, third = map(encode, records)
    for offset in range(1, len(second)):
        flipped = (
            second[:offset] + bytes([second[offset] ^ 0x55]) + second[offset + 1 :]
        )
        for corrupted in (flipped, second[:offset], second[offset:]):
            entries = list(warc.parse_archive(first + corrupted + third))
            assert sorted(
                {(entry["offset"], entry["length"]) for entry in entries}
            ) == [
                (0, len(first)),
                (len(first), len(corrupted)),
                (len(first + corrupted), len(third)),
            ]
            before, *middle, after = (entry.get("payload") for entry in entries)
            assert (before, after) == (b"page 0", b"page 2")
            assert middle in ([None], [b"page 1"], [b"page 1", None])


@pytest.mark.parametrize("level", [0, 6], ids=["stored", "deflated"])
def test_corrupt_gzip_member_yields_each_intact_record_once(records, level):
    content = b"".join(records * 300)
    member = gzip.compress(content, level)
    next_member = gzip.compress(records[0])
    wrong_checksum = member[:-8] + bytes(8)
    for corrupted, min_records in (
        (member[:-10], 897),
        (wrong_checksum, 900),
        (member[:-4], 900),
    ):
        *intact, gap = warc.parse_archive(corrupted)
        assert all(
            entry["payload"] == b"page %d" % (n % 3) for n, entry in enumerate(intact)
        )
        assert min_records <= len(intact) <= 900
        assert gap["inner_offset"] == sum(entry["inner_length"] for entry in intact)
        assert gap["inner_length"] < len(records[0]) and "gzip member" in gap["problem"]
    *_, gap, last = warc.parse_archive(wrong_checksum + next_member)
    assert (gap["length"], last["offset"], last["payload"]) == (
        len(member),
        len(member),
        b"page 0",
    )


def test_gaps_within_gzip_member_report_inner_offset_and_length(records):
    corrupted = records[1].replace(b"page 1", b"page ?")
    parts = [records[0], corrupted, records[2], corrupted, records[0]]
    entries = list(warc.parse_archive(gzip.compress(b"".join(parts))))
    sizes = list(map(len, parts))
    byte_ranges = [(entry["inner_offset"], entry["inner_length"]) for entry in entries]
    assert byte_ranges == list(zip(accumulate(sizes, initial=0), sizes))
    assert ["problem" in entry for entry in entries] == [
        part == corrupted for part in parts
    ]


def test_recover_archives_writes_records_and_logs_gaps(
    spark, records, tmp_path, caplog
):
    (tmp_path / "in").mkdir()
    members = [gzip.compress(record) for record in records]
    (tmp_path / "in/cut.warc.gz").write_bytes(b"junk" + members[0] + members[1][:50])
    (tmp_path / "in/one-member.warc.gz").write_bytes(
        gzip.compress(records[1] + records[2])
    )
    (tmp_path / "in/empty.warc").touch()

    gaps = warc.recover_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_sorted_rows(gaps, "offset", "length", "problem") == [
        (0, 4, "no record header"),
        (4 + len(members[0]), 50, "truncated gzip member"),
    ]
    recovered = spark.read.parquet(f"{tmp_path}/out/state=recovered")
    assert collect_sorted_rows(recovered, "payload") == [
        (b"page 0",),
        (b"page 1",),
        (b"page 2",),
    ]
    assert "Quarantined 54 bytes in 2 gaps" in caplog.text

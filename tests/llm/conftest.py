"""Fixtures for the sample, edge-case and empty corpora. All edge-case rows are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import create_arrow_table, get_data_folder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "address bucket budget code component_id count digest document drawn encoded error group ids "
    "kept kind length levels line n_dropped n_lines offset original payload position rank record "
    "repeats row score segment sequence_id size spans statistics target threshold votes weight"
).split()


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)

    def make_text(num_words: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(num_words))

    original = make_text(300)
    long_text = "\n".join(make_text(20) for _ in range(1500))
    texts = [
        None,
        None,
        "",
        "",
        " \t\r\n",
        "\n\n",
        "one",
        "ONE ",
        "one two three four",
        "É",
        "é",
    ]
    texts += [
        original,
        original,
        original.upper(),
        f"{original} more",
        long_text,
        f"x {long_text}",
    ]
    texts += ["nul\0byte", "no break 空白 😀", "a  \n b <|endoftext|> it's 3.5,x"]
    texts += [
        f"{make_text(9)}\n{' ' * n}Shared LINE\r\n\n{make_text(9)}\nshared line"
        for n in range(10)
    ]
    texts += [f"{make_text(9)}\nalmost shared\nalmost shared" for _ in range(9)]
    spam_texts = [f"{make_text(1).upper()}!! " * (30 + n) for n in range(8)]
    sources = ["web", "web", None, "Books", "éditions", "web", ""]
    documents = [
        (3 * n - 9, text, None, sources[n % 7], None if text is None else len(text))
        for n, text in enumerate(texts + spam_texts)
    ]
    low_quality = [*spam_texts, *(text for text in texts if not (text or "").split())]
    labels = [
        (doc_id, int(text not in low_quality), None)
        for doc_id, text, *_ in documents[1:]
    ]

    vectors = [[rng.uniform(-2, 2) for _ in range(4)] for _ in range(140)]
    vectors += [[0.5] * 4] * 12 + [[0.0] * 4, [], [1.0], [9e4, -9e4, 0.0, 1.0, 3.0]]
    embeddings = [(n - 50, vector) for n, vector in enumerate(vectors)]
    embeddings += [
        (150, None),
        (200, [None, 1.0]),
        (250, [float("nan")]),
        (251, [float("inf")]),
    ]
    embeddings += [(300, [0.0] * 4), (350, [])]

    article = f"<article><p>{make_text(40)}</p></article>"
    markup = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        article,
        article,
        article,
    ]
    markup += [
        f"<p>{long_text}",
        "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        "<a <b <!--",
    ]
    urls = [
        None,
        "",
        "no url",
        "https://a.example/x",
        "https://a.example/y\r\nPage-ID: 1",
    ]
    pages = [(n - 2, urls[n % 5], html) for n, html in enumerate(markup)]

    conversations = [
        (1, 1, "assistant", "</s>[ANSWER]\\<\\/s> <|endoftext|>\\"),
        (1, 0, "user", "<s>[INST] 空 😀\r\n"),
        (1, None, "assistant", None),
        (2, 0, None, "no role"),
        (2, 0, "tool[SAYS]", "b"),
        (2, 0, "tool[SAYS]", "a"),
        (2, 1, "assistant", long_text),
        (3, 5, "system", ""),
        (3, 5, "system", ""),
        *(
            (4, 0, "user", f"{original} {suffix}")
            for suffix in ("z", "the", "z", "aardvark", "")
        ),
        (4, 0, "user", None),
        (None, 0, "user", "no conversation"),
    ]
    return {
        "documents": documents,
        "labels": [*labels, (documents[0][0], None, None), (10**6, 1, 0)],
        "benchmark": [
            (1, None),
            (2, ""),
            (3, original),
            (3, original),
            (None, "É one 空白"),
        ],
        "embeddings": [(*row, [None, 1, 1, 2][row[0] % 4]) for row in embeddings],
        "pages": pages,
        "conversations": conversations,
    }


def write_corpus(
    folder: Path, rows_by_table: dict[str, list[tuple]], extra_columns=()
) -> str:
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(schema, rows_by_table.get(name, []))
        for column in extra_columns:
            table = table.append_column(column, pa.repeat("extra", table.num_rows))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def sample_corpus():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    """Write a corpus with nulls, empty and very long texts, ties and conflicting column names."""
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        generate_edge_case_rows(),
        CONFLICTING_COLUMNS,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), {})


@pytest.fixture(params=["sample_corpus", "awkward_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)

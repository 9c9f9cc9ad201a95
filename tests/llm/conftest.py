import pytest

from tests.llm.corpora import edge_case_rows, generate_text, write_corpus


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus with nulls in every column, duplicate rows and keys, and duplicate content on both sides of each threshold."""
    large_html, small_html = "é" * 500, "x" * 999
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            *edge_case_rows(),
            *[(n, generate_text(n % 8, 60), "en", f"s{n % 3}", 1) for n in range(12)],
        ],
        labels=[
            (0, 1, 1),
            (0, 0, 0),
            (1, 1, 0),
            (1, 1, 0),
            (2, None, None),
            (None, 1, 1),
            (5, 1, 0),
            (9000, 0, 1),
        ],
        benchmark=[
            (10, generate_text(3, 14)),
            (9, generate_text(3, 11)),
            (9, "two words"),
            (None, generate_text(4, 12)),
            (1, None),
            (2, "?!"),
        ],
        pages=[
            *[(n, f"https://example.com/{n}", large_html) for n in (3, 7, 7, 5, None)],
            *[(n, None, small_html) for n in (10, 11)],
            (12, "https://example.com/a b\r\nWARC-Type: forged", None),
            (13, "", ""),
            (None, "https://example.com/ü", "WARC/1.1\r\n\r\n" * 200),
        ],
    )

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from playmart.llm.queries import archived_pages
from playmart.llm.warc import WebArchive
from playmart.llm.warc_records import Record
from tests.compare import assert_rows
from tests.llm.corpora import assert_matches_reference_sql, generate_text, table

DUPLICATE_TEXT = generate_text(0, 300)
PAGES = [
    (
        n,
        f"https://example.com/{n}",
        DUPLICATE_TEXT if n % 3 == 0 else generate_text(n, 2 * n),
    )
    for n in range(150)
]
PAGES.append((1000, "https://example.com/long", generate_text(1, 200_000)))
CHUNKED_HTTP_HEADERS = "HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = WebArchive(spark, str(tmp_path_factory.mktemp("crawl")))
    conflicting_columns = dict.fromkeys(
        ["payload", "original", "offset"], F.lit("extra")
    )
    archive.write(
        table(spark, "pages", PAGES).withColumns(conflicting_columns).coalesce(2),
        file_bytes=20_000,
    )
    return archive


def read_records_sequentially(content):
    """Yield the header fields and content block of each WARC record in order, without using the index."""
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        length = int(fields["Content-Length"])
        assert content[length : length + 4] == b"\r\n\r\n"
        yield fields, content[:length]
        content = content[length + 4 :]


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus"])
def test_archived_pages_match_reference_sql(spark, request, as_if_large, corpus):
    assert_matches_reference_sql(spark, archived_pages, request.getfixturevalue(corpus))


def test_files_are_valid_warc_and_revisits_reference_original_response(archive):
    files = [
        list(read_records_sequentially(gzip.decompress(file.read_bytes())))
        for file in Path(archive.folder).glob("*.warc.gz")
    ]
    assert len(files) > 2 and {file[0][0]["WARC-Type"] for file in files} == {
        "warcinfo"
    }
    records = {
        fields["WARC-Record-ID"]: (fields, block)
        for file in files
        for fields, block in file[1:]
    }
    revisits = [
        (fields, block)
        for fields, block in records.values()
        if fields["WARC-Type"] == "revisit"
    ]
    assert (len(records), len(revisits)) == (len(PAGES), 49)
    for fields, block in revisits:
        original_fields, original_block = records[fields["WARC-Refers-To"]]
        assert (
            original_fields["WARC-Target-URI"] == "https://example.com/147"
            and original_block == block + DUPLICATE_TEXT.encode()
        )


def test_index_offset_and_length_match_record_boundaries(archive):
    for entry in archive.index().collect():
        member = Path(archive.folder, entry.file).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        ((fields, _),) = read_records_sequentially(gzip.decompress(member))
        assert (
            fields["WARC-Target-URI"]
            == entry.url
            == f"https://example.com/{entry.page_id}".replace("1000", "long")
        )


def test_read_returns_all_payloads_and_distributes_skewed_revisits_across_tasks(
    archive,
):
    pages = archive.read().withColumn("task", F.spark_partition_id()).collect()
    assert_rows(
        [(page.page_id, page.url, bytes(page.payload).decode()) for page in pages],
        PAGES,
    )
    assert len({page.task for page in pages if page.refers_to == 147}) >= 4


def test_rebuilt_index_matches_original_index(spark, archive, tmp_path):
    reindexed = WebArchive(spark, archive.folder, str(tmp_path / "index"))
    reindexed.build_index()
    assert_rows(reindexed.index(), archive.index())


def make_legacy_record(warc_type, url, block, *fields):
    """Build a gzipped WARC/1.0 record as written by a third-party crawler."""
    header = [
        "WARC/1.0",
        f"WARC-Type: {warc_type}",
        f"WARC-Target-URI:\r\n <{url}>",
        *fields,
        f"Content-Length:{len(block)}",
    ]
    return gzip.compress("\r\n".join([*header, "", block, "", ""]).encode())


def test_indexes_and_reads_third_party_warc_files(spark, tmp_path):
    ok = "HTTP/1.1 200 OK\r\n\r\n"
    first_file = (
        make_legacy_record("request", "a", "GET /")
        + make_legacy_record("response", "a", ok + "hello")
        + make_legacy_record("response", "b", ok)
    )
    known_digest, missing_digest = (
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(body).hexdigest()}"
        for body in (b"hello", b"gone")
    )
    second_file = (
        make_legacy_record("revisit", "c", ok, known_digest)
        + make_legacy_record("revisit", "d", ok, missing_digest)
        + make_legacy_record("revisit", "e", ok)
    )
    (tmp_path / "day 2").mkdir()
    for name, content in {
        "1.warc.gz": first_file,
        "day 2/1.warc.gz": second_file,
        "2.warc.gz": b"",
        "log.txt": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    archive = WebArchive(spark, str(tmp_path))
    archive.build_index()
    payloads = archive.read().select("url", F.col("payload").cast("string"))
    assert_rows(
        payloads, [("a", "hello"), ("b", ""), ("c", "hello"), ("d", None), ("e", None)]
    )
    # Simulate a truncated file.
    (tmp_path / "3.warc.gz").write_bytes(first_file[:-5])
    with pytest.raises(PythonException, match="3.warc.gz is damaged"):
        WebArchive(spark, str(tmp_path), str(tmp_path / "again")).build_index()


def test_reads_chunked_responses_with_raw_or_decoded_digest_and_case_insensitive_headers(
    spark, tmp_path
):
    raw_body = "2\r\nhe\r\n3\r\nllo\r\n0\r\n\r\n"
    decoded_digest, raw_digest = (
        f"sha1:{hashlib.sha1(body.encode()).hexdigest()}"
        for body in ("hello", raw_body)
    )
    records = [
        make_legacy_record(
            "response",
            "a",
            CHUNKED_HTTP_HEADERS + raw_body,
            f"WARC-Payload-Digest: {decoded_digest}",
        ),
        make_legacy_record(
            "response",
            "b",
            CHUNKED_HTTP_HEADERS + raw_body,
            f"WARC-PAYLOAD-DIGEST: {raw_digest}",
        ),
        make_legacy_record("response", "c", CHUNKED_HTTP_HEADERS + raw_body),
        make_legacy_record(
            "revisit", "d", CHUNKED_HTTP_HEADERS, f"warc-payload-digest: {raw_digest}"
        ),
    ]
    (tmp_path / "1.warc.gz").write_bytes(b"".join(records))
    archive = WebArchive(spark, str(tmp_path))
    archive.build_index()
    assert_rows(
        archive.read().select("url", F.col("payload").cast("string")),
        [(url, "hello") for url in "abcd"],
    )


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            "A;name=value\r\n0\r\n\r\n56789\r\n0\r\nExpires: never\r\n\r\n",
            "0\r\n\r\n56789",
        ),
        ("2\r\nhe\r\nff\r\ncut", "hecut"),
        ("2\r\nhe\r\nf", "he"),
        ("<p>already joined", "<p>already joined"),
        ("1\r\nalready joined", "1\r\nalready joined"),
        ("0\r\n\r\n", ""),
        ("", ""),
    ],
)
def test_chunked_decoding_recovers_payload_from_edge_case_bodies(body, payload):
    assert (
        Record({}, (CHUNKED_HTTP_HEADERS + body).encode()).payload() == payload.encode()
    )


def test_selective_read_skips_other_byte_ranges_and_full_read_detects_corruption(
    spark, tmp_path
):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(table(spark, "pages", PAGES[:10]).coalesce(1))
    entry = archive.index().filter("page_id = 5").first()
    # Simulate a corrupt record.
    with open(tmp_path / entry.file, "r+b") as file:
        file.seek(entry.offset + 30)
        file.write(bytes(20))
    selected = archive.read(archive.index().filter("page_id IN (3, 4, 7)"))
    assert_rows(
        selected.select("page_id", "url", F.col("payload").cast("string")),
        [PAGES[n] for n in (3, 4, 7)],
    )
    with pytest.raises(PythonException):
        archive.read().collect()

"""Read and write indexed web archives (WARC).

The writer stores each record's file, offset, length, URL and payload digest in a Parquet index. The reader takes
index rows selected by a filter or join, sorts their byte ranges and coalesces nearby ranges, so read cost scales
with the selection rather than the archive size. Existing crawler output can be indexed in a single pass.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.files import MAX_READ, open_file, publishing, read_ranges
from playmart.llm.tasks import map_records
from playmart.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    RESPONSE,
    REVISIT,
    Record,
    format_digest,
    build_http_header,
    scan_records,
    escape_target_uri,
)
from playmart.operators.skew import skew_join
from playmart.session import shuffle_partitions
from playmart.sources.listing import list_files
from playmart.storage import Folder, scratch_folder

_CAPTURE_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string"
_INDEX_SCHEMA = f"{_CAPTURE_SCHEMA}, file string, offset long, length long"
_PAGE_ID = "Page-ID"
_REFERRED_PAGE_ID = "Refers-To-Page-ID"


@dataclass(frozen=True)
class WebArchive:
    """A folder of ``.warc.gz`` files and their index. Files missing from the index are orphans from failed tasks.

    The index is stored in the ``index`` subfolder, or in ``index_folder`` if set (useful for read-only archives).
    """

    spark: SparkSession
    folder: str
    index_folder: str | None = None

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        file_bytes: int = 1 << 30,
        captured_at: datetime | None = None,
    ) -> None:
        """Write one record per (page_id, url, html) row to a new folder, with the UTF-8 encoded HTML as the payload.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a
        response and the others as revisits of it. Rows tied for that id are all responses, and null ids sort lowest.
        Null HTML becomes an empty payload. A missing URL is ``about:blank`` in the record but unchanged in the index.
        Files roll over after reaching ``file_bytes``, so records are never split. Empty input produces an empty index.
        """
        target = Folder(self.spark, self.folder)
        if target.names():
            raise FileExistsError(f"{target.path} is not empty")
        target.create()
        date = (
            (captured_at or datetime.now(timezone.utc))
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        payload = F.coalesce("html", F.lit("")).cast("binary")
        captures_df = pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8("url").alias("url"),
            payload.alias("payload"),
            F.sha1(payload).alias("payload_digest"),
        )
        with scratch_folder(self.spark) as scratch:
            digests_df = scratch.keep(
                captures_df.withColumn("size", F.length("payload")).drop("payload")
            )
            originals_df = scratch.keep(
                _find_original_captures(
                    digests_df.filter(F.col("size") >= min_revisit_bytes)
                )
            )
            joined_df = skew_join(
                captures_df, originals_df, "payload_digest", "left", like=digests_df
            )
            index_df = map_records(
                joined_df,
                partial(_write_files, target.path, date, file_bytes),
                _INDEX_SCHEMA,
            )
            index_df.write.parquet(self._index_path())

    def build_index(self) -> None:
        """Index the response and revisit records in all existing ``.warc.gz`` files under the folder.

        Files are not modified. Each record must be a separate gzip member, and corrupt files raise an error. Other
        record types are skipped. ``page_id`` is null unless the record has one. With no files, the index is empty.
        """
        files_df = list_files(self.spark, self.folder).filter(
            F.col("file_path").endswith(".warc.gz")
        )
        partitioned_df = files_df.repartition(
            shuffle_partitions(self.spark), "file_path"
        )
        index_df = map_records(
            partitioned_df,
            partial(_index_files, Folder(self.spark, self.folder).path),
            _INDEX_SCHEMA,
        )
        index_df.write.parquet(self._index_path())

    def index(self) -> DataFrame:
        """Return one row per record: page_id, url, record_type, refers_to, payload_digest, file, offset and length."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(self._index_path())

    def read(self, selected_df: DataFrame | None = None) -> DataFrame:
        """Read the records for the selected index rows (all by default), including their ``payload``.

        Revisits resolve to their response's payload even if it wasn't selected, or to null if it isn't in the archive.
        A digest mismatch raises an error. Chunked transfer encoding is decoded, but compressed pages stay compressed.
        """
        selected_df = (self.index() if selected_df is None else selected_df).select(
            self.index().columns
        )
        is_revisit = F.col("record_type") == REVISIT
        revisits_df = self._fetch(selected_df.filter(is_revisit), _parse_record).drop(
            "payload"
        )
        responses_by_digest = self.index().filter(~is_revisit).groupBy("payload_digest")
        locations_df = responses_by_digest.agg(
            F.min(F.struct("file", "offset", "length")).alias("place")
        )
        joined_df = skew_join(
            revisits_df,
            locations_df,
            "payload_digest",
            "left",
            like=selected_df.filter(is_revisit),
        )
        resolved_df = self._fetch(
            joined_df.select(*revisits_df.columns, "place.*"), _resolve_payload
        )
        return self._fetch(selected_df.filter(~is_revisit), _parse_record).unionByName(
            resolved_df
        )

    def _index_path(self) -> str:
        return self.index_folder or f"{self.folder}/index"

    def _fetch(
        self, entries_df: DataFrame, parse_fn: Callable[[dict, Record], dict]
    ) -> DataFrame:
        folder = Folder(self.spark, self.folder).path
        # Each index row expands to a full payload, so fix the partition count rather than let AQE base it on row size.
        # Including page_id spreads the revisits of a heavily duplicated response across multiple tasks.
        partitioned_df = entries_df.repartitionByRange(
            shuffle_partitions(self.spark), "file", "offset", "page_id"
        )

        def fetch_records(requests: Iterator[dict]) -> Iterator[dict]:
            for is_stored, group in groupby(
                requests, lambda request: request["file"] is not None
            ):
                if is_stored:
                    yield from (
                        parse_fn(entry, Record.unpack(member))
                        for entry, member in read_ranges(folder, group)
                    )
                else:
                    yield from group

        return map_records(
            partitioned_df.sortWithinPartitions("file", "offset"),
            fetch_records,
            f"{_CAPTURE_SCHEMA}, payload binary",
        )


def _find_original_captures(digests_df: DataFrame) -> DataFrame:
    """For each duplicated payload, select the page to store as the original response."""
    counts_df = digests_df.groupBy("payload_digest").agg(
        F.count("*").alias("copies"),
        F.max(F.struct("page_id", "url")).alias("original"),
    )
    return counts_df.filter(F.col("copies") > 1).drop("copies")


def _write_files(
    folder: str, date: str, file_bytes: int, captures: Iterator[dict]
) -> Iterator[dict]:
    for first_capture in captures:
        file_name = f"{uuid4().hex}.warc.gz"
        with publishing(f"{folder}/{file_name}") as file:
            file.write(_build_warcinfo_record(file_name, date).pack())
            for capture in chain([first_capture], captures):
                record = _build_capture_record(capture, folder, date)
                offset, length = file.tell(), file.write(record.pack())
                yield _extract_metadata(record) | {
                    "url": capture["url"],
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                }
                if file.tell() >= file_bytes:
                    break


def _index_files(folder: str, files: Iterator[dict]) -> Iterator[dict]:
    for file_name in (file["file_path"] for file in files):
        with pa.input_stream(
            open_file(f"{folder}/{file_name}"), compression=None, buffer_size=MAX_READ
        ) as stream:
            try:
                for offset, length, record in scan_records(stream):
                    if record.fields.get("WARC-Type") in (RESPONSE, REVISIT):
                        url = (
                            record.fields.get("WARC-Target-URI", "").strip("<>") or None
                        )
                        yield _extract_metadata(record) | {
                            "url": url,
                            "file": file_name,
                            "offset": offset,
                            "length": length,
                        }
            except (ValueError, zlib.error) as exc:
                raise ValueError(f"{file_name} is damaged: {exc}") from exc


def _build_warcinfo_record(file_name: str, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: playmart\r\nformat: WARC File Format 1.1\r\n")


def _build_capture_record(capture: dict, folder: str, date: str) -> Record:
    original = capture["original"]
    http_header = build_http_header(len(capture["payload"]))
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": escape_target_uri(capture["url"]),
        "WARC-Payload-Digest": format_digest(capture["payload_digest"]),
        "Content-Type": "application/http; msgtype=response",
        _PAGE_ID: capture["page_id"],
    }
    if original is None:
        return Record(fields, http_header + capture["payload"])
    # Use a deterministic record id for the original so that tasks can reference it without coordinating.
    original_key = repr(
        (folder, capture["payload_digest"], original["page_id"], original["url"])
    )
    original_id = f"<{uuid5(NAMESPACE_URL, original_key).urn}>"
    if original["page_id"] == capture["page_id"]:
        id_override = (
            {"WARC-Record-ID": original_id} if original["url"] == capture["url"] else {}
        )
        return Record(fields | id_override, http_header + capture["payload"])
    revisit_fields = {
        "WARC-Type": REVISIT,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        _REFERRED_PAGE_ID: original["page_id"],
    }
    return Record(fields | revisit_fields, http_header)


def _extract_metadata(record: Record) -> dict:
    page_id, refers_to = (
        record.fields.get(name) for name in (_PAGE_ID, _REFERRED_PAGE_ID)
    )
    return {
        "page_id": None if page_id is None else int(page_id),
        "record_type": record.fields["WARC-Type"],
        "refers_to": None if refers_to is None else int(refers_to),
        "payload_digest": record.payload_digest(),
    }


def _parse_record(entry: dict, record: Record) -> dict:
    metadata = _extract_metadata(record) | {"url": entry["url"]}
    if metadata["payload_digest"] != entry["payload_digest"]:
        raise ValueError(
            f"{entry['file']} holds another record at byte {entry['offset']} than its index says"
        )
    return (
        metadata
        if metadata["record_type"] == REVISIT
        else _resolve_payload(metadata, record)
    )


def _resolve_payload(capture: dict, response: Record) -> dict:
    """Validate the response against the capture's digest and return the capture with its payload.

    The WARC standard specifies a digest of the payload, but many crawlers hash the raw HTTP body, so both are accepted.
    """
    payload = response.payload()
    digest = capture["payload_digest"]
    if (
        hashlib.sha1(payload).hexdigest() != digest
        and hashlib.sha1(response.http_body()).hexdigest() != digest
    ):
        raise ValueError(
            f"the payload of page {capture['page_id']} doesn't match its digest"
        )
    return capture | {"payload": payload}

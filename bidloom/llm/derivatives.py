"""Metadata and plain-text conversion records, derived from the responses in a web archive."""

import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidloom.llm.documents import use_small_batches
from bidloom.llm.pages import Page, read_page
from bidloom.llm.warc import Message, build_record, digest_matches, compute_digest
from bidloom.llm.words import split_by_size

_BATCH_BYTES = 2 << 20

_OUTPUT_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "http_status": pa.int32(),
        "source_payload_digest": pa.string(),
        "source_verified": pa.bool_(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Derive a ``metadata`` and a ``conversion`` record from every response in ``record``.

    The metadata record is JSON containing the response's complete WARC and HTTP headers in their
    original order, plus its digests, title, meta tags and links. The conversion record contains all
    visible text as UTF-8; it is empty for an empty page and omitted for a non-text payload. Both
    reference the response in ``WARC-Refers-To`` and copy its target URI and date. The metadata
    record also references the conversion record.

    Each row has the serialized ``record`` and its main fields as columns. ``source_verified``
    indicates whether the response's declared digests match, and is null if it has none. New ids are
    hashes of the response, so reruns and duplicate rows produce identical records. Other record
    types are skipped. A null, malformed or truncated record produces one row with ``problem`` set
    and no record; an unreadable body produces only the metadata row, with ``problem`` set. Other
    input columns are ignored. No shuffle is required.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["record"]).fill_null(0).to_numpy()
            for start, end in split_by_size(sizes, _BATCH_BYTES):
                raw_records = batch["record"][start:end].to_pylist()
                rows = [
                    row
                    for raw_record in raw_records
                    for row in _derive(raw_record or b"")
                ]
                yield pa.RecordBatch.from_pylist(rows, _OUTPUT_SCHEMA)

    use_small_batches(records)
    binary_records = records.select(F.col("record").cast("binary").alias("record"))
    return binary_records.mapInArrow(process_batches, from_arrow_schema(_OUTPUT_SCHEMA))


def _derive(raw_record: bytes) -> Iterator[dict]:
    source = Message.parse(raw_record)
    length = source.declared_length()
    row = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
    }
    if length is None or not row["refers_to"] or not row["warc_date"]:
        yield {**row, "problem": "not a WARC record"}
    elif len(source.body) < length:
        yield {**row, "problem": "cut off"}
    elif (source.get("WARC-Type") or "").lower() == "response":
        yield from _derive_response(source, source.body[:length], row)


def _derive_response(source: Message, block: bytes, row: dict) -> Iterator[dict]:
    status_match = re.match(rb"HTTP/\S+ +([0-9]{3})\b", block)
    response = Message.parse(block) if status_match else Message("", [], block)
    try:
        page = read_page(response) if status_match else Page()
    except ValueError as error:
        page, row = Page(), {**row, "problem": str(error)}

    digest_inputs = {"WARC-Block-Digest": block, "WARC-Payload-Digest": response.body}
    digests = {
        name: source.get(name) or compute_digest(data)
        for name, data in digest_inputs.items()
    }
    digest_checks = {
        digest_matches(source.get(name), data) for name, data in digest_inputs.items()
    } - {None}
    row = {
        **row,
        "http_status": int(status_match[1]) if status_match else None,
        "source_payload_digest": digests["WARC-Payload-Digest"],
        "source_verified": all(digest_checks) if digest_checks else None,
    }

    def make_record_id(warc_type: str) -> str:
        name = f"{row['refers_to']} {digests['WARC-Block-Digest']} {warc_type}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def build_row(
        warc_type: str,
        content_type: str,
        content: str,
        concurrent_to: str | None = None,
    ) -> dict:
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Date": row["warc_date"],
            "WARC-Target-URI": row["target_uri"],
            "WARC-Refers-To": row["refers_to"],
            "WARC-Concurrent-To": concurrent_to,
            "Content-Type": content_type,
        }
        record = build_record(fields, content.encode())
        return {
            **row,
            "warc_type": warc_type,
            "record_id": record_ids[warc_type],
            "record": record,
        }

    warc_types = ["metadata"] if page.text is None else ["metadata", "conversion"]
    record_ids = {warc_type: make_record_id(warc_type) for warc_type in warc_types}
    metadata = {
        "warc": {"version": source.first_line, "headers": source.fields},
        "http": {"status_line": response.first_line, "headers": response.fields},
        "digests": {**digests, "verified": row["source_verified"]},
        "payload_length": len(response.body),
        "page": {"title": page.title, "metas": page.metas, "links": page.links},
    }
    metadata_json = json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))
    yield build_row(
        "metadata", "application/json", metadata_json, record_ids.get("conversion")
    )
    if page.text is not None:
        yield build_row("conversion", "text/plain; charset=utf-8", page.text)

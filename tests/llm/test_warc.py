"""Test that WARC archives round-trip exactly. The pages, forged records and corrupt files are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pytest

from clinlake.llm.warc import read_warc, write_warc
from clinlake.llm.warc_records import encode_record
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.samples import december_timestamp, make_df, write_tree

FORGED_RECORD = encode_record(
    {"WARC-Type": "resource", "Page-ID": "-1"}, b"forged", compress=False
)


def make_pages_df(spark, rows):
    return make_df(spark, "page_id bigint, url string, html string", rows)


def summarize_record(record):
    page_ids = (record.headers.get(name) for name in ("page-id", "refers-to-page-id"))
    return *page_ids, record.record_type, record.payload_bytes, record.payload_digest


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.mark.parametrize(
    ("compress", "split_bytes"),
    [(False, 97), (False, 5000), (True, 700), (True, 2**22)],
)
def test_round_trips_pages_with_embedded_warc_content(
    spark, tmp_path, compress, split_bytes
):
    texts = [
        None,
        "",
        "é😀",
        FORGED_RECORD.decode() * 40,
        "WARC/1.1\r\n" * 50,
        "\r\n\r\nx",
        generate_text(0, 3000),
    ]
    texts += [generate_text(seed % 20, 30) for seed in range(30)]
    pages_df = make_pages_df(
        spark,
        [
            (page_id, f"http://host.example/{page_id}", html)
            for page_id, html in enumerate(texts)
        ],
    )
    written_files = write_warc(
        pages_df.repartition(2), str(tmp_path), december_timestamp(1), compress=compress
    ).collect()
    assert sum(row.records for row in written_files) == len(texts)

    records = read_warc(spark, str(tmp_path), split_bytes).collect()
    records.sort(key=lambda record: int(record.headers["page-id"]))
    texts = [html or "" for html in texts]
    for page_id, (record, html) in enumerate(zip(records, texts, strict=True)):
        original_page_id = texts.index(html)
        reference_and_type = (
            (None, "response")
            if original_page_id == page_id
            else (str(original_page_id), "revisit")
        )
        assert summarize_record(record) == (
            str(page_id),
            *reference_and_type,
            len(html.encode()),
            digest(html),
        )
        assert record.payload == (
            html.encode() if original_page_id == page_id else None
        )
        assert record.url == f"http://host.example/{page_id}"
        original_record_id = record.headers.get(
            "warc-refers-to", record.headers["warc-record-id"]
        )
        assert original_record_id == records[original_page_id].headers["warc-record-id"]
    content = (tmp_path / written_files[0].file).read_bytes()
    assert (gzip.decompress(content) if compress else content).startswith(
        b"WARC/1.1\r\nWARC-Type: re"
    )


def test_gzip_members_inside_payload_are_not_parsed_as_records(spark, tmp_path):
    nested_members = gzip.compress(FORGED_RECORD) * 30
    outer_member = zlib.compress(
        encode_record({"WARC-Type": "resource"}, nested_members, compress=False),
        level=0,
        wbits=31,
    )
    input_dir = write_tree(
        tmp_path,
        {
            "deep/a.warc.gz": outer_member * 3,
            "notes.txt": FORGED_RECORD,
            "empty.warc": b"",
        },
    )
    records = (
        read_warc(spark, input_dir, split_bytes=500)
        .select("offset", "payload")
        .collect()
    )
    assert sorted(map(tuple, records)) == [
        (index * len(outer_member), nested_members) for index in range(3)
    ]


def test_flags_corrupt_record_and_skips_rest_of_file(spark, tmp_path):
    gzip_member = gzip.compress(FORGED_RECORD)
    files = {
        "cut.warc": (FORGED_RECORD * 5)[:-3],
        "torn.warc": FORGED_RECORD + b"?" + FORGED_RECORD * 9,
        "cut.warc.gz": (gzip_member * 3)[:-1],
    }
    records = read_warc(spark, write_tree(tmp_path, files), split_bytes=150).collect()
    assert sum(record.record_type == "resource" for record in records) == 4 + 1 + 2
    assert {
        record.file: record.offset
        for record in records
        if record.record_type == "damaged"
    } == {
        "cut.warc": 4 * len(FORGED_RECORD),
        "torn.warc": len(FORGED_RECORD),
        "cut.warc.gz": 2 * len(gzip_member),
    }


def test_handles_edge_case_rows_and_small_payloads(spark, tmp_path):
    long_url = "http://host.example/\r\nWARC-Type: x" + "y" * 20_000
    rows = [
        (1, None, "ab"),
        (2, long_url, "ab"),
        (3, "", "abc"),
        (3, "", "abc"),
        (None, "u", "abc"),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, rows), "digest", "payload", "original"
    )
    write_warc(
        pages_df,
        str(tmp_path / "odd"),
        december_timestamp(1),
        min_revisit_bytes=3,
        compress=False,
    )
    records = read_warc(spark, str(tmp_path / "odd")).collect()
    assert sorted((summarize_record(record)[:3] for record in records), key=str) == [
        *((page_id, None, "response") for page_id in "1233"),
        (None, "3", "revisit"),
    ]
    assert {record.url[:41] for record in records} == {
        "about:blank",
        "u",
        "http://host.example/%0D%0AWARC-Type:%20xy",
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "odd"), december_timestamp(1))

    assert write_warc(
        pages_df.limit(0), str(tmp_path / "none"), december_timestamp(1)
    ).isEmpty()
    assert read_warc(spark, str(tmp_path / "none")).isEmpty()

"""Test that WARC archives are well-formed, deduplicate payloads, and round-trip their input."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from seatsweep.llm import queries, warc
from seatsweep.llm.warc_format import REVISIT_PROFILE, compress_record, read_records
from tests.builders import make_df, sorted_values
from tests.llm.corpora import (
    read_generated_values,
    generated_folder,
    with_conflicting_columns,
)

# Synthetic test pages; one payload imitates a WARC record boundary.
WARC_INJECTION_HTML = "<p>é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (1, "http://a.example/1", WARC_INJECTION_HTML),
    (7, "http://a.example/7", WARC_INJECTION_HTML),
    (3, "http://a.example/a b\r\nWARC-Type: x", WARC_INJECTION_HTML),
    (None, "http://a.example/none", WARC_INJECTION_HTML),
    (4, None, None),
    (2, "http://a.example/2", ""),
    (5, "http://a.example/long", "long " * 400_000),
    (6, "http://a.example/twice", "twice"),
    (6, "http://a.example/twice", "twice"),
]


def digest(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_captures(spark, rows=PAGES):
    pages = make_df(spark, "page_id long, url string, html string", rows).coalesce(2)
    pages = with_conflicting_columns(
        pages, "payload payload_digest record_type original"
    )
    return warc.build_page_captures(pages, datetime(2024, 6, 30, tzinfo=UTC))


@pytest.fixture(scope="module")
def deduplicated(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc")
    warc.write_archives(make_captures(spark), str(folder / "crawl"))
    crawl_df = warc.read_archives(spark, str(folder / "crawl"))
    warc.write_archives(
        warc.deduplicate(crawl_df), str(folder / "unique"), records_per_file=2
    )
    return folder / "unique"


def test_largest_page_id_retains_payload(spark, deduplicated):
    stored_df = warc.read_archives(spark, str(deduplicated))
    payload_bytes = len(WARC_INJECTION_HTML.encode())
    resolved_df = warc.resolve_revisits(stored_df)
    assert sorted_values(
        resolved_df, "page_id payload_bytes record_type refers_to"
    ) == [
        (None, payload_bytes, "revisit", 7),
        (1, payload_bytes, "revisit", 7),
        (2, 0, "revisit", 4),
        (3, payload_bytes, "revisit", 7),
        (4, 0, "response", None),
        (5, 2_000_000, "response", None),
        (6, 5, "response", None),
        (6, 5, "response", None),
        (7, payload_bytes, "response", None),
    ]
    assert sorted_values(
        stored_df.where("page_id IN (3, 4, 7)"), "page_id url payload"
    ) == [
        (3, "http://a.example/a%20b%0D%0AWARC-Type:%20x", None),
        (4, None, b""),
        (7, "http://a.example/7", WARC_INJECTION_HTML.encode()),
    ]


def test_each_record_is_a_gzip_member_with_consistent_regenerated_headers(deduplicated):
    headers_by_id = {}
    for file in deduplicated.glob("*.warc.gz"):
        remaining, records = file.read_bytes(), []
        while remaining:
            decompressor = zlib.decompressobj(31)
            header_bytes, _, block = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            version, *lines = header_bytes.decode().split("\r\n")
            headers, remaining = (
                dict(line.split(": ", 1) for line in lines),
                decompressor.unused_data,
            )
            assert (
                decompressor.eof
                and version == "WARC/1.1"
                and block.endswith(b"\r\n\r\n")
            )
            assert int(headers["Content-Length"]) == len(block) - 4
            assert headers["WARC-Block-Digest"] == f"sha1:{digest(block[:-4])}"
            records.append(headers)
        warcinfo, *captures = records
        assert warcinfo["WARC-Type"] == "warcinfo" and 1 <= len(captures) <= 2
        assert {headers["WARC-Warcinfo-ID"] for headers in captures} == {
            warcinfo["WARC-Record-ID"]
        }
        headers_by_id |= {headers["WARC-Record-ID"]: headers for headers in captures}
    revisits = [
        headers
        for headers in headers_by_id.values()
        if headers["WARC-Type"] == "revisit"
    ]
    assert len(revisits) == 4
    for revisit in revisits:
        original = headers_by_id[revisit["WARC-Refers-To"]]
        assert (original["WARC-Type"], revisit["WARC-Profile"]) == (
            "response",
            REVISIT_PROFILE,
        )
        assert revisit["WARC-Payload-Digest"] == original["WARC-Payload-Digest"]
        assert revisit["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]
        assert (
            revisit["WARC-Refers-To-Date"]
            == original["WARC-Date"]
            == "2024-06-30T00:00:00Z"
        )


@pytest.mark.usefixtures("many_partitions")
def test_repoints_existing_revisits_to_new_original_and_preserves_orphans(
    spark, deduplicated, monkeypatch
):
    monkeypatch.setattr("seatsweep.scratch.MAX_LOOKUP_BYTES", 0)
    stored_df = warc.read_archives(spark, str(deduplicated)).where(
        "page_id IN (1, 2, 7)"
    )
    merged_df = warc.deduplicate(
        stored_df.unionByName(
            make_captures(spark, [(9, "http://b.example", WARC_INJECTION_HTML)])
        )
    )
    assert sorted_values(
        warc.resolve_revisits(merged_df), "page_id record_type refers_to"
    ) == [
        (1, "revisit", 9),
        (2, "revisit", None),
        (7, "revisit", 9),
        (9, "response", None),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_duplicate_payloads_do_not_skew_partitions_when_broadcast_is_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr("seatsweep.scratch.MAX_LOOKUP_BYTES", 0)
    pages = [
        (n, f"http://a.example/{n}", "copy" if n % 2 else f"page {n}")
        for n in range(1400)
    ]
    deduplicated_df = warc.deduplicate(make_captures(spark, pages)).withColumn(
        "task", F.spark_partition_id()
    )
    rows = deduplicated_df.select("task", "record_type", "original.page_id").toPandas()
    assert rows.page_id[rows.record_type == "revisit"].tolist() == [1399] * 699
    assert rows.task.value_counts().max() < len(pages) / 5


def test_deduplication_skips_payloads_below_min_size(spark):
    revisits = warc.deduplicate(make_captures(spark), 1).where(
        "record_type = 'revisit'"
    )
    assert sorted_values(revisits, "page_id") == [(None,), (1,), (3,)]


def test_compressed_16_mib_record_ends_with_zero_byte():
    member = compress_record(bytes(1 << 24), 1)
    assert member[-1] == 0 and gzip.decompress(member) == bytes(1 << 24)


def test_reads_uncompressed_archives_and_rejects_corrupt_ones():
    # Synthetic archive, deliberately corrupted below.
    archive = (
        b"WARC/1.0\r\nwarc-type: request\r\nNote: a\r\n b\r\nContent-Length: 2\r\n\r\n"
    )
    archive += b"hi\r\n\r\n"
    ((headers, block),) = read_records(archive)
    assert (headers["note"], block) == ("a b", b"hi")
    for corrupt_archive in (archive[:-5], archive + b"junk"):
        with pytest.raises(ValueError, match="WARC record"):
            list(read_records(corrupt_archive))


def test_payload_sizes_and_digests_match_generated_pages(spark):
    payloads = {
        n: html.encode()
        for n, html in read_generated_values("pages", "page_id", "html").items()
    }
    result = queries.warc_revisits(spark, generated_folder())
    assert sorted_values(result, "page_id payload_bytes payload_digest") == [
        (page_id, len(payload), digest(payload))
        for page_id, payload in sorted(payloads.items())
    ]

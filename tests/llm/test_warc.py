import gzip
import hashlib
import io
import zlib

import pytest

from panelcast.llm import jobs, jobs_sql, shards, warc, warc_format
from tests.llm.corpus import create_pages_df, prose
from tests.support import assert_matches_sql, assert_same_rows

LARGE = "é" * 500
SMALL = "x" * 999
LONELY = "y" * 1000
# Synthetic pages designed to break WARC record framing.
ROWS = [
    *((n, f"https://example.org/{n}", prose(n, 2000)) for n in range(200)),
    *((n, "https://example.org/copy", LARGE) for n in (300, 302, -301, None)),
    *((n, "https://example.org/small", SMALL) for n in (310, 311)),
    *[(320, "https://example.org/twice", LONELY)] * 2,
    (330, None, None),
    (
        331,
        "https://example.org/a b\r\nWARC-Type: revisit/é",
        "\r\n\r\nWARC/1.1\r\n\r\n",
    ),
    (332, "", prose(999, 300_000)),
]
FILE_BYTES = 200_000


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("archives")
    return output_dir, warc.write_archives(
        create_pages_df(spark, ROWS), str(output_dir), FILE_BYTES
    )


def test_payloads_round_trip_directly_or_via_revisit_records(spark, written):
    records = (
        warc.read_archives(spark, str(written[0])).orderBy("file", "offset").collect()
    )
    records_by_id = {record.record_id: record for record in records}
    payloads = [
        bytes(records_by_id[r.refers_to_record or r.record_id].payload) for r in records
    ]
    assert len(records_by_id) == len(ROWS)
    assert_same_rows(
        zip((record.page_id for record in records), payloads),
        [(page_id, (html or "").encode()) for page_id, _, html in ROWS],
    )
    assert [r.page_id for r in records] == [
        None,
        *sorted(n for n, *_ in ROWS if n is not None),
    ]
    for record, payload in zip(records, payloads):
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
    revisits = [(r.page_id, r.refers_to) for r in records if r.record_type == "revisit"]
    assert revisits == [(None, 302), (-301, 302), (300, 302), (320, 320)]

    content = (written[0] / records[50].file).read_bytes()[records[50].offset :]
    assert (
        zlib.decompressobj(31).decompress(content).endswith(payloads[50] + b"\r\n\r\n")
    )


def test_files_roll_over_at_size_limit_and_match_manifest(written):
    output_dir, manifest = written
    names = [file["name"] for file in manifest["files"]]
    assert sorted(path.name for path in output_dir.glob("*warc*")) == names
    assert len(names) > len({name.split("-")[1] for name in names}) > 1
    for file in manifest["files"]:
        content = (output_dir / file["name"]).read_bytes()
        assert hashlib.sha256(content).hexdigest() == file["sha256"]
        assert len(content) <= FILE_BYTES or file["records"] == 1
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )


def test_output_is_independent_of_row_order_and_partitioning(spark, written, tmp_path):
    shuffled_df = create_pages_df(spark, reversed(ROWS)).repartition(3)
    assert warc.write_archives(shuffled_df, str(tmp_path), FILE_BYTES) == written[1]


def test_atomic_write_is_visible_only_after_commit(tmp_path):
    abandoned, first, second = (
        shards.AtomicFileWriter(f"file:{tmp_path}", "a.gz") for _ in range(3)
    )
    abandoned.write(b"who")
    assert not (tmp_path / "a.gz").exists()
    for writer in (first, second):
        writer.write(b"whole")
    assert (
        first.commit() == second.commit()
        and (tmp_path / "a.gz").read_bytes() == b"whole"
    )


def test_rejects_truncated_and_corrupt_records():
    record = warc_format.build_page_record(
        warc_format.Capture("<a>", 1, "u", "d"), b"payload"
    )
    with pytest.raises(ValueError, match="cut off"):
        list(warc_format.read_pages(io.BytesIO(record + record[:-3])))
    corrupt_record = gzip.compress(
        gzip.decompress(record).replace(b"payload", b"PAYLOAD")
    )
    with pytest.raises(ValueError, match="digest"):
        list(warc_format.read_pages(io.BytesIO(corrupt_record)))


def test_empty_input_writes_manifest_with_no_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        warc.read_archives(spark, str(tmp_path))
    assert warc.write_archives(create_pages_df(spark, []), str(tmp_path))["files"] == []
    assert warc.read_archives(spark, str(tmp_path)).count() == 0


def test_web_archives_job_matches_reference_sql(spark, data_dir):
    records_df = jobs.web_archives(spark, data_dir)
    assert_matches_sql(records_df, jobs_sql.ARCHIVE_RECORDS, data_dir)

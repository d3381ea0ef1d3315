"""Tests for WARC I/O and fixity audits, using synthetic pages and simulated corruption."""

import gzip
import hashlib
import re

import pytest

from landfall.llm.__main__ import main
from landfall.llm.fixity import MerkleTree, audit, audit_replica
from landfall.llm.warc import compute_record_digests, write_warc
from tests.llm.prose import generate_text, collect_concurrently
from tests.tables import make_dataframe


def make_warc_record(record_id: int, payload: bytes | None = None) -> bytes:
    payload = (
        generate_text(record_id, 300).encode() + b"\xff\x00"
        if payload is None
        else payload
    )
    header = b"WARC/1.0\r\nWARC-Record-ID: <r%d>\r\nContent-Length: %d\r\n\r\n"
    return header % (record_id, len(payload)) + payload + b"\r\n\r\n"


RECORDS = [make_warc_record(i) for i in range(100)]
OFFSETS = [sum(map(len, RECORDS[:i])) for i in range(101)]
WARC_BYTES = b"".join(RECORDS)

BASELINE_FILES = {
    "sound.warc": WARC_BYTES,
    "a b+c/flipped.warc": WARC_BYTES,
    "short.warc": WARC_BYTES,
    "gap.warc": WARC_BYTES,
    "twins.warc": make_warc_record(0) * 3,
    "lost.warc.gz": gzip.compress(make_warc_record(1))
    + gzip.compress(make_warc_record(2)),
    "garbled.warc.gz": gzip.compress(make_warc_record(3)),
}
CORRUPTED_FILES = {
    "sound.warc": WARC_BYTES,
    "a b+c/flipped.warc": WARC_BYTES.replace(b"<r70>", b"<x70>").replace(
        b"\xff", b"\xfe", 1
    ),
    "short.warc": WARC_BYTES[: OFFSETS[99] - 10],
    "gap.warc": WARC_BYTES.replace(make_warc_record(97), b""),
    "twins.warc": make_warc_record(0) * 2,
    "garbled.warc.gz": b"not gzip at all",
    "new.warc": make_warc_record(5),
    "notes.txt": b"no archive",
}


def write_files(directory, files: dict[str, bytes]) -> str:
    directory.mkdir()
    for name, content in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


@pytest.fixture(scope="module")
def audits(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("replicas")
    baseline_dir, identical_dir = (
        write_files(root / name, BASELINE_FILES) for name in ("trusted", "the same")
    )
    corrupted_dir = write_files(root / "damaged", CORRUPTED_FILES)
    empty_dir = write_files(root / "empty", {})
    baseline_tree = MerkleTree.build(
        compute_record_digests(spark, baseline_dir), f"{root}/tree"
    )

    def audit_against_baseline(replica_dir: str):
        return audit(
            baseline_tree,
            MerkleTree.build(
                compute_record_digests(spark, replica_dir), f"{replica_dir}-tree"
            ),
        )

    return collect_concurrently(
        spark,
        same=lambda: audit_against_baseline(identical_dir),
        damaged=lambda: audit_against_baseline(corrupted_dir),
        emptied=lambda: audit_against_baseline(empty_dir),
        both_empty=lambda: audit_replica(spark, empty_dir, empty_dir),
    )


def test_audit_reports_affected_records_for_each_corruption_type(audits):
    assert sorted(
        (r.file, r.offset, r.record_id, r.finding) for r in audits["damaged"]
    ) == [
        ("a b+c/flipped.warc", 0, "<r0>", "altered"),
        ("a b+c/flipped.warc", OFFSETS[70], "<r70>", "altered"),
        ("gap.warc", OFFSETS[97], "<r97>", "missing"),
        ("gap.warc", OFFSETS[98], "<r98>", "moved"),
        ("gap.warc", OFFSETS[99], "<r99>", "moved"),
        ("garbled.warc.gz", 0, "<r3>", "missing"),
        ("lost.warc.gz", 0, "<r1>", "missing"),
        ("lost.warc.gz", len(make_warc_record(1)), "<r2>", "missing"),
        ("new.warc", 0, "<r5>", "extra"),
        ("short.warc", OFFSETS[98], "<r98>", "altered"),
        ("short.warc", OFFSETS[99], "<r99>", "missing"),
        ("twins.warc", 2 * len(make_warc_record(0)), "<r0>", "missing"),
    ]


def test_identical_replicas_pass_and_empty_replica_reports_all_records_missing(audits):
    assert audits["same"] == audits["both_empty"] == []
    assert [row.finding for row in audits["emptied"]] == ["missing"] * 406


def test_cli_writes_findings_and_exits_nonzero(spark, tmp_path):
    replica_dirs = [
        write_files(tmp_path / str(n), {"a.warc": make_warc_record(0, b"%d" % n)})
        for n in (1, 2)
    ]
    assert main(["audit", *replica_dirs, "--out", f"{tmp_path}/findings"]) == 1
    assert spark.read.parquet(f"{tmp_path}/findings").select("finding").collect() == [
        ("altered",)
    ]


def test_offsets_are_correct_when_file_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20001")
    digests_df = compute_record_digests(
        session, write_files(tmp_path / "one", {"a.warc": WARC_BYTES})
    )
    assert sorted(
        (row.offset, row.length, row.digest) for row in digests_df.collect()
    ) == [
        (offset, len(content), hashlib.sha256(content[7:-4]).hexdigest())
        for offset, content in zip(OFFSETS, RECORDS)
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_written_records_can_be_parsed_by_content_length(spark, tmp_path, compress):
    pages = [
        *[(1, "http://a.example/é", "<p>é\r\n\r\n</p>", "x")] * 2,
        (2, "http://a.example/\r\nContent-Length: 0", "y" * 3_000_000, "x"),
        (None, None, None, None),
    ]
    pages_df = make_dataframe(
        spark, "page_id bigint, url string, html string, value string", pages
    )
    write_warc(pages_df.coalesce(1), f"{tmp_path}/warc", compress)
    [warc_path] = (tmp_path / "warc").glob("pages-000000.warc*")
    content = remaining = (
        gzip.decompress(warc_path.read_bytes()) if compress else warc_path.read_bytes()
    )

    expected = []
    for page in pages:
        header, _, after_header = remaining.partition(b"\r\n\r\n")
        content_length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert header.startswith(b"WARC/1.1\r\n") and after_header[
            :content_length
        ].decode() == (page[2] or "")
        expected.append(
            (len(content) - len(remaining), len(header) + content_length + 8)
        )
        remaining = after_header[content_length + 4 :]
    actual = sorted(compute_record_digests(spark, f"{tmp_path}/warc").collect())
    assert remaining == b"" and [(row.offset, row.length) for row in actual] == expected
    assert (actual[0].url, actual[3].url) == ("http://a.example/é", None)

    write_warc(pages_df.limit(0), f"{tmp_path}/none", compress)
    assert compute_record_digests(spark, f"{tmp_path}/none").collect() == []

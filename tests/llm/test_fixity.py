"""Tests for WARC writing and fixity audits. All pages and corruption are synthetic."""

import gzip
from datetime import UTC, datetime
from hashlib import sha256
from itertools import accumulate
from random import Random

import pytest

from squadbook.llm import fixity, warc
from squadbook.llm.fixity import Replica, TreeShape, audit, audit_folders
from tests.llm.support import generate_text
from tests.support import frame

CAPTURED_AT = datetime(2020, 1, 1, tzinfo=UTC)
TREE_SHAPE = TreeShape(range_bytes=1_000, fan_out=4, height=3)
PAGES_SCHEMA = "page_id bigint, url string, html string, file string"


def records(count, compressed=True):
    rng = Random(1)
    pages = [
        (n, f"http://example.org/{n}", generate_text(rng, 50).encode())
        for n in range(count)
    ]
    uncompressed = [warc.build_resource_record(*page, CAPTURED_AT) for page in pages]
    return (
        [gzip.compress(record, mtime=0) for record in uncompressed]
        if compressed
        else uncompressed
    )


def flip_bit(record, offset):
    return record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]


def write_files(folder, files):
    folder.mkdir()
    for name, parts in files.items():
        (folder / name).write_bytes(b"".join(parts))
    return str(folder)


def test_edge_case_pages_are_written_as_independently_readable_records(spark, tmp_path):
    header_like_text = "\r\n\r\nWARC/1.1\r\né"
    long_text = generate_text(Random(2), 300_000)
    rows = [
        (1, "http://a/\r\nb é", header_like_text),
        (None, None, None),
        (2, "u", long_text),
    ]
    rows += [(3, "u", "")] * 2
    folder = tmp_path / "Ann's 100% archive"
    files_df = warc.write_archives(
        frame(spark, PAGES_SCHEMA, rows), str(folder), CAPTURED_AT, file_bytes=600
    )
    assert dict(files_df.collect()) == {
        file.name: file.stat().st_size for file in folder.iterdir()
    }

    blocks = []
    for record in warc.list_records(spark, str(folder)).collect():
        record_bytes = (folder / record.file).read_bytes()[record.offset :][
            : record.length
        ]
        assert record.readable and record.sha256 == sha256(record_bytes).hexdigest()
        blocks.append(
            (
                record.url,
                gzip.decompress(record_bytes).partition(b"\r\n\r\n")[2][:-4].decode(),
            )
        )
    urls = ["about:blank", "http://a/%0D%0Ab%20%C3%A9", "u", "u", "u"]
    assert sorted(blocks) == list(zip(urls, ["", header_like_text, "", "", long_text]))
    with pytest.raises(FileExistsError):
        warc.write_archives(frame(spark, PAGES_SCHEMA, rows), str(folder), CAPTURED_AT)


def test_audit_locates_changed_missing_and_extra_records(spark, tmp_path):
    gzipped = records(200)
    plain = records(9, compressed=False)
    gzip_offsets, plain_offsets = (
        list(accumulate(map(len, parts), initial=0)) for parts in (gzipped, plain)
    )
    primary = {
        "same.warc.gz": gzipped,
        "hurt.warc.gz": [*gzipped[:5], flip_bit(gzipped[5], 0), *gzipped[6:]],
        "plain.warc": plain,
        "lost.warc.gz": gzipped[:1],
    }
    corrupted = [flip_bit(plain[1], -9), flip_bit(plain[2], -2)]
    copy = {
        "same.warc.gz": gzipped,
        "hurt.warc.gz": [
            *gzipped[:90],
            flip_bit(gzipped[90], 99),
            *gzipped[91:198],
            gzipped[198][:50],
        ],
        "plain.warc": [plain[0], *corrupted, *plain[3:], plain[0]],
    }
    folders = write_files(tmp_path / "a", primary), write_files(tmp_path / "b", copy)
    faults_df = audit_folders(spark, *folders, TREE_SHAPE)
    assert [
        (*row[:4], int(row.url.rpartition("/")[2]))
        for row in sorted(faults_df.collect())
    ] == [
        ("hurt.warc.gz", gzip_offsets[5], "changed", "primary", 5),
        ("hurt.warc.gz", gzip_offsets[90], "changed", "copy", 90),
        ("hurt.warc.gz", gzip_offsets[198], "changed", "copy", 198),
        ("hurt.warc.gz", gzip_offsets[199], "missing", None, 199),
        ("lost.warc.gz", 0, "missing", None, 0),
        ("plain.warc", plain_offsets[1], "changed", None, 1),
        ("plain.warc", plain_offsets[2], "changed", "copy", 2),
        ("plain.warc", plain_offsets[9], "extra", None, 0),
    ]


def test_audit_traverses_only_the_corrupted_branch(spark, tmp_path, monkeypatch):
    intact = records(125)
    versions = {
        "a": intact,
        "b": [*intact[:70], flip_bit(intact[70], 30), *intact[71:]],
    }
    primary, copy = (
        Replica.read(
            spark, write_files(tmp_path / name, {"x.warc.gz": parts}), TREE_SHAPE
        )
        for name, parts in versions.items()
    )
    original_fn, node_counts = fixity._differing, []
    monkeypatch.setattr(
        fixity,
        "_differing",
        lambda df: node_counts.append(df.count()) or original_fn(df),
    )
    assert audit(primary, copy).count() == 1
    assert node_counts == [2, 8, 8, 8] and primary.nodes.count() > 60


def test_empty_input_produces_no_files_or_faults(spark, tmp_path):
    assert warc.write_archives(
        frame(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURED_AT
    ).isEmpty()
    assert audit_folders(spark, str(tmp_path), str(tmp_path)).isEmpty()

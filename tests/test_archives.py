"""Tests for archive extraction. All archives are synthetic; some are deliberately corrupted."""

import zipfile

import pytest

from dateline.operators import archives
from dateline.plans.feed import unpack_archives
from dateline.sources.tables import SCHEMAS
from tests.support.compare import collect_rows
from tests.support.tables import make_zip


def unpack_all(spark, contents, **options):
    rows = [(str(index), content) for index, content in enumerate(contents)]
    return archives.unpack(
        spark.createDataFrame(rows, SCHEMAS["export_archives"]), **options
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 1 << 20])
def test_line_splitting_is_independent_of_block_size(spark, block_bytes):
    content = "\n\r\né\u2028\x0b\r\n\r\r\nsame\nsame\n\n\n\n\n\n\n\n \nlast\r"
    unpacked_df = unpack_all(
        spark, [make_zip(("1.export.CSV", content))], block_bytes=block_bytes
    )
    lines = {
        row["row_idx"]: row["line"]
        for row in collect_rows(archives.numbered_lines(unpacked_df))
    }
    assert lines == dict(
        enumerate(["é\u2028\x0b", "\r", "same", "same", " ", "last\r"])
    )
    assert archives.archive_statuses(unpacked_df).count() == 1


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
)
def test_corrupt_archive_yields_all_lines_or_none(spark, method):
    lines = [f"line {index}" for index in range(40)]
    archive = make_zip(("1.export.CSV", "\n".join(lines)), method=method)
    truncated = [archive[:size] for size in range(len(archive))]
    bit_flipped = [
        archive[:n] + bytes([archive[n] ^ 0x55]) + archive[n + 1 :]
        for n in range(len(archive))
    ]
    unpacked_df = unpack_all(spark, truncated + bit_flipped, block_bytes=64)

    statuses = collect_rows(archives.archive_statuses(unpacked_df))
    readable_ids = [
        int(row["archive_url"]) for row in statuses if row["status"] == archives.OK
    ]
    assert len(statuses) == 2 * len(archive)
    assert readable_ids and min(readable_ids) >= len(truncated)
    actual_lines = [
        row["line"] for row in collect_rows(archives.numbered_lines(unpacked_df))
    ]
    assert sorted(actual_lines) == sorted(lines * len(readable_ids))


def test_unreadable_archives_are_reported(spark, awkward, tmp_path, caplog):
    unpack_archives(spark, awkward, output_dir=str(tmp_path))
    quarantined = collect_rows(spark.read.parquet(f"{tmp_path}/quarantine/archives"))
    assert sorted(row["status"] for row in quarantined) == [
        "failed",
        *["unreadable"] * 4,
    ]
    assert any("CRC" in row["problem"] for row in quarantined)
    assert "Set 5 unreadable archives aside" in caplog.text

"""Test that tasks retried after a mid-write failure produce identical output, using synthetic pages and failures."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext

from cartcast.llm import warc
from cartcast.runtime import build_session
from tests.llm.corpus import generate_text
from tests.support import create_dataframe

PAGES = 12
CAPTURED_AT = datetime(2024, 4, 2, tzinfo=UTC)


def archive(spark, folder: Path) -> None:
    rows = [
        (n, f"http://example.com/{n}", generate_text(n % 10, 70_000))
        for n in range(PAGES)
    ]
    pages = create_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(1)
    warc.write_archives(
        pages, str(folder), archive_bytes=800_000, captured_at=CAPTURED_AT
    )


def archive_on_the_second_attempt(folder: Path) -> None:
    original_page_record = warc._page_record

    def fail_on_first_attempt(page: dict, date: str) -> bytes:
        if page["page_id"] == PAGES - 1 and TaskContext.get().attemptNumber() == 0:
            raise OSError("The machine is gone.")
        return original_page_record(page, date)

    settings = {
        "spark.master": "local[2, 2]",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "2",
    }
    with patch.object(warc, "_page_record", fail_on_first_attempt):
        archive(build_session("failing tasks", settings), folder)


def archives(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.glob(f"*{warc.SUFFIX}")}


def test_retry_after_mid_archive_failure_writes_each_page_exactly_once(spark, tmp_path):
    baseline_dir = tmp_path / "calm"
    retried_dir = tmp_path / "retried"
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        future = pool.submit(archive_on_the_second_attempt, retried_dir)
        archive(spark, baseline_dir)
        future.result()
    assert list(
        retried_dir.glob("_pages-000000-0001*")
    ), "the first attempt should have died in its second archive"
    assert archives(retried_dir) == archives(baseline_dir)
    records = warc.read_archives(spark, str(retried_dir), payloads=False).collect()
    assert sorted(record.page_id for record in records) == list(range(PAGES))

"""Test CLI argument validation and download error handling."""

from dataclasses import replace

import pandas as pd
import pytest

from stormledger.cli import main
from stormledger.plans.ingestion.download import download_sources


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["run", "count_by_state", "--data-dir", "unused"])


@pytest.mark.usefixtures("spark")
def test_rejects_interval_for_batch_query():
    with pytest.raises(SystemExit, match="fact_table is a batch query"):
        main(["run", "fact_table", "--data-dir", "unused", "--interval", "1 minute"])


@pytest.mark.usefixtures("spark")
def test_failed_download_exits_with_error(tmp_path, monkeypatch):
    def download_from_failing_service(spark, service_url, output_dir, client):
        failing_client = replace(
            client, transport=lambda url, timeout: (500, None), sleep=lambda _: None
        )
        return download_sources(spark, service_url, output_dir, failing_client)

    monkeypatch.setattr(
        "stormledger.cli.download_sources", download_from_failing_service
    )
    with pytest.raises(SystemExit, match="Could not download: declarations"):
        main(
            [
                "download",
                "--service-url",
                "https://feed.invalid",
                "--output-dir",
                str(tmp_path),
            ]
        )
    assert not list(tmp_path.iterdir())

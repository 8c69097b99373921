"""Tests for the CLI, which exposes every job as a subcommand with its function's parameters as options."""

from __future__ import annotations

import pytest

from candor import catalog, cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def options(command: str) -> dict:
    parsed = vars(cli.build_parser().parse_args(command.split()))
    return {
        name: value
        for name, value in parsed.items()
        if value and name not in ("job", "data_dir")
    }


def test_help_lists_every_job():
    assert set(catalog.jobs()) <= set(cli.build_parser().format_help().split())


@pytest.mark.parametrize(
    "command",
    ["", "no_such_job data", "crawl_hotel_pages", "fit_trust_model d --kernel x"],
)
def test_rejects_invalid_commands(command):
    with pytest.raises(SystemExit):
        options(command)


def test_exits_with_error_when_output_exists(odd_dir, tmp_path):
    (tmp_path / "reviews").mkdir()
    with pytest.raises(SystemExit, match="refusing to overwrite"):
        cli.main(["harvest_reviews", odd_dir, "--output", str(tmp_path)])

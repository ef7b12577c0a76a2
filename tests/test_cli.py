"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from ringfence.cli import discover_jobs, main
from ringfence.models.hosted import HostedChatModel
from ringfence.models.offline import offline_embedder
from tests.compare import rows
from tests.tables import at, request_json

# User-defined models that settings reference by import path.
CUSTOM_EMBEDDER = offline_embedder(32)
CUSTOM_CHAT_MODEL = HostedChatModel(
    lambda: lambda messages, **_: messages[1]["content"].upper()
)


def test_lists_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_jobs())


def test_string_argument_is_not_coerced(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "filter_equals",
            awkward_dir,
            "--set",
            "label=007",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert set(pq.read_table(tmp_path / "out")["departments"].to_pylist()) == {"007"}


def test_rejects_unknown_job_argument(capsys):
    with pytest.raises(SystemExit):
        main(["run", "check_primary_key", "tables", "--set", "k=3"])
    assert "does not take k" in capsys.readouterr().err

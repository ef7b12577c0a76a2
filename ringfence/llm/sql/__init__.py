"""Brute-force DuckDB SQL reference implementations of some corpus jobs, used by the tests to verify results."""

from __future__ import annotations

from importlib import resources


def load_statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

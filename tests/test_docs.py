"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tillworks.cli import COMMANDS
from tillworks.contracts import parse_contract
from tillworks.queries.catalog import discover_queries

ROOT = Path(__file__).resolve().parent.parent
README = (ROOT / "README.md").read_text("utf-8")


def test_all_queries_are_documented():
    documented = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs/queries.md").read_text("utf-8"), re.MULTILINE
    )
    assert sorted(documented) == sorted(discover_queries())


def test_all_commands_are_documented():
    assert [
        command.name for command in COMMANDS if f"`{command.name}`" not in README
    ] == []


def test_readme_example_contract_is_valid():
    pytest.importorskip("yaml")
    (example,) = re.findall(r"```yaml\n(.*?)```", README, re.DOTALL)
    assert parse_contract(example, "example.yaml").key == "gift_cards:v1"

"""Contract file parsing and a registry that enforces unique dataset versions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from pathlib import Path

from pyspark.sql import SparkSession

from tillworks.contracts.model import Contract, ContractError
from tillworks.files import Folder

try:
    import yaml
except ImportError:
    yaml = None

CONTRACT_SUFFIXES = (".json", ".yaml", ".yml")


def parse_contract(text: str, file_name: str) -> Contract:
    """Parse a JSON or YAML contract, inferring the format from the file extension."""
    if file_name.endswith(".json"):
        document = json.loads(text)
    elif yaml is None:
        raise ContractError(f"{file_name}: YAML contracts need the PyYAML package")
    else:
        document = yaml.safe_load(text)
    try:
        return Contract.from_dict(document)
    except ContractError as error:
        raise ContractError(f"{file_name}: {error}") from None


def read_contract(spark: SparkSession, path: str) -> Contract:
    """Read a contract file from any Hadoop-compatible file system."""
    parent, _, file_name = str(path).rpartition("/")
    return parse_contract(Folder(spark, parent or ".").read_text(file_name), file_name)


class Registry:
    """A registry of active contracts, keyed by dataset and version."""

    def __init__(self, contracts: Iterable[Contract] = ()) -> None:
        self._contracts: dict[tuple[str, int], Contract] = {}
        for contract in contracts:
            self.register(contract)

    @classmethod
    def from_folder(cls, directory: str | Path) -> Registry:
        """Register every contract file in a local directory, for pre-deployment validation."""
        paths = sorted(
            p for p in Path(directory).iterdir() if p.suffix in CONTRACT_SUFFIXES
        )
        if not paths:
            raise ContractError(f"{directory} holds no contract files")
        return cls(parse_contract(path.read_text("utf-8"), path.name) for path in paths)

    def register(self, contract: Contract) -> None:
        """Add a contract, raising `ContractError` if its dataset version is already registered."""
        if (contract.dataset, contract.version) in self._contracts:
            raise ContractError(f"{contract.key} is already registered")
        self._contracts[contract.dataset, contract.version] = contract

    def latest(self, dataset: str) -> Contract:
        """Return the contract with the highest registered version for `dataset`."""
        versions = [contract for contract in self if contract.dataset == dataset]
        if not versions:
            raise ContractError(f"no contract is registered for {dataset!r}")
        return max(versions, key=lambda contract: contract.version)

    def __iter__(self) -> Iterator[Contract]:
        return iter(self._contracts.values())

"""Data contracts: source schemas, validation rules and schema evolution checks."""

from tillworks.contracts.evolution import BreakingChangeError, require_compatible
from tillworks.contracts.model import Contract, ContractError, Datasets, Field
from tillworks.contracts.registry import Registry, parse_contract, read_contract

__all__ = [
    "BreakingChangeError",
    "Contract",
    "ContractError",
    "Datasets",
    "Field",
    "Registry",
    "parse_contract",
    "read_contract",
    "require_compatible",
]

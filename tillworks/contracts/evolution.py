"""Schema evolution checks: whether a contract change can apply in place or needs a new version."""

from __future__ import annotations

from collections.abc import Iterator

from tillworks.contracts.model import Contract, ContractError, Field

# Lossless type changes: existing values remain readable with no loss of precision.
TYPE_WIDENINGS = {
    ("integer", "long"),
    ("integer", "double"),
    ("integer", "decimal(18,2)"),
}

# Contract attributes that define a table's identity and cannot change in place.
IMMUTABLE_ATTRIBUTES = (
    "dataset",
    "version",
    "event_id",
    "event_time",
    "sequence",
    "business_keys",
)


class BreakingChangeError(ContractError):
    """Raised when a change requires a new contract version and a backfill."""


def find_breaking_changes(old: Contract, new: Contract) -> Iterator[str]:
    """Yield each reason why `new` is incompatible with rows written under `old`."""
    for attribute in IMMUTABLE_ATTRIBUTES:
        if getattr(old, attribute) != getattr(new, attribute):
            yield f"{attribute} changed"
    old_fields = {field.name: field for field in old.fields}
    for field in new.fields:
        if field.name in old_fields:
            yield from _find_breaking_field_changes(old_fields.pop(field.name), field)
        elif field.required:
            yield f"new field {field.name} is required"
    for name in old_fields:
        yield f"{name} was removed or renamed"


def _find_breaking_field_changes(old: Field, new: Field) -> Iterator[str]:
    if old.type != new.type and (old.type, new.type) not in TYPE_WIDENINGS:
        yield f"{new.name} cannot go from {old.type} to {new.type}"
    if new.required and not old.required:
        yield f"{new.name} became required"
    if new.allowed_values and not (
        old.allowed_values and set(old.allowed_values) <= set(new.allowed_values)
    ):
        yield f"{new.name} allows fewer values"
    if new.minimum is not None and (old.minimum is None or new.minimum > old.minimum):
        yield f"{new.name} has a higher minimum"
    if old.pii_action != new.pii_action:
        yield f"{new.name} has another privacy action"


def require_compatible(old: Contract, new: Contract) -> None:
    """Raise `BreakingChangeError` unless `new` can replace `old` on the same table."""
    reasons = "; ".join(find_breaking_changes(old, new))
    if reasons:
        raise BreakingChangeError(f"{old.key} needs a new version: {reasons}")

"""Data contract model for a dataset. Contracts are validated on construction."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import MISSING, asdict, dataclass, fields, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillworks.names import is_safe_name

# Supported contract field types, mapped to their Spark types.
FIELD_TYPES: dict[str, DataType] = {
    "boolean": BooleanType(),
    "date": DateType(),
    "decimal(18,2)": DecimalType(18, 2),
    "double": DoubleType(),
    "integer": IntegerType(),
    "long": LongType(),
    "string": StringType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}
TIME_TYPES = ("date", "timestamp", "timestamp_ntz")
PARTITION_TYPES = ("boolean", "date", "integer", "long", "string")

# Actions that can be applied to a PII field before it is stored.
PRIVACY_ACTIONS = ("drop", "sha256")

# Lineage columns appended to the declared fields in every silver and quarantine table.
LINEAGE_FIELDS = (
    StructField("event_date", DateType()),
    StructField("source_system", StringType()),
    StructField("contract_version", IntegerType()),
    StructField("processed_at", TimestampType()),
)
QUARANTINE_COLUMNS = ("dq_errors", "dq_status", "load_id", "source_file")
RESERVED_COLUMNS = {*(field.name for field in LINEAGE_FIELDS), *QUARANTINE_COLUMNS}


class ContractError(ValueError):
    """Raised when a contract is incomplete or inconsistent."""


def _raise_if_invalid(context: object, errors: Iterable[str]) -> None:
    message = "; ".join(errors)
    if message:
        raise ContractError(f"{context}: {message}")


def _freeze_lists(instance: object, *attributes: str) -> None:
    for attribute in attributes:
        values = getattr(instance, attribute)
        if not isinstance(values, list | tuple):
            raise ContractError(f"{attribute} must be a list, not {values!r}")
        object.__setattr__(instance, attribute, tuple(values))


def _extract_known_kwargs(cls: type, document: object) -> dict[str, Any]:
    """Extract constructor arguments for dataclass `cls`, ignoring extra keys such as an owner."""
    if not isinstance(document, Mapping):
        raise ContractError(f"expected a mapping, not {document!r}")
    known_fields = fields(cls)
    missing = (
        f.name for f in known_fields if f.default is MISSING and f.name not in document
    )
    _raise_if_invalid(cls.__name__.lower(), (f"{name} is missing" for name in missing))
    return {f.name: document[f.name] for f in known_fields if f.name in document}


@dataclass(frozen=True)
class Field:
    """A contract field and its validation rules.

    `sent_as` is the field's bronze column name, if a later contract version renamed it.
    """

    name: str
    type: str
    required: bool = False
    allowed_values: tuple[str | int | float | bool, ...] = ()
    minimum: int | float | None = None
    pii_action: str | None = None
    sent_as: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "type", str(self.type).lower())
        _freeze_lists(self, "allowed_values")
        _raise_if_invalid(f"field {self.name!r}", self._problems())

    def _problems(self) -> Iterator[str]:
        is_numeric_type = isinstance(FIELD_TYPES.get(self.type), NumericType)
        if not (is_safe_name(self.name) and is_safe_name(self.source_name)):
            yield "unsafe name"
        if self.type not in FIELD_TYPES:
            yield f"unknown type {self.type!r}"
        if not isinstance(self.required, bool):
            yield "required must be true or false"
        if self.pii_action not in (None, *PRIVACY_ACTIONS):
            yield f"unknown privacy action {self.pii_action!r}"
        if self.minimum is not None and not (
            is_numeric_type and type(self.minimum) in (int, float)
        ):
            yield "a minimum must be a number, on a numeric field"
        if not all(
            isinstance(value, str | int | float) for value in self.allowed_values
        ):
            yield "allowed values must be text, numbers or booleans"
        elif is_numeric_type and not all(map(_reads_as_number, self.allowed_values)):
            yield "the allowed values of a numeric field must be numbers"

    @property
    def source_name(self) -> str:
        """The field's column name in the source data."""
        return self.sent_as or self.name

    @property
    def spark_type(self) -> DataType:
        """The Spark type used to read the field."""
        return FIELD_TYPES[self.type]

    @property
    def stored_type(self) -> DataType:
        """The type that the field has after its privacy action."""
        return StringType() if self.pii_action == "sha256" else self.spark_type


def _reads_as_number(value: str | float) -> bool:
    try:
        float(value)
    except ValueError:
        return False
    return True


@dataclass(frozen=True)
class Contract:
    """A versioned definition of a dataset's identity, event time, keys, partitioning and fields.

    `sequence` names the ordering field used to deduplicate an event; the highest value is kept.
    """

    dataset: str
    version: int
    source_system: str
    business_keys: tuple[str, ...]
    fields: tuple[Field, ...]
    event_id: str = "event_id"
    event_time: str = "event_time"
    sequence: str = "ingested_at"
    partition_by: tuple[str, ...] = ("event_date",)

    def __post_init__(self) -> None:
        _freeze_lists(self, "business_keys", "fields", "partition_by")
        _raise_if_invalid(
            f"contract {self.dataset!r}",
            [
                *self._naming_problems(),
                *self._role_problems(),
                *self._layout_problems(),
            ],
        )

    def _naming_problems(self) -> Iterator[str]:
        if not is_safe_name(self.dataset):
            yield "unsafe dataset name"
        if type(self.version) is not int or self.version < 1:
            yield "the version must be a whole number from 1"
        if not (isinstance(self.source_system, str) and self.source_system):
            yield "the source system must be named"
        # Spark resolves column names case-insensitively.
        for name, count in Counter(field.name.lower() for field in self.fields).items():
            if count > 1:
                yield f"field {name} is declared {count} times"
            if name in RESERVED_COLUMNS:
                yield f"field name {name} is reserved"

    def _role_problems(self) -> Iterator[str]:
        if not self.business_keys:
            yield "a business key is needed"
        fields_by_name = {field.name: field for field in self.fields}
        order_columns = (self.event_time, self.sequence)
        for name in dict.fromkeys((self.event_id, *order_columns, *self.business_keys)):
            field = fields_by_name.get(name)
            if field is None:
                yield f"identity field {name} is not declared"
            elif not field.required:
                yield f"identity field {name} must be required"
            elif field.pii_action == "drop" or (
                field.pii_action and name in order_columns
            ):
                yield f"identity field {name} cannot take the privacy action {field.pii_action}"
            elif name == self.event_time and field.type not in TIME_TYPES:
                yield f"event time {name} must be a date or a timestamp"

    def _layout_problems(self) -> Iterator[str]:
        partitionable = {"event_date", "source_system", "contract_version"}
        partitionable.update(
            f.name for f in self.published_fields if f.type in PARTITION_TYPES
        )
        if not self.partition_by:
            yield "a partition column is needed"
        for name in self.partition_by:
            if name not in partitionable:
                yield f"cannot partition by {name}"

    @classmethod
    def from_dict(cls, document: Mapping[str, Any]) -> Contract:
        """Build a contract from a parsed JSON or YAML document."""
        kwargs = _extract_known_kwargs(cls, document)
        if isinstance(kwargs["fields"], list | tuple):
            kwargs["fields"] = [
                Field(**_extract_known_kwargs(Field, entry))
                for entry in kwargs["fields"]
            ]
        return cls(**kwargs)

    def to_dict(self) -> dict[str, Any]:
        """Serialize the contract to the format accepted by `from_dict`."""
        return asdict(self)

    @property
    def key(self) -> str:
        """The contract's registry key, such as `orders:v1`."""
        return f"{self.dataset}:v{self.version}"

    @property
    def table_name(self) -> str:
        """The table name, suffixed after version 1 so that each version has its own tables."""
        return self.dataset if self.version == 1 else f"{self.dataset}_v{self.version}"

    @property
    def published_fields(self) -> tuple[Field, ...]:
        """The fields that survive the privacy actions."""
        return tuple(field for field in self.fields if field.pii_action != "drop")

    @property
    def published_names(self) -> list[str]:
        """The names of the published fields, in declaration order."""
        return [field.name for field in self.published_fields]

    @property
    def precedence(self) -> list[str]:
        """The sort columns for deduplication, using all fields to break ties deterministically."""
        order_columns = dict.fromkeys(
            (self.sequence, self.event_time, *self.published_names)
        )
        return [
            name
            for name in order_columns
            if name != self.event_id or name == self.sequence
        ]

    @property
    def status_field(self) -> str | None:
        """The first field with allowed values, which reports treat as the event's status."""
        return next(
            (field.name for field in self.published_fields if field.allowed_values),
            None,
        )

    @property
    def read_schema(self) -> StructType:
        """The raw input schema. All fields are nullable so validation can detect missing values."""
        return StructType(
            [StructField(f.source_name, f.spark_type) for f in self.fields]
        )

    @property
    def silver_schema(self) -> StructType:
        """The schema of the dataset's silver table."""
        struct_fields = [
            StructField(f.name, f.stored_type) for f in self.published_fields
        ]
        return StructType([*struct_fields, *LINEAGE_FIELDS])

    def field(self, name: str) -> Field:
        """Look up a declared field by name."""
        for field in self.fields:
            if field.name == name:
                return field
        raise ContractError(f"{self.key} declares no field {name!r}")

    def with_field(self, field: Field) -> Contract:
        """Return a copy with `field` appended."""
        return replace(self, fields=(*self.fields, field))

    def without_field(self, name: str) -> Contract:
        """Return a copy with the named field removed."""
        removed_field = self.field(name)
        return replace(
            self, fields=tuple(f for f in self.fields if f is not removed_field)
        )

    def changing_field(self, name: str, /, **changes: Any) -> Contract:
        """Return a copy with `changes` applied to the named field."""
        old_field = self.field(name)
        new_field = replace(old_field, **changes)
        return replace(
            self, fields=tuple(new_field if f is old_field else f for f in self.fields)
        )

    def allowing(self, name: str, *values: str) -> Contract:
        """Return a copy with `values` added to the named field's existing allowed values."""
        return self.changing_field(
            name, allowed_values=(*self.field(name).allowed_values, *values)
        )


# One DataFrame per dataset, keyed by contract.
Datasets = Mapping[Contract, DataFrame]

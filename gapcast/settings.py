"""Deserialize plain mappings into self-validating job settings dataclasses."""

import dataclasses
import types
import typing
from collections.abc import Mapping
from typing import Any, TypeVar

from gapcast.errors import SettingsError

Settings = TypeVar("Settings")


def from_mapping(settings_cls: type[Settings], values: Mapping[str, Any]) -> Settings:
    """Build nested settings from parsed JSON or YAML, rejecting unknown keys, missing keys and invalid types."""
    fields = {field.name: field for field in dataclasses.fields(settings_cls)}
    unknown_keys = sorted(set(values) - set(fields))
    if unknown_keys:
        raise SettingsError(
            f"{settings_cls.__name__} has no settings {unknown_keys}; it takes {list(fields)}"
        )
    missing_keys = [
        name
        for name, field in fields.items()
        if name not in values and _is_required(field)
    ]
    if missing_keys:
        raise SettingsError(
            f"{settings_cls.__name__} needs the settings {missing_keys}"
        )
    hints = typing.get_type_hints(settings_cls)
    return settings_cls(
        **{name: _convert(name, hints[name], value) for name, value in values.items()}
    )


def _is_required(field: dataclasses.Field) -> bool:
    return (
        field.default is dataclasses.MISSING
        and field.default_factory is dataclasses.MISSING
    )


def _convert(name: str, hint: Any, value: Any) -> Any:
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if hint is Any:
        return value
    if origin in (types.UnionType, typing.Union):
        return None if value is None else _convert(name, type_args[0], value)
    if dataclasses.is_dataclass(hint) and isinstance(value, Mapping):
        return from_mapping(hint, value)
    if origin is dict and isinstance(value, Mapping):
        return {
            key: _convert(f"{name}.{key}", type_args[1], item)
            for key, item in value.items()
        }
    if origin is tuple and isinstance(value, list | tuple):
        return tuple(_convert(name, type_args[0], item) for item in value)
    if type(value) is hint or (hint is float and type(value) is int):
        return hint(value)
    raise SettingsError(
        f"Setting {name} must be of type {(origin or hint).__name__}, not {value!r}"
    )

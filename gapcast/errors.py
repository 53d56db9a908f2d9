"""Job exceptions and the validation helpers that raise them."""

from collections.abc import Collection, Iterable


class SettingsError(ValueError):
    """Raised when the settings are incomplete or inconsistent."""


class DataError(ValueError):
    """Raised when the data does not meet a job's requirements."""


def require_choice(name: str, value: object, choices: Collection[str]) -> None:
    if value not in choices:
        raise SettingsError(f"Unknown {name} {value!r}; choose one of {list(choices)}")


def require_columns(
    available: Collection[str], required: Iterable[str], dataset_name: str
) -> None:
    missing = [name for name in dict.fromkeys(required) if name not in available]
    if missing:
        raise DataError(f"Missing columns in {dataset_name}: {missing}")

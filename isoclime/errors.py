"""Exceptions for data errors, as opposed to incorrect API usage."""

from collections.abc import Collection


class InvalidInputError(ValueError):
    """Raised in strict mode for input that lenient mode would quarantine."""


class TooFewPointsError(ValueError):
    """Raised when there are too few points for the requested number of clusters."""


def require_choice(name: str, value: str, choices: Collection[str]) -> str:
    """Return `value` if it is in `choices`; otherwise raise, so a typo never falls back to a default."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}; got {value!r}")
    return value

"""Exceptions, warnings and argument validation."""

from collections.abc import Collection


class InputError(ValueError):
    """The input data or parameters are invalid for the requested operation."""


class ConvergenceWarning(UserWarning):
    """An iterative fit reached its iteration limit before converging."""


def require_choice(kind: str, name: str, options: Collection[str]) -> str:
    """Return ``name`` if it is one of ``options``, otherwise raise ``InputError``."""
    if name not in options:
        raise InputError(
            f"Unknown {kind} {name!r}; choose one of: {', '.join(options)}"
        )
    return name

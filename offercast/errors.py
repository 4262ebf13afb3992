"""Job exceptions and input validation."""

from collections.abc import Iterable


class InputError(ValueError):
    """A file or column is missing, or a column has the wrong type."""


class DataError(ValueError):
    """The data is unsuitable for the computation, e.g. a stratum has only one row."""


class EncodingError(DataError):
    """A file contains bytes that are invalid in its character set."""

    def __init__(self, file: str, charset: str) -> None:
        super().__init__(f"{file} is not valid {charset}; declare its character set")
        self.file = file


class Paused(Exception):
    """A job paused after completing the requested amount of work. Rerun it to resume."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise an `InputError` listing any required columns missing from `columns`."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(f"{source_name} lacks the column(s) {', '.join(missing)}")

"""Exceptions raised by jobs. An unreachable database or endpoint raises the built-in ``ConnectionError``."""


class SourceValidationError(ValueError):
    """A source or an input file failed a data quality check."""

    def __init__(self, source: str, check: str, detail: str = "") -> None:
        super().__init__(
            f"{source} failed the check '{check}'" + (f": {detail}" if detail else "")
        )
        self.source = source
        self.check = check


class EmptyJoinError(ValueError):
    """The join is empty because no customer is present in all sources."""


class EmptyAfterCleaningError(ValueError):
    """Every joined customer has a missing value or an unknown label."""


class NotEnoughDataError(ValueError):
    """There are too few customers or segments to fit a model or compute a score."""


class ModelNotFoundError(FileNotFoundError):
    """A model is missing from the model store or was only partially written."""


class ResultNotFoundError(FileNotFoundError):
    """No completed run exists, or a run is missing one of its results."""

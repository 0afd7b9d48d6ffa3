"""Exceptions that abort a job with an actionable error message."""


class LendloomError(Exception):
    """Base class for all expected job failures."""


class MissingInputError(LendloomError):
    """An extract, table, release or model was not found at the given path."""


class IntegrityError(LendloomError):
    """A file does not match its manifest or contains a malformed record."""


class ContractError(LendloomError):
    """A source's columns do not match the reviewed column contract."""


class LeakageError(ContractError):
    """A post-origination column was passed to a model as a feature."""


class TrainingError(LendloomError):
    """The requested model cannot be trained on the given data."""


class SizeLimitError(LendloomError):
    """A result that must be small, such as a model's bins, exceeds its size limit."""

"""Exceptions raised for invalid job input."""


class InputError(ValueError):
    """The input cannot produce a meaningful result."""


class MissingInputError(InputError):
    """A required file or folder is missing or empty."""


class DuplicateKeyError(InputError):
    """A lookup table has duplicate join keys, so joining it would duplicate flight rows."""


class LeakageError(InputError):
    """A requested feature is available only after departure and would cause target leakage."""


class InsufficientDataError(InputError):
    """There are too few rows, classes or distinct profiles to fit a model."""

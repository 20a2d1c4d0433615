"""Exceptions for job failures that require user action."""


class InputError(ValueError):
    """The input exists but is missing required columns or rows."""


class MissingDataError(FileNotFoundError):
    """A required table, model or file is missing or was only partially written."""


class OutputExistsError(FileExistsError):
    """The output already exists and overwrite is not enabled."""


class ConvergenceError(ArithmeticError):
    """An iterative fit did not converge within the maximum number of iterations."""

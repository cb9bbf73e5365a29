"""Custom exceptions raised by the jobs."""


class DataError(ValueError):
    """The data violates a rule of the job. Retrying with the same input will not help."""


class NoExtractsError(FileNotFoundError):
    """The input directory is missing or contains no files."""


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge within the maximum number of iterations."""


class TableNotReady(RuntimeError):
    """A stored table is missing, incomplete, or out of sync with the job that maintains it."""

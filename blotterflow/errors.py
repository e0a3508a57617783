"""Exceptions raised when a job cannot continue."""


class BlotterflowError(RuntimeError):
    """Base class for this library's exceptions."""


class BadSetting(BlotterflowError, ValueError):
    """A configuration option or vocabulary is invalid."""


class SnapshotNotFoundError(BlotterflowError):
    """A job requires a committed snapshot, but none exists."""


class IncompleteSnapshot(BlotterflowError):
    """A snapshot is missing a required model."""


class TooManyRowsError(BlotterflowError):
    """A table expected to be small, such as model parameters, exceeds its row limit."""


class VersionConflictError(BlotterflowError):
    """Two jobs are writing concurrently to the same model directory."""


class NotFinite(BlotterflowError):
    """Very large feature values caused floating-point overflow in a model."""


class ConvergenceError(BlotterflowError):
    """A solver stalled before meeting its convergence criterion."""


class NoValidRecordsError(BlotterflowError):
    """Input was received, but it contained no valid records for the models."""

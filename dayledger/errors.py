"""Exceptions raised by dayledger jobs."""


class DayledgerError(Exception):
    """Base class for job failures. The message describes the cause."""


class NoInputError(DayledgerError):
    """A load was started with no input files."""


class ExportError(DayledgerError):
    """The Gold export is missing or unusable."""


class QualityError(DayledgerError):
    """Stored data failed a data quality check."""


class RunStopped(DayledgerError):
    """A run was stopped on request between tables. Rerun it to complete the remaining work."""

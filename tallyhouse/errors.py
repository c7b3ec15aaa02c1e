"""Exceptions raised by tallyhouse jobs."""


class TallyhouseError(Exception):
    """Base class for job failures."""


class NoReportsError(TallyhouseError, FileNotFoundError):
    """The landing directory contains no reports."""


class RejectedReportsError(TallyhouseError):
    """A report could not be parsed in strict mode."""


class QualityError(TallyhouseError):
    """At least one data quality constraint failed."""


class CheckConfigError(TallyhouseError):
    """A check configuration file is malformed or references an unknown table, column or check."""


class MissingTableError(TallyhouseError):
    """A required table has not been written yet."""


class ConcurrentWriteError(TallyhouseError):
    """Another writer modified a table after this job opened it."""

"""Exceptions raised for expected job failures."""


class DropmillError(Exception):
    """Base class for errors caused by invalid input or configuration."""


class InvalidRegistry(DropmillError):
    """The schema registry is invalid."""


class MalformedRegistry(InvalidRegistry):
    """The schema registry is not well-formed JSON."""


class MissingDirectoryError(DropmillError):
    """A required input directory does not exist."""


class NoDatedDirectoryError(DropmillError):
    """The landing zone has no directory with a valid month in its name."""


class RejectedDeliveryError(DropmillError):
    """An all-or-nothing conversion found invalid input. ``report`` is the path to the full rejection report."""

    def __init__(self, message: str, report: str) -> None:
        super().__init__(message)
        self.report = report


class LayoutMismatchError(DropmillError):
    """The output zone's existing layout differs from the job's, so writing would duplicate data."""


class ReplacedArchive(DropmillError):
    """A member changed after validation because its archive was replaced during the run."""


class CountMismatchError(DropmillError):
    """A conversion's output line count does not reconcile with its input line count."""


class TooLarge(DropmillError):
    """Data that is treated as configuration exceeds its size limit."""

"""Exceptions raised by jobs. Messages never contain cell values or keys."""


class LakeveilError(Exception):
    """Base class for all errors raised by this library."""


class SettingsError(LakeveilError):
    """A job's settings are incomplete or contradictory; nothing has been written."""


class ColumnListError(SettingsError):
    """A column list is empty, contains duplicates or references a column missing from the table."""


class SourceError(LakeveilError):
    """The source files can't be parsed into records and columns."""


class LayoutError(LakeveilError):
    """The data doesn't match the schema, format or location of an existing target."""


class ConcurrentWriteError(LakeveilError):
    """Another writer committed the same batch or table version first."""


class ServiceError(LakeveilError):
    """The encryption service did not return a valid response."""


class TransientServiceError(ServiceError):
    """The request failed, but may succeed on retry."""


class ReorderedReplyError(ServiceError):
    """The service returned records out of order, so none can be matched to their input rows."""


class RequestRefusedError(ServiceError):
    """The service rejected the request's content; the error is not retryable."""

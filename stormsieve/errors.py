"""Exceptions for user-actionable job failures."""


class StormsieveError(Exception):
    """Base class for all errors explicitly raised by the library."""


class ConfigurationError(StormsieveError):
    """The Spark session is missing a required setting."""


class MissingInputError(StormsieveError, FileNotFoundError):
    """A table, folder or model does not exist or was only partially written."""


class SchemaError(StormsieveError, ValueError):
    """An input does not have the required columns or types."""


class MalformedLineError(StormsieveError, ValueError):
    """A log line loaded in strict mode contains an invalid number."""


class TooLargeError(StormsieveError, ValueError):
    """Data that must fit in a single process, such as a wide table's header, is too large."""

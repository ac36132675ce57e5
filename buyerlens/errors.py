"""Exceptions that jobs raise for expected failures."""


class BuyerlensError(ValueError):
    """Base class of all errors raised by this library."""


class SchemaError(BuyerlensError):
    """A dataset's columns are missing, out of order or of the wrong type."""


class DataQualityError(BuyerlensError):
    """Rows violate a constraint that downstream stages depend on."""


class ModelPackageError(BuyerlensError):
    """A model package is missing or internally inconsistent."""


class StorageError(BuyerlensError):
    """A storage location cannot be used as requested, or a write was not persisted correctly."""

"""Exceptions for job failures that the user can act on."""


class FundlensError(Exception):
    """Base class for all errors explicitly raised by this package."""


class ConfigurationError(FundlensError):
    """The job cannot run safely with the session configuration or the given directories."""


class MissingInputError(FundlensError):
    """A required dataset or table does not exist."""


class LayoutError(FundlensError):
    """An input's name or columns do not match its declared schema."""


class ConstraintError(FundlensError):
    """Rows violate a constraint of the target table; nothing was committed."""


class ReconciliationError(FundlensError):
    """The rows read back after a write do not match the input rows."""


class ConcurrentWriteError(FundlensError):
    """Another job modified a table while this job was writing to it."""

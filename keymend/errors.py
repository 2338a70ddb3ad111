"""Exception types raised by keymend."""


class KeymendError(Exception):
    """Base class for all keymend exceptions."""


class SchemaError(KeymendError):
    """A table or column is missing, or a column has the wrong type."""


class DestinationInUseError(KeymendError):
    """The job's destination already contains data."""


class IncompleteDataError(KeymendError):
    """A backup or output is incomplete or no longer matches its manifest."""


class AmbiguousMatchError(KeymendError):
    """A row has multiple matches where at most one is allowed."""


class IntegrityError(KeymendError):
    """A result would violate a unique key or leave a dangling reference."""


class GuardError(KeymendError):
    """A guard aborted the repair at a step that would have failed in a database."""


class StoppedError(KeymendError):
    """A job was stopped on request before completion. Rerun it to resume."""


class VerificationError(KeymendError):
    """Tables that were read back differ from what was written."""

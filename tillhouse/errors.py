"""Exception types raised by tillhouse."""


class TillhouseError(Exception):
    """Base class for all tillhouse exceptions."""


class MissingInputError(TillhouseError, ValueError):
    """A required job input is missing."""


class ConstraintError(TillhouseError):
    """A batch violates a key, null, length or range constraint of the warehouse."""


class QualityError(TillhouseError):
    """The loaded tables failed one or more column checks."""


class ConcurrentWriteError(TillhouseError):
    """Another writer committed to a table between this writer's read and its commit."""

"""Exception types that callers may want to handle separately."""


class TallyhouseError(Exception):
    """Base class for errors raised explicitly by this library."""


class MissingColumnsError(TallyhouseError):
    """An input is missing a column required by the operator."""


class EmptyFeedError(TallyhouseError):
    """A required feed contains no rows."""


class ConstraintError(TallyhouseError):
    """Rows violate a warehouse constraint, so nothing was published."""


class SourceTimeoutError(TallyhouseError):
    """A source file did not arrive before the timeout."""


class ConcurrentWriteError(TallyhouseError):
    """Another job committed to the warehouse first; retry this job."""

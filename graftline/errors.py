"""Exceptions for expected job failures."""


class GraftlineError(Exception):
    """Base class for Graftline errors."""


class LayoutError(GraftlineError):
    """A delivery is missing columns required to load it."""


class ConstraintError(GraftlineError):
    """A load would violate a key, not-null or foreign key constraint. Nothing was published."""


class ConcurrentWriteError(GraftlineError):
    """Another job published a version first. Retry against the latest version."""

"""Exceptions raised when a job aborts. Malformed arguments raise ``ValueError``."""


class JobError(RuntimeError):
    """A job aborted before making any changes visible to readers."""


class MissingDataError(JobError):
    """A required table, snapshot, shard or release is missing."""


class ReconciliationError(JobError):
    """The pairs in a new open table do not match the corresponding snapshot."""


class ConcurrentWriteError(JobError):
    """Another job published a version while this one was preparing its own."""

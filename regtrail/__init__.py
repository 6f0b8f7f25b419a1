"""Build a history table for bulk lookups from monthly business registry dumps, using Spark."""

import sys

from pyspark import cloudpickle

from regtrail.errors import (
    ConcurrentWriteError,
    JobError,
    MissingDataError,
    ReconciliationError,
)
from regtrail.operators.intervals import History
from regtrail.operators.snapshots import Snapshots
from regtrail.plans.build import (
    backfill,
    bootstrap,
    history_from_archives,
    history_from_catalog,
    snapshots_from_archives,
    snapshots_from_records,
)
from regtrail.plans.repair import (
    compact,
    merge_late_records,
    restore_history,
    roll_back,
    withdraw,
)
from regtrail.plans.update import update_from_archives
from regtrail.plans.upkeep import advance, build_history, catch_up, recover_open_table
from regtrail.session import start_session
from regtrail.sources.export import deliver_answers, export_answers
from regtrail.storage.scratch import scratch_scope
from regtrail.storage.store import HistoryStore, read_history

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ConcurrentWriteError",
    "History",
    "HistoryStore",
    "JobError",
    "MissingDataError",
    "ReconciliationError",
    "Snapshots",
    "advance",
    "backfill",
    "bootstrap",
    "build_history",
    "catch_up",
    "compact",
    "deliver_answers",
    "export_answers",
    "history_from_archives",
    "history_from_catalog",
    "merge_late_records",
    "read_history",
    "recover_open_table",
    "restore_history",
    "roll_back",
    "scratch_scope",
    "snapshots_from_archives",
    "snapshots_from_records",
    "start_session",
    "update_from_archives",
    "withdraw",
]

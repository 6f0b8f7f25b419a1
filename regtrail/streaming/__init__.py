"""Structured Streaming jobs that update stored tables as files, records and requests arrive.

Each job takes a stream and a root folder and returns a writer, which the caller starts with a
trigger of its choice or passes to :func:`regtrail.streaming.batches.run_available_now`.

Input can be months late and must never be dropped, so there are no watermarks, and Spark's state
store would grow unbounded. The stored tables hold the state instead: each micro-batch is compared
with only the months it affects and published as one version, so replays are idempotent.
"""

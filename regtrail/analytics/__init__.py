"""Reports, summaries and models on top of snapshots and history."""

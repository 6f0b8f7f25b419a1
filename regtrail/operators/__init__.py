"""Reusable DataFrame transformations: cleaning, snapshots, intervals, lookups and audits."""

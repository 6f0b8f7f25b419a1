"""Storage layer: versioned Parquet directories, the history store and scratch tables."""

"""Transaction table history: point-in-time snapshots, snapshot diffs and the commit log."""

"""Table maintenance: CSV loading, schema evolution, file inspection and compaction."""

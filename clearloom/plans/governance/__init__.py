"""Data governance: masking, access control, retention, erasure and lineage."""

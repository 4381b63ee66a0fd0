"""Near-duplicate detection for embeddings using binary quantization of randomly rotated vectors."""

"""Byte-pair encoding (BPE) and decoding of full texts, using a segment tree to select each merge."""

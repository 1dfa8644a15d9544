"""Byte-pair encoding and decoding with a published byte-level vocabulary."""

"""Detect and redact credentials, using a trigram index to skip most regex evaluations."""

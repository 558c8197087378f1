"""Utilities for the cluster's shared file system: small files, scratch space and model versioning."""

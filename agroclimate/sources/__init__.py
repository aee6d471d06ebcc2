"""Readers, loaders and writers of the raw and layered tables."""

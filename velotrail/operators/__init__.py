"""Lazy ``DataFrame -> DataFrame`` operators over landing rows, trips and marts."""

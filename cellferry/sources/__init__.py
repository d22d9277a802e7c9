"""Readers and writers for cell tables, auxiliary migration inputs and job outputs."""

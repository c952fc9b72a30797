"""Batch jobs that read from input paths and write messages, files, tables or models."""

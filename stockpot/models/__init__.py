"""Cluster model definitions and utilities for listing, loading and saving models."""

"""Runtime utilities for shared storage, checkpointing and parallel execution."""

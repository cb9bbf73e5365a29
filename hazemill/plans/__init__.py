"""Batch jobs. Each reads and writes stored tables and is safe to rerun after an interruption."""

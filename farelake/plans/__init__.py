"""Batch jobs that move data between stored tables. Each is safe to rerun after an interruption."""

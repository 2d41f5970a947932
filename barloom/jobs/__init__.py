"""Restartable batch jobs that persist their results in a workspace."""

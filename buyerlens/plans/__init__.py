"""Batch jobs and workflows that read and validate inputs, write outputs and report metrics."""

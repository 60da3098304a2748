"""Batch jobs that connect operators to sources and storage. Every job is safe to rerun."""

"""Batch jobs that load, curate and stage the three feeds and build the popularity mart."""

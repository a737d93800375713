"""Batch jobs for ingestion, the skill-demand panel, and incrementally updated tables."""

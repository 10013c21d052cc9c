"""Logical plans for the warehouse models: staging, enrichment, marts and downstream reports."""

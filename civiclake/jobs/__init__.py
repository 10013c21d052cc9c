"""Scheduled jobs for ingestion, warehouse builds, publishing, export and lake maintenance."""

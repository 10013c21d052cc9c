"""Change tracking for requests after their first delivery: values overwritten by upserts, and late-arriving updates."""

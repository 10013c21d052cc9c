"""Response time and volume analyses beyond the marts. Functions take enriched requests unless stated otherwise."""

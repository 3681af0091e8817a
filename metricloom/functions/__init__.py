"""Column-level helpers: money, tiers, text tokens, calendars and labels."""

"""Lab results: flags, distributions, per-patient trends and feed monitoring."""

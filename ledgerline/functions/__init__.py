"""Per-row conversions: strict message decoding and document encoding."""

"""Generic, skew-safe operators with no catalog or clickstream logic."""

"""Idempotent writers: partition overwrites, versioned publishing and keyed tables."""

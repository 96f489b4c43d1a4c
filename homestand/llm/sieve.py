"""Re-export of the bounded Bloom filter shared by the corpus operators and the keyed tables."""

from homestand.operators.sieve import with_admission

__all__ = ["with_admission"]

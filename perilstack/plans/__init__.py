"""Insurance models composed from the generic operators."""

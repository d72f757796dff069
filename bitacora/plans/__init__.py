"""Business logic as DataFrame transformations. The jobs supply the input tables."""

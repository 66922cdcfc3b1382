"""Schema-generic DataFrame operators."""

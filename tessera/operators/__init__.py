"""Reusable DataFrame operators."""
from tessera.operators.relational import top_k

__all__ = [ "top_k"]

"""Operators composed from DataFrame calls: joins by existence, key de-duplication,
pre-aggregated bridge walks and ranked top-k."""

from rentlake.operators.relational import (
    fixed_size,
    matched,
    one_per_key,
    per_film,
    rental_copy,
    rentals_per_copy,
    revenue_per_rental,
    unmatched,
)
from rentlake.operators.topk import top_k, top_k_per_group

__all__ = [
    "fixed_size",
    "matched",
    "one_per_key",
    "per_film",
    "rental_copy",
    "rentals_per_copy",
    "revenue_per_rental",
    "unmatched",
    "top_k",
    "top_k_per_group",
]

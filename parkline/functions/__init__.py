"""Shared column expressions: search folding, contacts, rounding, ordering."""
from .numeric import js_round, round_half_up, score_spikes
from .text import any_contains, contains_term, fold, full_name, us_date

__all__ = [
     "js_round", "round_half_up", "score_spikes",
    "any_contains", "contains_term", "fold", "full_name", "us_date",
]

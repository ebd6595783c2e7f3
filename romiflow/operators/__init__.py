"""Generic relational operators that Spark has no single built-in for."""

from romiflow.operators.asof import asof_backward
from romiflow.operators.firsts import first_per_key, latest_per_key
from romiflow.operators.rates import effective_rate, interval_join

__all__ = ["asof_backward", "effective_rate", "first_per_key", "interval_join", "latest_per_key"]

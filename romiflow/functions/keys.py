"""Partner key helpers. A partner key is ``{network}_{affiliate}`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def network_of(partner: Column | str) -> Column:
    """Text before the first ``_``; the whole key when there is none."""
    return F.substring_index(_col(partner), "_", 1)


def affiliate_of(partner: Column | str) -> Column:
    """Text after the first ``_``; empty when there is no ``_`` or nothing follows."""
    p = _col(partner)
    cut = F.instr(p, "_")
    return F.when(cut > 0, p.substr(cut + 1, F.length(p))).when(p.isNotNull(), F.lit(""))


def partner_key(network: Column | str, affiliate: Column | str) -> Column:
    """Build the key from a network id and an affiliate id exported as float text.

    One trailing ``.0`` is removed as text, so ids above 2^53 stay exact. A NULL
    affiliate gives an empty suffix (``538_``); a NULL network gives NULL.
    """
    n = _col(network)
    a = F.coalesce(F.regexp_replace(_col(affiliate), r"\.0$", ""), F.lit(""))
    return F.when(n.isNotNull(), F.concat(n, F.lit("_"), a))

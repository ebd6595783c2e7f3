"""Campaign label predicates for tracker conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from romiflow.config import ALLOWED_CAMPAIGN_GROUPS, ALLOWED_TS, CAMPAIGN_COUNTRIES


def pooled_allow_list() -> Column:
    """Labels of any campaign country pass; the row's own country is not checked."""
    return F.col("campaign_group").isin(*ALLOWED_CAMPAIGN_GROUPS) & F.col("ts").isin(*ALLOWED_TS)


def strict_allow_list() -> Column:
    """Labels must name the row's own (upper-cased) country, itself a campaign country."""
    xx = F.upper(F.col("country"))
    group_ok = (F.col("campaign_group") == F.concat(F.lit("Broker "), xx)) | (
        F.col("campaign_group") == F.concat(F.lit("Finance "), xx)
    )
    return xx.isin(*CAMPAIGN_COUNTRIES) & group_ok & (F.col("ts") == F.concat(F.lit("Broker "), xx))


def labels_match_country() -> Column:
    """Both labels end in the upper-cased row country."""
    xx = F.upper(F.col("country"))
    return F.col("campaign_group").endswith(xx) & F.col("ts").endswith(xx)

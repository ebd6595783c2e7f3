"""romiflow: affiliate attribution and profitability on Spark.

Reads CRM touches and sends, tracker conversions, network charges, analytics
ad revenue and rate cards; credits retention events to the user's last
marketing touch with a keyed backward as-of join; prices sends against
effective-dated rate cards; and reports leads, sales, revenue, cost, profit
and return on spend per partner and country.

Every job is a lazy DataFrame plan made of Spark built-ins.
"""

__all__ = ["config"]

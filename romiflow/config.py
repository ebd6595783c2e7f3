"""Business constants of the attribution and profitability model."""

from __future__ import annotations

# Touch actions that count as leads.
LEAD_ACTIONS = ("registration", "login")

# Conversion channels (sub_id_4) whose sales are retention revenue.
RETENTION_CHANNELS = ("email", "sms", "push", "trafficback", "push-pwa")

# Channel label of new-user (affiliate) traffic, and the touch source that earns credit.
CPA = "CPA"

# Country codes that campaign labels may carry, upper case.
CAMPAIGN_COUNTRIES = ("MX", "CO", "ES", "RO", "PH", "VN")

# Pooled campaign allow-lists: any campaign country's labels pass, whatever the row's country.
ALLOWED_CAMPAIGN_GROUPS = (
    "Broker MX", "Finance MX",
    "Broker CO", "Finance CO",
    "Broker ES", "Finance ES",
    "Broker RO", "Finance RO",
    "Broker PH", "Finance PH",
    "Broker VN", "Finance VN",
)
ALLOWED_TS = ("Broker MX", "Broker CO", "Broker ES", "Broker RO", "Broker PH", "Broker VN")

# Recognised traffic sources for attribution that ignores unknown sources.
KNOWN_SOURCES = ("CPA", "google", "facebook", "tiktok", "bigo", "bing", "zalo")

# Fixed exchange rate: UAH per 1 USD, used to convert SMS prices.
UAH_PER_USD = 41

# Analytics placeholder for a missing partner key.
NOT_SET_PARTNER = "(not set)"

# Analytics event that carries ad revenue.
AD_IMPRESSION = "ad_impression"

# Day-first text formats of the CRM exports.
TOUCH_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"
SEND_DATE_FORMAT = "dd-MM-yyyy"

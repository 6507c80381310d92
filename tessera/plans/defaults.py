"""Default parameters of the gallery jobs. Every job takes them as keyword arguments."""

import datetime as dt
from decimal import Decimal

# Clock reading used for defaults (purchase time of tickets sent without one).
NOW = dt.datetime(2026, 1, 1, 0, 0, 0)
# Retention date: tickets of exhibitions that ended strictly before it expire.
AS_OF = dt.date(2027, 1, 1)
# Repricing of restorations: 10 % more for the artworks shown in one exhibition.
RAISE_FACTOR = Decimal("1.10")
RAISE_TITLE = "Salt, Silk & Starlight — The Long Caravan"
# Point updates of the maintenance script: a visitor's new phone, a type's new price.
NEW_PHONE = "+7 700 555 0100"
REPRICE_TYPE = "student"
REPRICE_PRICE = Decimal("1400.00")
# The ticket type that is added, and the factor by which all types are repriced.
NEW_TYPE_NAME = "evening_pass"
NEW_TYPE_PRICE = Decimal("1900.00")
REPRICE_FACTOR = Decimal("1.10")
# Instants at which holdings are listed.
AUDIT_INSTANT = dt.datetime(2026, 10, 1)
HOLDINGS_INSTANT = dt.datetime(2027, 3, 15)
# A revoke whose effect is previewed: privileges on all tables of a schema, and since when.
REVOKED_PRIVILEGES = ("insert", "update", "delete")
REVOKED_SCHEMA = "gallery"
REVOKED_GRANTEE = "gallery_admin"
REVOKE_INSTANT = dt.datetime(2026, 7, 1)
# Report sizes and thresholds.
TOP_K = 10
HOT_SHARE = 0.05
LATE_DELAY = dt.timedelta(days=2)
STREAM_LATENESS = dt.timedelta(days=1)

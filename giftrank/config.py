"""Defaults shared by the offer jobs.

Every operator takes these as keyword parameters; the values here are the
ones the daily recommender runs with.
"""

from __future__ import annotations

import datetime as dt

# Event names in the tracking log.
LOGIN = "login"
SPEND = "diamond_consume"
ORDER = "order_finish"

# First day of purchase history that counts for training and payer checks.
SINCE = dt.date(2020, 8, 1)

# Trailing activity window of a daily run, in hours.
WINDOW_HOURS = 24
# An account must have registered this many calendar days before its login.
MIN_TENURE_DAYS = 7
# A claimed offer blocks new offers for this many days after the claim date.
COOLDOWN_DAYS = 7

# Item keys holding this text are apparel and are rolled up to their category.
APPAREL_MARKER = "购买服装"
# Categories holding this text (progression items) are never offered.
EXCLUDE_MARKER = "培養"
# Item label of a slot filled with a random allowed category.
FILLER_ITEM = "隨機補商品"

# Candidates kept per account before category rules, and offers per account.
N_CANDIDATES = 50
SLATE_SIZE = 3

# Score tiers, lowest first, and experiment arms.
TIERS = ("low", "medium", "high")
GROUPS = ("A", "B")

# Seed of every seeded hash in the library (holdout, fillers, experiment arms).
SEED = 0

# Run time used when neither an argument nor the ``giftrank.asOf`` session
# setting names one.
DEFAULT_AS_OF = "2024-03-31 12:00:00"

"""Campaign funnel reporting on Spark DataFrames.

Joins campaign page views to participant records across many tenants and
reports, per campaign and tracking link and per day, views, leads, payments,
recurring supporters, SMS usage, gift cards, engagement time, abandoned
transactions and finished games, with conversion rates and campaign totals.
"""

__version__ = "0.1.0"

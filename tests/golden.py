"""A small hand-built tenant: five participants and fourteen views.

Every row is made up for the tests.  The expected report was derived by
hand from the report rules; each view exercises one rule, noted beside it.
"""

import datetime as dt
from decimal import Decimal

from viewfunnel import schemas

TENANT = "tenant_a"


def ts(text):
    return dt.datetime.fromisoformat(text)


PARTICIPANTS = [
    (TENANT, 1, ts("2025-02-01 09:00:00"), "Ann", None, "0701", "PAID", "ACTIVE", '{"parts": 2}', 1, 1, Decimal("100.00"), 60, "10"),
    (TENANT, 2, ts("2025-01-30 08:00:00"), None, None, "0701", "PAID", None, "not json", None, 0, Decimal("50.50"), 31, ""),
    (TENANT, 3, ts("2025-02-01 11:00:00"), None, "c@example.com", None, "DECLINED", "ACTIVE", '{"parts": "3"}', None, None, Decimal("20.00"), None, "0"),
    (TENANT, 4, ts("2025-02-01 12:00:00"), None, None, None, "PAID", None, None, 4, 1, Decimal("25.00"), 120, None),
    (TENANT, 5, ts("2025-02-01 13:00:00"), "Eve", None, "0705", "ERROR", "ACTIVE", '{"other": 1}', None, 2, None, 90000, None),
]

VIEWS = [
    (1, TENANT, 1, "fb", 1, ts("2025-02-01 09:00:00")),  # plain match
    (2, TENANT, 1, "fb", 1, ts("2025-02-01 09:05:00")),  # repeat view doubles money, SMS, gift cards
    (3, TENANT, 1, "fb", 2, ts("2025-02-01 10:00:00")),  # shared phone; older participant moves date back
    (4, TENANT, 1, "fb", None, ts("2025-02-01 00:00:00")),  # anonymous; inclusive lower bound
    (5, TENANT, 1, "sms", 3, ts("2025-02-01 11:00:00")),  # declined; quoted JSON number; score '0'
    (6, TENANT, 1, "sms", 1, ts("2025-02-01 11:30:00")),  # one person on two links
    (7, TENANT, 1, None, 4, ts("2025-02-01 12:00:00")),  # no link; paid without being a lead
    (8, TENANT, 1, "", 99, ts("2025-02-01 12:30:00")),  # empty link; dangling participant
    (9, TENANT, 2, "SUBTOTAL", 4, ts("2025-02-01 14:00:00")),  # link containing TOTAL
    (10, TENANT, 2, "web", 5, ts("2025-02-01 15:00:00")),  # 25-hour duration
    (11, TENANT, 2, "web", None, ts("2025-02-01 23:59:59")),  # last second is excluded
    (12, TENANT, 2, "web", None, ts("2025-02-02 00:00:00")),  # next day
    (13, TENANT, 0, "web", None, ts("2025-02-01 16:00:00")),  # campaign 0 keeps only its total
    (14, TENANT, 3, "qr", None, ts("2025-02-01 17:00:00")),  # all defaults
]

# date, campaign_id, link, views, leads, paid_leads, unique_leads, recuring_leads,
# sms_parts, conversion_rate, giftcards_sent, money_received, avarage_payment,
# engagement_time, answers_percentage, games_finished
EXPECTED = [
    (ts("2025-02-01 16:00:00"), 0, "TOTAL (1 links)", 1, 0, 0, 0, 0, 0.0, "0.00%", 0, "0.00", "0", "00:00:00", "0.00%", "0"),
    (ts("2025-01-30 08:00:00"), 1, "fb", 4, 2, 2, 1, 1, 6.0, "50.00%", 2, "250.50", "125.25", "00:00:50.3333", "0.00%", "2"),
    (ts("2025-02-01 09:00:00"), 1, "sms", 2, 2, 1, 1, 1, 6.0, "100.00%", 1, "100.00", "100.00", "00:01:00", "50.00%", "2"),
    (ts("2025-01-30 08:00:00"), 1, "TOTAL (2 links)", 8, 4, 4, 2, 2, 16.0, "50.00%", 4, "350.50", "87.63", "00:03:50", "12.50%", "4"),
    (ts("2025-02-01 12:00:00"), 2, "SUBTOTAL", 1, 0, 1, 0, 0, 4.0, "0.00%", 1, "25.00", "25.00", "00:02:00", "0.00%", "0"),
    (ts("2025-02-01 13:00:00"), 2, "web", 1, 1, 0, 0, 1, 0.0, "100.00%", 0, "0.00", "0", "25:00:00", "100.00%", "0"),
    (ts("2025-02-01 12:00:00"), 2, "TOTAL (2 links)", 2, 1, 1, 0, 1, 4.0, "50.00%", 1, "0.00", "0.00", "01:02:00", "50.00%", "0"),
    (ts("2025-02-01 17:00:00"), 3, "qr", 1, 0, 0, 0, 0, 0.0, "0.00%", 0, "0.00", "0", "0s", "0.00%", "0"),
    (ts("2025-02-01 17:00:00"), 3, "TOTAL (1 links)", 1, 0, 0, 0, 0, 0.0, "0.00%", 0, "0.00", "0", "00:00:00", "0.00%", "0"),
]


def frames(spark):
    views = spark.createDataFrame(VIEWS, schemas.VIEW)
    participants = spark.createDataFrame(PARTICIPANTS, schemas.PARTICIPANT)
    return views, participants

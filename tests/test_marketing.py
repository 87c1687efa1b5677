"""Marketing and deal reports over small rows made up for the tests, and over the tables."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from deskflow.plans import crm2_reports


def test_conversion_feed(spark):
    deal = lambda k, stage, source="search.ads", brokers=None: (k, stage, source, brokers, datetime(2024, 3, 1, 21))
    deals = spark.createDataFrame([deal(1, "C4:WON"), deal(2, "NEW"), deal(3, "C9:X"), deal(4, "C7:LOSE"), deal(5, "NEW", "friend"), deal(6, "NEW", brokers=[2]), deal(7, "NEW", brokers=[]), deal(8, None)],
                                  "id long, stage_id string, utm_source string, broker_ids array<long>, created_at timestamp")
    deals = deals.select("*", *[F.lit("t").alias(f"utm_{k}") for k in ("medium", "campaign", "content", "term")])
    statuses = spark.createDataFrame([(f'{{"STATUS_ID": "{s}"}}',) for s in ("C4:WON", "NEW", "NEW", "C7:LOSE")], "record string")
    got = crm2_reports.conversion_feed(deals, statuses).select("order_id", "date", "goal_qualified", "goal_lead").collect()
    assert sorted(map(tuple, got)) == [(k, date(2024, 3, 2), a, b) for k, a, b in ((1, 1, 0), (2, 0, 1), (3, 0, 0), (7, 0, 1), (8, 0, 0))]

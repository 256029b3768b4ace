"""lateflow: delivery-operations analytics on Spark.

Builds the delivery fact from staged orders and deliveries, publishes on-time KPIs and
scorecards, engineers leak-free features, trains and explains late-delivery risk models, ranks
orders into a banded risk queue and tracks intervention cases. Operators are pure
``DataFrame -> DataFrame`` functions (``lateflow.operators``); plans wire them to staged tables
(``lateflow.plans``); jobs and streams publish tables (``lateflow.plans.jobs``,
``lateflow.streaming``).
"""

__version__ = "0.1.0"

"""salesmart: close-of-business sales reporting for a consumer-goods distributor, on Spark.

The library turns raw distribution-management exports (invoice, return and order lines)
and hand-kept lookups (customers, routes, prices, categories, supervisors, calendar and
the log of documents recorded as wrong) into the daily sales reports, price lists and
customer master list, plus data-quality and sales analyses built on the same reports.

Every operator is a ``DataFrame -> DataFrame`` function; nothing is collected to the
driver. See ``salesmart.queries`` for the named jobs.
"""

from salesmart.config import ReportSettings

__all__ = ["ReportSettings"]

"""slotwise: delivery-scheduling analytics on Spark.

Listings of unscheduled and booked orders, tracking status, dashboard metrics, rule-checked
booking requests, contact cleaning and log analysis, as DataFrame jobs over Parquet tables.
"""

__version__ = "0.1.0"

"""End-of-day order reporting for a multi-store parts retailer, built on Spark."""

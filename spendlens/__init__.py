"""Spending analytics over expense ledgers, as Spark DataFrame jobs.

Every operator takes and returns DataFrames and works on all accounts at once:
the account id is a grouping key, never a loop variable on the driver.
"""

__version__ = "0.1.0"

"""Bike-share trip analytics on Spark.

Raw monthly trip exports are cleaned and enriched into final trips, summarised
into one indicator row per month and combined into a report. Every step is a
DataFrame transformation of built-in Spark expressions, so any number of months
runs as one distributed plan.
"""

__version__ = "0.1.0"

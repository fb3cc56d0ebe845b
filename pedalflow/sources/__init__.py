"""Readers and writers: trip exports, month-partitioned stores and the report."""

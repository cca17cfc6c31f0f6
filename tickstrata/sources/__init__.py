"""Readers and writers for message brokers, message files, CSV files and bronze, silver and gold tables."""

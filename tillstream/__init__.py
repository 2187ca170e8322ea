"""Clickstream ingestion, conversion analytics and data-quality audits for an online shop, built on Spark."""

"""Exact analyses built on the audit: cost allocation, savings opportunities and usage trends."""

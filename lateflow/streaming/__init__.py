"""Structured Streaming versions of the delivery merge, daily KPI, reasons, alerts and cases."""

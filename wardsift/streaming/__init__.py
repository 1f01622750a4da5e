"""Streaming jobs that incrementally maintain extracts, registries and alerts.

Claims can arrive years late and be redelivered at any time, so no job sets a watermark.
Results are independent of arrival order, batch boundaries and restarts.
"""

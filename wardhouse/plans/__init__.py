"""Scheduled jobs that read and write a warehouse. Each is safe to retry after a failure."""

"""Spark jobs that turn raw invoice lines into a sales warehouse, reports and a searchable index."""

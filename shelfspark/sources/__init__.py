"""Readers that turn raw inputs (word boxes, sheet rows, lists) into typed tables."""

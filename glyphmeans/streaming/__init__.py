"""Structured Streaming jobs that keep tables and centres up to date as data arrives."""

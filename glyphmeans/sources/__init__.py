"""Readers for input tables and LIBSVM text, and helpers for managing output folders."""

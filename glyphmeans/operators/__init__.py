"""Cluster analysis operators that work on any DataFrame of labelled vectors."""

"""Reusable distributed operators the marts are assembled from."""

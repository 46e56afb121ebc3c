"""Analytical queries and models built directly on raw trips."""

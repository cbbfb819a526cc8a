"""Iterative join-based graph algorithms. Results are exact or within a proven error bound."""

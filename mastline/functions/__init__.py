"""Scalar helper functions for cleaning, parsing, periods, generations, headers and distances."""

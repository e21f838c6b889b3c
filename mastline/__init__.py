"""Mastline: a Spark warehouse for open data on mobile base stations and service quality."""

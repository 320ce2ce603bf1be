"""Readmission analyses, implemented as DataFrame transformations."""

"""Exploratory analysis of the fact table: chart datasets and headline findings.

The DataFrame functions expect weighted fact rows (see ``operators.copies``) containing at least
the columns that they reference.
"""

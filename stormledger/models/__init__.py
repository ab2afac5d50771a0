"""Regression on frequency-weighted rows: encoding, splitting, training, scoring and explanation.

An *example* is a row with a duplicate count (see ``operators.copies``), feature columns and a
``label``.
"""

"""Models of log recovery cost: design, training, validation, explanation and scoring.

State frequency is computed over all years, and lag, type and the open flag are only known at
declaration time, so the scores describe a forecast made on the declaration date, not before it.
"""

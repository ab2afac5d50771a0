"""Structured Streaming jobs over the stored tables, which grow as new Parquet files arrive.

Each job processes the files added since its last run, stops, and returns its full output table.
Given a trigger ``interval`` such as ``"1 minute"``, it polls for new files until it is stopped.
Its checkpoint and output table are stored in ``<output_dir>/<job>``, so rerunning it with the
same ``output_dir`` resumes without losing or duplicating rows. No job uses a watermark, because
rows can arrive months late and must still be included.
"""

"""tillscore: score pharmacy staff from point-of-sale exports on Apache Spark.

The package turns raw sales exports into per-employee scorecards: it resolves
re-exported uploads, parses the export text, sets aside delivery receipts that
hold only a fee, computes per-channel sales, receipt and basket rates, and turns
them into points through configurable tier tables.  Every step is a lazy
DataFrame transformation, so Catalyst plans the whole job at once.
"""

from tillscore.session import build_session

__all__ = ["build_session"]

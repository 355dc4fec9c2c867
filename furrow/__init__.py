"""furrow: tabular machine-learning experiments as Spark jobs.

Profiling, reproducible splits, feature engineering, fitted encodings,
class-weighted boosted models, probability blending and decision tuning,
prediction scoring, leaderboards and run-ledger analytics, written as
DataFrame operators over tables that may be far larger than one machine.
"""

__version__ = "0.1.0"

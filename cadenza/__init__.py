"""cadenza: Spark-native batch and streaming jobs for song-play logs.

The library validates raw plays against user and song dimensions, quarantines
what fails, computes genre KPIs and rankings, loads them into a keyed serving
table and records an audit row per stage. Every operator is a function from
DataFrames to a DataFrame (or a job that writes one), so Catalyst plans the
whole chain and the same code runs on a laptop and on a large cluster.
"""

from cadenza.session import build_session, work_root

__all__ = ["build_session", "work_root"]

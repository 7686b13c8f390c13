"""Structured Streaming versions of the loads and checks.

Results are independent of arrival order and micro-batch boundaries, and every job can be stopped
and restarted at any time. Rows can arrive weeks late and must still be processed, so no job uses
a watermark. Stateful jobs keep their state on disk and store only what the result requires.
"""

"""auditlens: database audit analytics as Spark DataFrame functions.

Audit records from a cloud audit log, a host event log and stored history are
brought into one shape, flagged, scored and explained, then fed to rule
detections, behavioural baselines, time-series anomaly scoring, alert
evaluation (batch and Structured Streaming), dashboards, hunting queries and
evidence packs.  Every operator takes and returns DataFrames, so Catalyst plans
the whole pipeline and nothing is collected to the driver.
"""

from auditlens.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]

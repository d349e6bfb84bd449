"""Road-traffic analytics on Spark: live congestion tracking, nightly reports and audits."""

from kerbflow.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]

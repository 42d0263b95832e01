"""Risk, control and remediation reporting on Spark.

The library turns six registers of a technology-risk function (applications,
risks, controls, control tests, incidents and remediation actions) into the
reports a risk team publishes: risk ratings, control-effectiveness verdicts,
overdue-action ageing, weighted scorecards by theme and business unit,
data-quality counts and one management worklist.

Every report is a plain function from DataFrames to a lazy DataFrame, so
Catalyst plans the whole chain (filter pushdown, column pruning, partial
aggregation) and the work runs on executors.  ``riskloom.runs`` wraps each
report as ``fn(spark, data_dir)`` for scheduled use.
"""

from riskloom.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from riskloom.sources.registers import Registers, load_registers

__all__ = ["DEFAULT_AS_OF", "DEFAULT_POLICY", "Policy", "Registers", "load_registers"]

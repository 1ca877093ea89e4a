"""stepline: config-driven ETL steps with data-quality rules, on Apache Spark.

A pipeline is a row of a config table: an ordered list of steps.  Each step
reads named tables, calls one registered DataFrame function, checks SQL rules
that count, drop or fail on bad rows, and publishes a table, a materialized
view or a temporary view.  Everything is plain DataFrame, Spark SQL and
Structured Streaming code; importing the package does not touch Spark.
"""

from stepline.functions import register
from stepline.naming import NameMap
from stepline.operators.quality import EXPECT, EXPECT_OR_DROP, EXPECT_OR_FAIL, Rule
from stepline.targets import publish, publish_stored, publish_view
from stepline.workspace import Workspace

__all__ = [
    "EXPECT",
    "EXPECT_OR_DROP",
    "EXPECT_OR_FAIL",
    "NameMap",
    "Rule",
    "Workspace",
    "publish",
    "publish_stored",
    "publish_view",
    "register",
]

"""Targets: temporary views and stored tables or materialized views."""

from stepline.targets.publishing import (
    FAILED,
    PUBLISHED,
    StepResult,
    TargetRejected,
    check_target,
    point_table,
    publish,
    publish_stored,
    publish_view,
    write_and_swap,
)

__all__ = [
    "FAILED",
    "PUBLISHED",
    "StepResult",
    "TargetRejected",
    "check_target",
    "point_table",
    "publish",
    "publish_stored",
    "publish_view",
    "write_and_swap",
]

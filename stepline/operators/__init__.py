"""DataFrame operators: transformations, quality rules, schemas, key profiling, sketches."""

from stepline.operators import keys, quality, schema, sketches, transforms
from stepline.operators.quality import (
    EXPECT,
    EXPECT_OR_DROP,
    EXPECT_OR_FAIL,
    RULE_ACTIONS,
    Rule,
    RuleResult,
    RuleViolation,
)
from stepline.operators.transforms import (
    key_counts,
    keep_matching_keys,
    nway_tagged_union,
    tagged_union,
    with_literal_column,
)

__all__ = [
    "EXPECT",
    "EXPECT_OR_DROP",
    "EXPECT_OR_FAIL",
    "RULE_ACTIONS",
    "Rule",
    "RuleResult",
    "RuleViolation",
    "keep_matching_keys",
    "key_counts",
    "keys",
    "nway_tagged_union",
    "quality",
    "schema",
    "sketches",
    "tagged_union",
    "transforms",
    "with_literal_column",
]

"""Registered transformations and the registry that holds them."""

from stepline.functions.registry import (
    REGISTRY,
    FunctionRegistry,
    RegisteredFunction,
    StepContext,
    current_context,
    register,
    step_context,
)
from stepline.functions import builtin  # registers the built-in transformations

__all__ = [
    "REGISTRY",
    "FunctionRegistry",
    "RegisteredFunction",
    "StepContext",
    "builtin",
    "current_context",
    "register",
    "step_context",
]

"""The registry of transformations config can call by id.

A transformation takes the step's bound sources as ``dict[alias, DataFrame]``
plus keyword arguments decoded from the step's JSON, and returns one
DataFrame.  It is plain DataFrame composition, so the whole step stays one
logical plan that Catalyst optimizes end to end.

Register a function with::

    @register(sources=("df",))
    def my_step(source_dfs, threshold):
        return source_dfs["df"].where(F.col("x") > threshold)

An argument that only fills columns, such as a tag or a label, can be named in ``constants``::

    @register(sources=("df",), constants=("label",))

The names and types of the result's columns may then depend on the argument's type, but not on
which text it holds.  Checks that look at columns alone treat steps that differ in it as one.

Re-registering an id replaces the earlier function.
"""

from __future__ import annotations

import contextlib
import contextvars
import inspect
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RegisteredFunction:
    transformation_id: str
    fn: Callable[..., DataFrame]
    source_aliases: tuple[str, ...]
    description: str
    constants: tuple[str, ...] = ()

    @property
    def arg_names(self) -> list[str]:
        params = list(inspect.signature(self.fn).parameters.values())[1:]
        return [p.name for p in params if p.kind in (p.POSITIONAL_OR_KEYWORD, p.KEYWORD_ONLY)]


class FunctionRegistry:
    def __init__(self):
        self._functions: dict[str, RegisteredFunction] = {}

    def register(
        self,
        fn=None,
        *,
        name: str | None = None,
        sources: tuple[str, ...] = ("df",),
        description: str | None = None,
        constants: tuple[str, ...] = (),
    ):
        def wrap(f):
            fid = name or f.__name__
            doc = description or (inspect.getdoc(f) or "").split("\n")[0]
            self._functions[fid] = RegisteredFunction(fid, f, tuple(sources), doc, tuple(constants))
            return f

        return wrap(fn) if fn is not None else wrap

    def __contains__(self, transformation_id: str) -> bool:
        return transformation_id in self._functions

    def ids(self) -> list[str]:
        return sorted(self._functions)

    def get(self, transformation_id: str) -> RegisteredFunction:
        try:
            return self._functions[transformation_id]
        except KeyError:
            raise KeyError(f"no transformation registered as {transformation_id!r}") from None

    def call(self, transformation_id: str, source_dfs: dict[str, DataFrame], kwargs: dict | None = None) -> DataFrame:
        """Call a registered function; wrong or missing arguments raise ``TypeError``."""
        entry = self.get(transformation_id)
        kwargs = kwargs or {}
        if not isinstance(kwargs, dict):
            raise TypeError(f"arguments of {transformation_id!r} must be a JSON object")
        unbound = [a for a in entry.source_aliases if a not in source_dfs]
        if unbound:
            raise KeyError(f"{transformation_id!r} reads source(s) {unbound} that the step does not bind")
        inspect.signature(entry.fn).bind(source_dfs, **kwargs)
        return entry.fn(source_dfs, **kwargs)

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        """The registry as a table: transformation_id, source_aliases, arg_names, description."""
        rows = [
            (f.transformation_id, list(f.source_aliases), f.arg_names, f.description)
            for f in (self._functions[i] for i in self.ids())
        ]
        return spark.createDataFrame(
            rows,
            "transformation_id string, source_aliases array<string>, arg_names array<string>, description string",
        )


REGISTRY = FunctionRegistry()
register = REGISTRY.register


# -- the context a function runs in ----------------------------------------

_CONTEXT: contextvars.ContextVar = contextvars.ContextVar("stepline_step_context", default=None)


@dataclass(frozen=True)
class StepContext:
    """What a running step offers its function beyond the bound sources."""

    spark: SparkSession
    read_table: Callable[[str], DataFrame]
    read_stream: Callable[[str], DataFrame]


@contextlib.contextmanager
def step_context(ctx: StepContext) -> Iterator[StepContext]:
    token = _CONTEXT.set(ctx)
    try:
        yield ctx
    finally:
        _CONTEXT.reset(token)


def current_context() -> StepContext:
    ctx = _CONTEXT.get()
    if ctx is None:
        raise RuntimeError("this transformation reads tables by name and must run inside a step")
    return ctx

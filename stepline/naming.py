"""Dataset names as config writes them, and the Spark identifiers they map to.

Config names stored targets and base tables with three dot-separated parts
(``catalog.schema.table``) and temporary views with one part.  Spark's own
session catalog is called ``spark_catalog``; a config catalog such as ``main``
is mapped onto it (or onto any configured catalog) by a :class:`NameMap`.  A
name map can also prefix every schema, so that separate runs sharing one
session and one metastore publish into separate databases.
"""

from __future__ import annotations

from dataclasses import dataclass, field

TEMPORARY_VIEW = "temporary_view"
MATERIALIZED_VIEW = "materialized_view"
TABLE = "table"

# The three target kinds config may name, spelled exactly as config spells them.
TARGET_TYPES = (TABLE, MATERIALIZED_VIEW, TEMPORARY_VIEW)


def quote_identifier(part: str) -> str:
    """Back-quote one identifier part for Spark SQL."""
    return "`" + part.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` byte for byte."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def target_name_problem(target_type: str | None, name: str | None) -> str | None:
    """Why ``name`` cannot name a target of ``target_type``, or None if it can.

    A temporary view takes exactly one part; every other kind takes exactly
    three.  No part may be empty, so ``main..x`` is refused.
    """
    if name is None:
        return "target name is missing"
    parts = name.split(".")
    if any(p == "" for p in parts):
        return f"target name {name!r} has an empty part"
    if target_type == TEMPORARY_VIEW:
        if len(parts) != 1:
            return f"a temporary view has a one-part name, not {name!r}"
    elif len(parts) != 3:
        return f"target {target_type!r} needs a catalog.schema.table name, got {name!r}"
    return None


@dataclass(frozen=True)
class NameMap:
    """Maps config names onto Spark table identifiers.

    ``catalogs`` renames config catalogs (``{"main": "spark_catalog"}``); a
    catalog missing from it is kept as written.  ``schema_prefix`` is put in
    front of every schema, which isolates one run's databases from another's.
    """

    catalogs: dict[str, str] = field(default_factory=lambda: {"main": "spark_catalog"})
    schema_prefix: str = ""

    def parts(self, name: str) -> tuple[str, str, str]:
        pieces = name.split(".")
        if len(pieces) != 3 or any(p == "" for p in pieces):
            raise ValueError(f"expected a catalog.schema.table name, got {name!r}")
        catalog, schema, table = (p.lower() for p in pieces)
        return self.catalogs.get(catalog, catalog), self.schema_prefix + schema, table

    def database(self, name: str) -> str:
        catalog, schema, _ = self.parts(name)
        return f"{quote_identifier(catalog)}.{quote_identifier(schema)}"

    def table(self, name: str) -> str:
        """The quoted Spark identifier of the config name ``name``."""
        catalog, schema, table = self.parts(name)
        return ".".join(quote_identifier(p) for p in (catalog, schema, table))

    def storage_suffix(self, name: str) -> str:
        """Relative folder under which the files of ``name`` are kept."""
        _, schema, table = self.parts(name)
        return f"{schema}/{table}"

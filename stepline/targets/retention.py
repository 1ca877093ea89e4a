"""Removing the files of versions that a later publication replaced."""

from __future__ import annotations

from stepline import files
from stepline.sources.catalog import described
from stepline.workspace import Workspace


def holds(folder: str, other: str) -> bool:
    return f"{other}/".startswith(f"{folder}/") or f"{folder}/".startswith(f"{other}/")


def remove_old_versions(ws: Workspace) -> int:
    """Delete what this workspace wrote for stored targets and no target reads any more.

    Only folders that this workspace published itself, since it was opened, can go.  Before
    anything is deleted the catalog is asked what the targets read now, and a folder that one
    of them reads stays, as do those of a target that has left the catalog.  A query that
    began to read an old version earlier fails, so run this when such queries have ended.
    Returns the number of folders deleted.
    """
    known = [n for n in ws.published if ws.spark.catalog.tableExists(ws.names.table(n))]
    locations = (described(ws.spark, ws.names.table(n), "Location") for n in known)
    read_now = [files.qualify(ws.spark, place) for place in locations if place]
    removed = 0
    for name in known:
        old = {f for f in ws.published[name] if not any(holds(files.qualify(ws.spark, f), place) for place in read_now)}
        for folder in old:
            files.delete_own_directory(ws.spark, folder)
        ws.published[name] = [f for f in ws.published[name] if f not in old]
        removed += len(old)
    return removed

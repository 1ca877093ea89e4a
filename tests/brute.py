"""Plain-Python versions of the config queries, for checking the Spark ones row by row."""

from __future__ import annotations

import json
from collections import Counter

TARGET_TYPES = ("table", "materialized_view", "temporary_view")
ACTIONS = ("expect", "expect_or_drop", "expect_or_fail")


def rows_of(config_df):
    return [r.asDict(recursive=True) for r in config_df.collect()]


def unique_rows(rows):
    ids = Counter(r["pipeline_id"] for r in rows if r["pipeline_id"] is not None)
    return [r for r in rows if r["pipeline_id"] is not None and ids[r["pipeline_id"]] == 1 and r["steps"] is not None]


def deps_of(steps):
    names = [((s or {}).get("target") or {}).get("fully_qualified_name") for s in steps]
    names = [n.lower() if n is not None else None for n in names]
    out = []
    for s in steps:
        srcs = {(x or {}).get("fully_qualified_name") for x in ((s or {}).get("sources") or [])}
        srcs = {x.lower() for x in srcs if x is not None}
        out.append({j for j, n in enumerate(names) if n is not None and n in srcs})
    return out


def ancestors(deps):
    anc = []
    for i in range(len(deps)):
        seen, todo = set(), list(deps[i])
        while todo:
            j = todo.pop()
            if j not in seen:
                seen.add(j)
                todo.extend(deps[j])
        anc.append(seen)
    return anc


def step_order(rows):
    out = set()
    for r in unique_rows(rows):
        deps = deps_of(r["steps"])
        ranks = {}
        k = 1
        while True:
            ready = [i for i in range(len(deps)) if i not in ranks and all(j in ranks for j in deps[i])]
            if not ready:
                break
            ranks[min(ready)] = k
            k += 1
        for i in range(len(deps)):
            out.add((r["pipeline_id"], i, ranks.get(i)))
    return out


def build_stages(rows):
    out = set()
    for r in unique_rows(rows):
        deps = deps_of(r["steps"])
        anc = ancestors(deps)
        cyc = {i for i in range(len(deps)) if i in anc[i]}
        stage = {}

        def st(i):
            if i in cyc or anc[i] & cyc:
                return None
            if i not in stage:
                stage[i] = 0 if not deps[i] else 1 + max(st(j) for j in deps[i])
            return stage[i]

        for i in range(len(deps)):
            out.add((r["pipeline_id"], i, st(i)))
    return out


def no_constant(name):
    raise ValueError(f"{name} is not JSON")


def kwargs_kind(text):
    if text is None or text == "":
        return "none", None
    try:
        v = json.loads(text, parse_constant=no_constant)
    except ValueError:
        return "bad", None
    if v is None:
        return "none", None
    if isinstance(v, dict):
        return "object", v
    return "bad", None


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def config_kwargs(rows):
    out = set()
    for r in rows:
        for i, s in enumerate(r["steps"] or []):
            kind, v = kwargs_kind(((s or {}).get("transformation") or {}).get("kwargs"))
            if kind == "object":
                for k, x in v.items():
                    out.add((r["pipeline_id"], i, k, json_type(x), json.dumps(x, separators=(",", ":"), ensure_ascii=False)))
    return out


def audit(rows, registered):
    out = set()
    ids = Counter(r["pipeline_id"] for r in rows if r["pipeline_id"] is not None)
    for r in rows:
        pid = r["pipeline_id"]
        if pid is not None and ids[pid] > 1:
            out.add((pid, None, "repeated_id"))
        if r["steps"] is None:
            out.add((pid, None, "null_steps"))
            continue
        steps = r["steps"]
        deps = deps_of(steps)
        anc = ancestors(deps)
        names = [((s or {}).get("target") or {}).get("fully_qualified_name") for s in steps]
        for i, s in enumerate(steps):
            s = s or {}
            tr, tg = s.get("transformation"), s.get("target")
            tid = (tr or {}).get("transformation_id")
            kind = (tg or {}).get("target_type")
            name = (tg or {}).get("fully_qualified_name")
            if tr is None:
                out.add((pid, i, "null_transformation"))
            if tg is None:
                out.add((pid, i, "null_target"))
            if tid is None or tid not in registered:
                out.add((pid, i, "unknown_function"))
            if kwargs_kind((tr or {}).get("kwargs"))[0] == "bad":
                out.add((pid, i, "bad_kwargs"))
            if kind not in TARGET_TYPES:
                out.add((pid, i, "unknown_target_type"))
            if any((e or {}).get("expectation_type") not in ACTIONS for e in ((tg or {}).get("expectations") or [])):
                out.add((pid, i, "unknown_rule_action"))
            parts = name.split(".") if name is not None else None
            if (
                parts is None
                or "" in parts
                or (kind == "temporary_view" and len(parts) != 1)
                or (kind != "temporary_view" and len(parts) != 3)
            ):
                out.add((pid, i, "bad_target_name"))
            aliases = [(x.get("alias") or "df") if x.get("alias") is not None else "df" for x in (s.get("sources") or []) if x]
            if len(aliases) != len(set(aliases)):
                out.add((pid, i, "repeated_alias"))
            if name is not None and names.count(name) > 1:
                out.add((pid, i, "repeated_target"))
            if i in anc[i]:
                out.add((pid, i, "cycle"))
    return out


def kwargs_mismatch(rows, registry_rows):
    reg = {r["transformation_id"]: list(r["arg_names"] or []) for r in registry_rows}
    out = set()
    for r in rows:
        for i, s in enumerate(r["steps"] or []):
            tr = (s or {}).get("transformation") or {}
            tid = tr.get("transformation_id")
            if tid not in reg:
                continue
            kind, v = kwargs_kind(tr.get("kwargs"))
            if kind == "bad":
                continue
            given = list(v.keys()) if kind == "object" else []
            missing = tuple(a for a in reg[tid] if a not in given)
            extra = tuple(sorted(k for k in set(given) if k not in reg[tid]))
            if missing or extra:
                out.add((r["pipeline_id"], i, tid, missing, extra))
    return out

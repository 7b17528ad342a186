"""authorize_access_log against a per-request policy evaluation in plain Python."""

import os
from collections import defaultdict, deque
from functools import lru_cache

import pyarrow.parquet as pq

from tests.conftest import data_root
from veilwork.plans import access

PRIO = {"REVOKE": 1, "GRANT": 2, "DENY": 3}


def rows(d, t):
    return pq.read_table(os.path.join(d, f"{t}.parquet")).to_pylist()


class Policy:
    def __init__(self, d):
        self.me = {tuple(sorted(r.items())): r for r in rows(d, "member_events")}.values()
        self.pe = {tuple(sorted((k, str(v)) for k, v in r.items())): r for r in rows(d, "perm_events")}.values()
        oc = rows(d, "object_columns")
        self.cols = defaultdict(set)
        self.owner = {}
        self.sources = defaultdict(set)
        for r in oc:
            self.cols[r["object_name"]].add(r["column_name"])
            self.owner[r["object_name"]] = r["owner"]
            if r["object_kind"] == "VIEW" and r["source_object"] is not None:
                self.sources[(r["object_name"], r["column_name"])].add((r["source_object"], r["source_column"]))

    def state(self, t):
        last = {}
        for e in self.me:
            if e["logged_at"] <= t and e["op"] in ("ADD", "DROP"):
                k = (e["member"], e["role_name"])
                if k not in last or e["seq"] > last[k][0]:
                    last[k] = (e["seq"], e["op"])
        edges = defaultdict(set)
        for (m, r), (_, op) in last.items():
            if op == "ADD":
                edges[m].add(r)
        ent = {}
        drops = defaultdict(int)
        for e in self.pe:
            if e["logged_at"] > t:
                continue
            if e["op"] == "DROP":
                drops[e["object_name"]] = max(drops[e["object_name"]], e["seq"])
            elif e["op"] in PRIO:
                k = (e["grantee"], e["action"], e["object_name"], e["column_name"])
                v = (e["seq"], PRIO[e["op"]], e["op"])
                if k not in ent or v > ent[k]:
                    ent[k] = v
        live = {k: v[2] for k, v in ent.items() if v[2] != "REVOKE" and v[0] > drops.get(k[2], -1)}
        return edges, live

    def decide(self, user, action, obj, columns, t):
        if user is None:
            return "NO_GRANT"
        edges, live = self.state(t)
        holders, q = {user}, deque([user])
        while q:
            for r in edges[q.popleft()]:
                if r not in holders:
                    holders.add(r)
                    q.append(r)
        known_obj = obj in self.cols
        if columns is None or len(columns) == 0:
            items = [(obj, c, True) for c in self.cols[obj]] if known_obj else [(obj, None, False)]
        else:
            items = []
            for c in columns:
                m = [x for x in self.cols.get(obj, ()) if x is not None and x.lower() == c.lower()]
                items.append((obj, m[0], True) if m else (obj, c, False))
        extra = []
        for o, c, k in items:
            if not k:
                continue
            seen, stack = set(), [(o, c)]
            while stack:
                node = stack.pop()
                for so, sc in self.sources.get(node, ()):
                    broken = (self.owner.get(so) is not None and self.owner.get(node[0]) is not None
                              and self.owner[so] != self.owner[node[0]])
                    if (so, sc, broken) in seen:
                        continue
                    seen.add((so, sc, broken))
                    if broken:
                        extra.append((so, sc, sc in self.cols.get(so, ())))
                    stack.append((so, sc))
        allowed_all, any_deny = True, False
        for o, c, k in items + extra:
            states = [live.get((g, action, o, c)) for g in holders] + [live.get((g, action, o, None)) for g in holders]
            deny = "DENY" in states
            ok = k and "GRANT" in states and not deny
            if not ok:
                allowed_all = False
                any_deny = any_deny or deny
        if allowed_all and (items or extra):
            return "ALLOW"
        return "DENIED" if any_deny else "NO_GRANT"


@lru_cache
def expected(d):
    pol = Policy(d)
    users = {r["login"]: r["user_name"] for r in rows(d, "logins")}
    out = {}
    for r in rows(d, "access_log"):
        if r["request_id"] in out:
            continue
        out[r["request_id"]] = pol.decide(users.get(r["login"]), r["action"], r["object_name"],
                                          r["columns"], r["requested_at"])
    return out


def test_authorize_matches_python_policy(spark):
    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root(), folder)
        want = expected(d)
        got = {r.request_id: r.decision for r in access.authorize_access_log(spark, d).collect()}
        bad = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
        assert not bad, (len(bad), bad[:10])
        assert set(want.values()) == {"ALLOW", "DENIED", "NO_GRANT"}

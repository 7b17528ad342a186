"""Policy as data: memberships, role closure, permissions and privileges.

Role memberships and permission statements are event logs.  Folding a log
keeps, per key, the event with the largest ``seq`` (an aggregation of a
struct, so it combines map-side).  The role graph is closed by a semi-naive
join fixpoint over role-to-role edges only; users are attached with one join
afterwards, so the hot role every user holds is joined once, not per round.

Privileges keep the NULL ("whole object") column unexpanded until the last
step, where allowed entries are matched to catalog columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilwork.plans.fixpoint import iterate, materialize

ACTIONS = ["SELECT", "INSERT", "UPDATE", "DELETE", "CREATE VIEW"]
PERM_OPS = ["GRANT", "DENY", "REVOKE", "DROP"]
MEMBER_OPS = ["ADD", "DROP"]
# At equal seq on one key, DENY beats GRANT beats REVOKE.
OP_PRIORITY = {"REVOKE": 1, "GRANT": 2, "DENY": 3}


def _priority(op: F.Column) -> F.Column:
    expr = F.lit(None).cast("int")
    for name, p in OP_PRIORITY.items():
        expr = F.when(op == name, F.lit(p)).otherwise(expr)
    return expr


def current_memberships(member_events: DataFrame, as_of: int | None = None) -> DataFrame:
    """Live (member, role_name) edges with the seq of their deciding ADD.

    Repeated rows count once; the event with the largest seq per edge decides.
    """
    ev = member_events.where(F.col("op").isin(*MEMBER_OPS))
    if as_of is not None:
        ev = ev.where(F.col("seq") <= F.lit(as_of))
    last = (ev.groupBy("member", "role_name")
            .agg(F.max(F.struct("seq", "op")).alias("d")))
    return (last.where(F.col("d.op") == "ADD")
            .select("member", "role_name", F.col("d.seq").alias("added_seq")))


def role_nodes_edges(edges: DataFrame) -> DataFrame:
    """Edges whose member is itself a role (appears as some edge's role_name)."""
    roles = edges.select(F.col("role_name").alias("member")).distinct()
    return edges.join(roles, "member", "left_semi")


def _close(edges: DataFrame) -> DataFrame:
    """Shortest-depth reachability (self pairs excluded) over ``member -> role_name`` edges."""
    e = edges.select("member", "role_name").distinct()
    e_b = materialize(e)
    seed = (e.where(F.col("member") != F.col("role_name"))
            .select(F.col("member").alias("principal"), "role_name", F.lit(1).alias("depth")))

    def step(known: DataFrame, frontier: DataFrame, r: int) -> DataFrame:
        nxt = (frontier.select("principal", F.col("role_name").alias("member"))
               .join(e_b, "member")
               .where(F.col("principal") != F.col("role_name"))
               .select("principal", "role_name").distinct())
        new = nxt.join(known.select("principal", "role_name"), ["principal", "role_name"],
                       "left_anti")
        return new.withColumn("depth", F.lit(r + 1))

    return iterate(seed, step)


def role_closure(edges: DataFrame) -> DataFrame:
    """Every (principal, role_name) reachable along one or more live edges, with fewest steps.

    The role-to-role graph is closed first; each member's direct edges are then
    joined to it once.  Self pairs are left out even when a cycle leads back.
    """
    e = edges.select("member", "role_name").distinct()
    roles = _close(role_nodes_edges(e))
    roles_b = roles
    direct = (e.where(F.col("member") != F.col("role_name"))
              .select(F.col("member").alias("principal"), "role_name", F.lit(1).alias("depth")))
    via = (e.select(F.col("member").alias("principal"), F.col("role_name").alias("mid"))
           .join(roles_b.select(F.col("principal").alias("mid"), "role_name",
                                F.col("depth").alias("d")), "mid")
           .where(F.col("principal") != F.col("role_name"))
           .select("principal", "role_name", (F.col("d") + 1).alias("depth")))
    return (direct.unionByName(via).groupBy("principal", "role_name")
            .agg(F.min("depth").cast("int").alias("depth")))


def role_cycles(edges: DataFrame) -> DataFrame:
    """Members on a cycle of live edges, with the shortest cycle length (self-edge = 1)."""
    e = edges.select("member", "role_name").distinct()
    re = role_nodes_edges(e)
    closed = _close(re)
    selfs = re.where(F.col("member") == F.col("role_name")).select("member", F.lit(1).alias("len"))
    back = (re.where(F.col("member") != F.col("role_name"))
            .join(closed.select(F.col("principal").alias("role_name"),
                                F.col("role_name").alias("member"), "depth"),
                  ["member", "role_name"])
            .select("member", (F.col("depth") + 1).alias("len")))
    return (selfs.unionByName(back).groupBy("member")
            .agg(F.min("len").cast("int").alias("cycle_length")))


def current_permissions(perm_events: DataFrame, as_of: int | None = None) -> DataFrame:
    """Live permission entries (state GRANT or DENY) with their deciding seq.

    Per (grantee, action, object_name, column_name) the non-DROP event with the
    largest seq decides, DENY over GRANT over REVOKE at equal seq; REVOKE
    removes the entry.  A DROP of the object clears entries decided before it.
    """
    ev = perm_events
    if as_of is not None:
        ev = ev.where(F.col("seq") <= F.lit(as_of))
    entries = (ev.where(F.col("op").isin("GRANT", "DENY", "REVOKE"))
               .groupBy("grantee", "action", "object_name", "column_name")
               .agg(F.max(F.struct("seq", _priority(F.col("op")).alias("p"), "op")).alias("d"))
               .where(F.col("d.op") != "REVOKE"))
    drops = (ev.where(F.col("op") == "DROP").groupBy("object_name")
             .agg(F.max("seq").alias("drop_seq")))
    return (entries.join(drops, "object_name", "left")
            .where(F.col("drop_seq").isNull() | (F.col("d.seq") >= F.col("drop_seq")))
            .select("grantee", "action", "object_name", "column_name",
                    F.col("d.op").alias("state"), F.col("d.seq").alias("seq")))


def principals(member_events: DataFrame, perm_events: DataFrame) -> DataFrame:
    """Every member, role_name and grantee named in the logs."""
    return (member_events.select(F.col("member").alias("principal"))
            .unionByName(member_events.select(F.col("role_name").alias("principal")))
            .unionByName(perm_events.select(F.col("grantee").alias("principal")))
            .where(F.col("principal").isNotNull()).distinct())


def catalog_columns(object_columns: DataFrame) -> DataFrame:
    """Distinct (object_name, column_name) of the catalog; the database row has NULL column."""
    return object_columns.select("object_name", "column_name").distinct()


def privileges(principal_set: DataFrame, closure: DataFrame, entries: DataFrame,
               object_columns: DataFrame) -> DataFrame:
    """Allowed (principal, action, object_name, column_name) rows.

    A principal holds its own entries and those of every role it reaches.  An
    action is allowed on a catalog column when some entry grants it on that
    column or on the whole object and no entry denies it on either.
    """
    holders = (principal_set.select("principal", F.col("principal").alias("grantee"))
               .unionByName(closure.select("principal", F.col("role_name").alias("grantee"))))
    ent = entries.select("grantee", "action", "object_name", "column_name", "state")
    pe = holders.join(ent, "grantee")
    flags = (pe.groupBy("principal", "action", "object_name", "column_name")
             .agg(F.bool_or(F.col("state") == "GRANT").alias("g"),
                  F.bool_or(F.col("state") == "DENY").alias("d")))
    obj = (flags.where(F.col("column_name").isNull())
           .select("principal", "action", "object_name", F.col("g").alias("og"),
                   F.col("d").alias("od")))
    col = flags.where(F.col("column_name").isNotNull()).select(
        "principal", "action", "object_name", "column_name", F.col("g").alias("cg"),
        F.col("d").alias("cd"))
    cat = catalog_columns(object_columns)
    # Whole-object grants reach every catalog column (and the database's NULL column).
    from_obj = (obj.where(F.col("og") & ~F.col("od")).join(cat, "object_name")
                .select("principal", "action", "object_name", "column_name"))
    from_col = (col.where(F.col("cg") & ~F.col("cd"))
                .join(cat, ["object_name", "column_name"], "left_semi")
                .select("principal", "action", "object_name", "column_name"))
    cand = from_obj.unionByName(from_col).distinct()
    denied_obj = obj.where(F.col("od")).select("principal", "action", "object_name")
    denied_col = col.where(F.col("cd")).select("principal", "action", "object_name", "column_name")
    keys = ["principal", "action", "object_name"]
    return (cand.join(denied_obj, keys, "left_anti")
            .join(denied_col, [*keys, "column_name"], "left_anti"))


def entitlements(member_events: DataFrame, perm_events: DataFrame, object_columns: DataFrame,
                 as_of: int | None = None) -> dict[str, DataFrame]:
    """Live memberships, closure, permissions and privileges after all (or ``as_of``) events."""
    me = member_events.distinct()
    pv = perm_events.distinct()
    edges = current_memberships(me, as_of)
    closure = materialize(role_closure(edges))
    perms = current_permissions(pv, as_of)
    privs = privileges(principals(me, pv), closure, perms, object_columns)
    return {"memberships": edges, "closure": closure, "permissions": perms,
            "privileges": privs}


def _checksums(column: str) -> list[Column]:
    """Two 64-bit checksums of a group's distinct values, which add up before a shuffle."""
    return [F.bit_xor(F.xxhash64(column, F.lit(i))) for i in (0, 1)]


def _role_name(of: str) -> Column:
    return F.concat(F.lit("mined_"), *[F.lower(F.lpad(F.hex(F.col(of)[i]), 16, "0")) for i in (0, 1)])


def mine_roles(entries: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidate roles that reproduce users' direct grants exactly, and who gets which.

    Either the grants held by exactly the same users form a role, or all the
    grants of users who hold exactly the same.  The way that gives fewer roles is
    taken, the first if both give as many.  So there are never more roles than
    distinct grants, nor than distinct sets of grants.  Returns the roles, one row
    per (candidate_role, action, object_name, column_name) with ``members``, the
    number of users who get the role, and the assignments (user_name, candidate_role).

    Users and sets of grants are compared by checksums, so a grant held by every
    user gathers nothing.  A role is named by them, which makes names stable
    across runs.
    """
    grant = ["action", "object_name", "column_name"]
    u = users.select(F.col("user_name").alias("grantee")).distinct()
    direct = materialize(entries.where(F.col("state") == "GRANT").join(u, "grantee", "left_semi")
                         .select("grantee", F.struct(*grant).alias("grant")).distinct())
    by_users = materialize(direct.groupBy("grant").agg(F.count(F.lit(1)).alias("members"), F.array(*_checksums("grantee")).alias("like"))
                           .select(_role_name("like").alias("candidate_role"), "grant", "members"))
    by_sets = materialize(direct.groupBy("grantee").agg(F.array(*_checksums("grant")).alias("like"))
                          .select("grantee", _role_name("like").alias("candidate_role")))
    count = lambda roles: roles.select("candidate_role").distinct().count()
    if count(by_users) <= count(by_sets):
        # Every user of one of a role's grants holds all of them, so one grant finds the role's users.
        one = by_users.groupBy("candidate_role").agg(F.min("grant").alias("grant"))
        roles, given = by_users, direct.join(one, "grant")
    else:
        # Every user of a role holds the same grants, so one user finds them.
        one = by_sets.groupBy("candidate_role").agg(F.min("grantee").alias("grantee"), F.count(F.lit(1)).alias("members"))
        roles, given = direct.join(one, "grantee"), by_sets
    return (roles.select("candidate_role", "grant.*", "members"),
            given.select(F.col("grantee").alias("user_name"), "candidate_role"))


def incompatible_roles(closure: DataFrame, users: DataFrame, conflicts: DataFrame) -> DataFrame:
    """(user_name, role_1, role_2, depth_1, depth_2): users who reach two roles declared incompatible.

    ``conflicts`` names pairs, ``role_a`` and ``role_b``, whose order doesn't
    matter; repeated pairs count once, a role paired with itself is ignored.
    Only memberships in roles of some pair are joined, so a role that everyone
    holds costs nothing unless a pair names it.
    """
    pairs = (conflicts.where(F.col("role_a") != F.col("role_b"))
             .select(F.least("role_a", "role_b").alias("role_1"), F.greatest("role_a", "role_b").alias("role_2")).distinct())
    names = pairs.select(F.explode(F.array("role_1", "role_2")).alias("role_name")).distinct()
    held = (closure.withColumnRenamed("principal", "user_name").join(names, "role_name", "left_semi")
            .join(users.select("user_name").distinct(), "user_name", "left_semi"))
    side = lambda i: held.select("user_name", F.col("role_name").alias(f"role_{i}"), F.col("depth").alias(f"depth_{i}"))
    return (pairs.join(side(1), "role_1").join(side(2), ["user_name", "role_2"])
            .select("user_name", "role_1", "role_2", "depth_1", "depth_2"))


def sole_grants(entries: DataFrame, closure: DataFrame, privs: DataFrame) -> DataFrame:
    """Privileges that rest on exactly one live GRANT entry, with that entry.

    ``privs`` (user_name, action, object_name, column_name) are privileges that
    users hold, so no DENY applies to them. Returns them with the entry's
    ``grantee`` and ``on_column``, NULL if the entry is on the whole object.
    Supporting entries are counted per object and per column, never listed.
    """
    # Malformed events may lack an action; their entries give privileges without one, here named ''.
    privs, entries = (t.withColumn("action", F.coalesce("action", F.lit(""))) for t in (privs, entries))
    users = privs.select("user_name").distinct()
    holders = (users.select("user_name", F.col("user_name").alias("grantee"))
               .unionByName(closure.select(F.col("principal").alias("user_name"), F.col("role_name").alias("grantee"))
                            .join(users, "user_name", "left_semi")))
    key = ["user_name", "action", "object_name"]
    support = (holders.join(entries.where(F.col("state") == "GRANT"), "grantee").groupBy(*key, "column_name")
               .agg(F.count("*").alias("n"), F.min("grantee").alias("by")))
    whole = support.where(F.col("column_name").isNull()).select(*key, F.col("n").alias("n_whole"), F.col("by").alias("by_whole"))
    single = support.where(F.col("column_name").isNotNull())
    both = privs.join(whole, key, "left").join(single, [*key, "column_name"], "left")
    n_whole, n = F.coalesce("n_whole", F.lit(0)), F.coalesce("n", F.lit(0))
    return both.where(n_whole + n == 1).select(
        "user_name", F.nullif("action", F.lit("")).alias("action"), "object_name", "column_name", F.coalesce("by_whole", "by").alias("grantee"),
        F.when(n == 1, F.col("column_name")).alias("on_column"))

"""Entitlement and access-review jobs over the policy logs and the access log."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilwork.operators import authorize as A
from veilwork.operators import dependencies as FD
from veilwork.operators import lineage as L
from veilwork.operators import policy as P
from veilwork.plans.common import employees_now, table
from veilwork.plans.fixpoint import materialize
from veilwork.sources.tables import output_dir, write_table

# The point in the policy log that privilege_diff compares with the end.
MIDPOINT = "2026-07-01 00:00:00"


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (table(spark, data_dir, "member_events"), table(spark, data_dir, "perm_events"),
            table(spark, data_dir, "object_columns"))


def _ent(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    me, pe, oc = _logs(spark, data_dir)
    return P.entitlements(me, pe, oc)


def distinct_requests(access_log: DataFrame) -> DataFrame:
    """One row per request_id (rows sharing a request_id are redeliveries)."""
    return access_log.dropDuplicates(["request_id"])


def current_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live membership edges after all events."""
    return P.current_memberships(table(spark, data_dir, "member_events").distinct())


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every role each principal reaches, with the fewest membership steps."""
    return P.role_closure(current_memberships(spark, data_dir))


def role_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members on a membership cycle, with the shortest cycle length."""
    return P.role_cycles(current_memberships(spark, data_dir))


def current_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live GRANT and DENY entries after all events."""
    return P.current_permissions(table(spark, data_dir, "perm_events").distinct())


def entitlement_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every allowed (principal, action, object, column); writes all four policy tables."""
    ent = _ent(spark, data_dir)
    out = output_dir(spark, "entitlement_snapshot")
    for name in ("memberships", "closure", "permissions"):
        write_table(ent[name], f"{out}/{name}")
    return write_table(ent["privileges"], f"{out}/privileges")


def role_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding each role directly and through inheritance."""
    users = table(spark, data_dir, "logins").select(F.col("user_name").alias("principal")).distinct()
    edges = current_memberships(spark, data_dir)
    closure = P.role_closure(edges)
    total = (closure.join(users, "principal", "left_semi").groupBy("role_name")
             .agg(F.count_distinct("principal").alias("total_users")))
    direct = (edges.withColumnRenamed("member", "principal").join(users, "principal", "left_semi")
              .where(F.col("principal") != F.col("role_name"))
              .groupBy("role_name").agg(F.count_distinct("principal").alias("direct_users")))
    return (total.join(direct, "role_name", "left")
            .select("role_name", F.coalesce("direct_users", F.lit(0)).cast("bigint").alias("direct_users"),
                    F.col("total_users").cast("bigint")))


def resolve_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The database user behind each logged request's login (NULL when unmapped)."""
    req = distinct_requests(table(spark, data_dir, "access_log")).select("request_id", "login")
    logins = table(spark, data_dir, "logins").select("login", "user_name")
    return req.join(logins, "login", "left").select("request_id", "login", "user_name")


def unmapped_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins in the access log with no logins row, with request counts and time range."""
    req = distinct_requests(table(spark, data_dir, "access_log")).select("login", "requested_at")
    logins = table(spark, data_dir, "logins").select("login")
    return (req.join(logins, "login", "left_anti").groupBy("login")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.min("requested_at").alias("first_requested_at"),
                 F.max("requested_at").alias("last_requested_at")))


def dormant_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins that made no logged request, with the number of roles their users reach."""
    logins = table(spark, data_dir, "logins").select("login", "user_name")
    seen = table(spark, data_dir, "access_log").select("login").distinct()
    idle = logins.join(seen, "login", "left_anti")
    roles = (role_closure(spark, data_dir).groupBy("principal")
             .agg(F.count_distinct("role_name").alias("roles"))
             .withColumnRenamed("principal", "user_name"))
    return (idle.join(roles, "user_name", "left")
            .select("login", "user_name", F.coalesce("roles", F.lit(0)).cast("bigint").alias("roles")))


def top_requesters_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five logins with the most requests each day.

    Counts are aggregated per (day, login) first, so the ranking window only
    sees one row per login and day.
    """
    from pyspark.sql import Window

    req = distinct_requests(table(spark, data_dir, "access_log")).select(
        F.to_date("requested_at").alias("day"), "login")
    counts = req.groupBy("day", "login").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("login").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
            .select("day", F.col("rank").cast("int"), "login", "requests"))


def dedupe_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request_id, the earliest received (then smallest text) kept; written out."""
    log = table(spark, data_dir, "access_log")
    cols = log.columns
    best = (log.groupBy("request_id")
            .agg(F.min(F.struct("received_at", "query_text",
                                *[c for c in cols if c not in ("request_id", "received_at", "query_text")]))
                 .alias("b")))
    out = best.select("request_id", *[F.col(f"b.{c}").alias(c) for c in cols if c != "request_id"])
    return write_table(out.select(*cols), output_dir(spark, "dedupe_access_log"))


def validate_policy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid policy events with the first reason; written to a quarantine table."""
    me, pe, oc = _logs(spark, data_dir)
    objs = oc.select("object_name").distinct().withColumn("obj_ok", F.lit(True))
    cols = (oc.where(F.col("column_name").isNotNull()).select("object_name", "column_name").distinct()
            .withColumn("col_ok", F.lit(True)))
    p = pe.distinct().join(objs, "object_name", "left").join(cols, ["object_name", "column_name"], "left")
    is_drop = F.col("op") == "DROP"
    reason = (F.when(~F.col("op").isin(*P.PERM_OPS), "bad_op")
              .when(~is_drop & (F.col("grantee").isNull() | ~F.coalesce(
                  F.col("action").isin(*P.ACTIONS), F.lit(False))), "bad_grant")
              .when(F.col("obj_ok").isNull(), "unknown_object")
              .when(F.col("column_name").isNotNull() & F.col("col_ok").isNull(), "unknown_column"))
    perm_bad = p.select(F.lit("perm_events").alias("source_table"), "seq",
                        F.col("grantee").alias("subject"), F.col("object_name").alias("target"),
                        "action", "column_name", reason.alias("reason"))
    m_reason = (F.when(~F.col("op").isin(*P.MEMBER_OPS), "bad_op")
                .when(F.col("member") == F.col("role_name"), "self_edge"))
    mem_bad = me.distinct().select(F.lit("member_events").alias("source_table"), "seq",
                                   F.col("member").alias("subject"), F.col("role_name").alias("target"),
                                   F.lit(None).cast("string").alias("action"),
                                   F.lit(None).cast("string").alias("column_name"),
                                   m_reason.alias("reason"))
    bad = perm_bad.unionByName(mem_bad).where(F.col("reason").isNotNull())
    return write_table(bad, output_dir(spark, "validate_policy_events"))


def view_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each view column resolved to the base columns it is computed from."""
    return L.view_lineage_closure(table(spark, data_dir, "object_columns"))


def view_exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principals reading a base column through a view without direct access to it."""
    ent = _ent(spark, data_dir)
    lin = L.view_lineage_closure(table(spark, data_dir, "object_columns"))
    return L.view_exposure(ent["privileges"], lin)


def salary_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who may SELECT employees.salary directly or through a view column resolving to it."""
    ent = _ent(spark, data_dir)
    users = table(spark, data_dir, "logins").select(F.col("user_name").alias("principal")).distinct()
    lin = (L.view_lineage_closure(table(spark, data_dir, "object_columns"))
           .where((F.col("base_object") == "employees") & (F.col("base_column") == "salary"))
           .select(F.col("view_name").alias("object_name"), F.col("view_column").alias("column_name"))
           .distinct())
    targets = lin.unionByName(
        spark.createDataFrame([("employees", "salary")], "object_name string, column_name string"))
    sel = (ent["privileges"].where(F.col("action") == "SELECT")
           .join(users, "principal", "left_semi")
           .join(targets, ["object_name", "column_name"]))
    return sel.select(F.col("principal").alias("user_name"), "object_name", "column_name",
                      (F.col("object_name") == "employees").alias("direct")).distinct()


def privilege_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Privileges gained and lost between the middle of the policy log and its end."""
    me, pe, oc = _logs(spark, data_dir)
    early = F.col("logged_at") < F.lit(MIDPOINT).cast("timestamp_ntz")  # the log's times have no zone
    before = P.entitlements(me.where(early), pe.where(early), oc)["privileges"]
    after = P.entitlements(me, pe, oc)["privileges"]
    keys = ["principal", "action", "object_name", "column_name"]
    b = before.select(*[F.col(k).alias(f"b_{k}") for k in keys], F.lit(True).alias("in_before"))
    a = after.select(*[F.col(k).alias(f"a_{k}") for k in keys], F.lit(True).alias("in_after"))
    cond = [F.col(f"b_{k}").eqNullSafe(F.col(f"a_{k}")) for k in keys]
    j = b.join(a, cond, "full_outer")
    return (j.where(F.col("in_before").isNull() | F.col("in_after").isNull())
            .select(*[F.coalesce(F.col(f"b_{k}"), F.col(f"a_{k}")).alias(k) for k in keys],
                    F.when(F.col("in_before").isNull(), "GAINED").otherwise("LOST").alias("change")))


def decided_requests(spark: SparkSession, data_dir: str, log: DataFrame | None = None) -> DataFrame:
    """The distinct requests of the access log (or ``log``) with their user, decision and ``names_unknown``."""
    me, pe, oc = _logs(spark, data_dir)
    logins = table(spark, data_dir, "logins").select("login", "user_name")
    log = table(spark, data_dir, "access_log") if log is None else log
    req = (distinct_requests(log.select("request_id", "login", "action", "object_name", "columns", "requested_at"))
           .join(logins, "login", "left"))
    reach = materialize(A.reach_intervals(A.edge_intervals(me)))
    held = materialize(A.user_entries(logins, reach, A.entry_intervals(pe)))
    return A.decide(A.with_items(req, oc, materialize(L.ownership_checks(oc))), held)


def authorize_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALLOW / DENIED / NO_GRANT per request at its request time; decisions and quarantine written.

    Requests naming unknown objects or columns are also written to a
    quarantine table, still labelled.  Each run writes a fresh folder with one
    row per request_id, so a rerun never duplicates decisions.
    """
    out = output_dir(spark, "authorize_access_log")
    columns = ["request_id", "user_name", "decision"]
    stored = write_table(decided_requests(spark, data_dir).select(*columns, "names_unknown"), out + "/decisions")
    write_table(stored.where("names_unknown").select(*columns), out + "/quarantine")
    return stored.select(*columns)


def allowed_requests(spark: SparkSession, data_dir: str, log: DataFrame) -> DataFrame:
    """(request_id, user_name, object_name, columns, requested_at) of the requests in ``log`` that are allowed."""
    return materialize(decided_requests(spark, data_dir, log).where("decision = 'ALLOW'")
                       .select("request_id", "user_name", "object_name", "columns", "requested_at"))


def user_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_name, action, object_name, column_name): what the users of the logins may do after all events."""
    users = table(spark, data_dir, "logins").select("user_name").distinct()
    held = _ent(spark, data_dir)["privileges"].withColumnRenamed("principal", "user_name")
    return held.join(users, "user_name", "left_semi").select("user_name", "action", "object_name", "column_name")


def denied_requests_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily refused-request counts per user and object."""
    d = decided_requests(spark, data_dir).withColumn("day", F.to_date("requested_at"))
    agg = d.groupBy("day", "user_name", "object_name").agg(
        F.count_if(F.col("decision") == "DENIED").alias("denied"),
        F.count_if(F.col("decision") == "NO_GRANT").alias("no_grant"),
        F.count(F.lit(1)).alias("total"))
    return agg.where((F.col("denied") + F.col("no_grant")) > 0)


def object_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: allowed, denied and no-grant request counts and distinct users."""
    d = decided_requests(spark, data_dir)
    return d.groupBy("object_name").agg(
        F.count_if(F.col("decision") == "ALLOW").alias("allowed"),
        F.count_if(F.col("decision") == "DENIED").alias("denied"),
        F.count_if(F.col("decision") == "NO_GRANT").alias("no_grant"),
        F.count_distinct("user_name").alias("users"))


def approx_distinct_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct users with an allowed SELECT per object."""
    d = decided_requests(spark, data_dir).where(
        (F.col("decision") == "ALLOW") & (F.col("action") == "SELECT"))
    return d.groupBy("object_name").agg(
        F.approx_count_distinct("user_name", 0.01).cast("double").alias("readers_estimate"))


def unused_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' privileges that no logged request of theirs used."""
    ent = _ent(spark, data_dir)
    users = table(spark, data_dir, "logins").select("login", "user_name")
    req = distinct_requests(table(spark, data_dir, "access_log")).join(users, "login")
    oc = table(spark, data_dir, "object_columns")
    used = (A.request_items(req, oc).where(F.col("known"))
            .join(req.select("request_id", "user_name", "action"), "request_id")
            .select("user_name", "action", "object_name", "column_name").distinct())
    privs = (ent["privileges"].withColumnRenamed("principal", "user_name")
             .join(users.select("user_name").distinct(), "user_name", "left_semi"))
    keys = ["user_name", "action", "object_name"]
    cond = [privs[k] == used[k] for k in keys] + [privs["column_name"].eqNullSafe(used["column_name"])]
    return privs.join(used, cond, "left_anti")


def request_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, attrs): lower-cased columns of each distinct SELECT request."""
    log = distinct_requests(table(spark, data_dir, "access_log")).where(F.col("action") == "SELECT")
    return with_attributes(log, table(spark, data_dir, "object_columns")).select("request_id", "attrs")


def with_attributes(requests: DataFrame, object_columns: DataFrame) -> DataFrame:
    """``requests`` with ``attrs``, the lower-cased columns that each reads.

    A NULL or empty list means all catalog columns of the object; an unknown
    object contributes only its listed columns.  Lists are built within their
    row, so requests are not shuffled.
    """
    oc = object_columns.where(F.col("column_name").isNotNull())
    cat = oc.groupBy("object_name").agg(F.collect_set(F.lower("column_name")).alias("catalog"))
    listed = F.transform(F.array_compact("columns"), F.lower)
    attrs = F.when(F.size("columns") > 0, listed).otherwise(F.coalesce("catalog", F.array().cast("array<string>")))
    return requests.join(F.broadcast(cat), "object_name", "left").select(*[requests[c] for c in requests.columns], attrs.alias("attrs"))


def _request_closure(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    sets, mapping = FD.sets_by_signature(request_attributes(spark, data_dir), "request_id")
    return sets, mapping, FD.fd_closure(sets, FD.fd_table(spark))


def fd_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SELECT request's attribute set closed under the dependencies, with rounds."""
    _, mapping, closure = _request_closure(spark, data_dir)
    return (mapping.join(closure, "set_id")
            .select("request_id", "attr", F.col("round").cast("int").alias("round")))


def fd_inference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """REJECT the SELECT requests whose columns let the reader infer bonus."""
    _, mapping, closure = _request_closure(spark, data_dir)
    # A request with an empty attribute set closes to nothing: ALLOW at round 0.
    return (mapping.join(FD.fd_query_decision(closure), "set_id", "left")
            .select("request_id", F.coalesce("decision", F.lit("ALLOW")).alias("decision"),
                    F.coalesce("rounds", F.lit(0)).cast("int").alias("rounds")))


def fd_break_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rejected request, each single attribute or dependency whose removal stops it."""
    sets, mapping, closure = _request_closure(spark, data_dir)
    rejected = FD.fd_query_decision(closure).where(F.col("decision") == "REJECT").select("set_id")
    opts = FD.fd_break_options(sets.join(rejected, "set_id", "left_semi"))
    return mapping.join(opts, "set_id").select("request_id", "option_kind", "option")


def principal_inference_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose readable columns, closed under the dependencies, reveal bonus."""
    ent = _ent(spark, data_dir)
    users = table(spark, data_dir, "logins").select(F.col("user_name").alias("principal")).distinct()
    attrs = (ent["privileges"].where((F.col("action") == "SELECT") & F.col("column_name").isNotNull())
             .join(users, "principal", "left_semi")
             .groupBy(F.col("principal").alias("user_name"))
             .agg(F.collect_set(F.lower("column_name")).alias("attrs")))
    sets, mapping = FD.sets_by_signature(attrs, "user_name")
    closure = FD.fd_closure(sets, FD.fd_table(spark))
    s = FD.closure_summary(closure)
    given = sets.where(F.col("attr") == FD.SENSITIVE_ATTR).select("set_id").distinct()
    hit = s.where(F.col("holds")).join(given, "set_id", "left_anti")
    return mapping.join(hit, "set_id").select(
        "user_name", F.col("sensitive_round").cast("int").alias("rounds"))


def read_as(spark: SparkSession, data_dir: str, principal: str = "svc_reporting",
            columns: list[str] | None = None) -> DataFrame:
    """The current employees restricted to the columns ``principal`` may SELECT.

    With ``columns`` given, every one must be permitted or the read is refused
    with PermissionError; with ``None`` the permitted columns are returned.
    """
    from veilwork.operators.access import read_as as guarded_read

    ent = _ent(spark, data_dir)
    return guarded_read(employees_now(spark, data_dir), "employees", principal, ent["privileges"],
                        columns)


def write_employees_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept INSERT changes whose author held INSERT on employees at change time.

    Accepted rows are appended to a copy of the employee table and refused
    ones written to their own table.
    """
    me, pe, oc = _logs(spark, data_dir)
    ups = (table(spark, data_dir, "employee_updates").dropDuplicates(["update_id"])
           .where(F.col("op") == "INSERT"))
    logins = table(spark, data_dir, "logins").select(F.col("login").alias("changed_by"), "user_name")
    ins = ups.join(logins, "changed_by", "left")
    req = ins.select(F.col("update_id").alias("request_id"), "user_name",
                     F.lit("INSERT").alias("action"), F.col("changed_at").alias("requested_at"),
                     F.lit("employees").alias("object_name"),
                     F.lit(None).cast("array<string>").alias("columns"))
    reach = materialize(A.reach_intervals(A.edge_intervals(me)))
    held = materialize(A.user_entries(req, reach, A.entry_intervals(pe)))
    dec = A.decide(A.with_items(req, oc, materialize(L.ownership_checks(oc))), held)
    outcome = (ins.join(dec.select(F.col("request_id").alias("update_id"), "decision"), "update_id")
               .select("update_id", "emp_id", F.col("user_name").alias("author"),
                       F.when(F.col("decision") == "ALLOW", "ACCEPTED").otherwise("REFUSED")
                       .alias("outcome"), "full_name", "salary", "dept_id", "title",
                       "security_level", "changed_at"))
    out = output_dir(spark, "write_employees_as")
    stored = write_table(outcome, out + "/outcomes")
    write_table(table(spark, data_dir, "employees"), out + "/employees")
    (stored.where(F.col("outcome") == "ACCEPTED")
     .select("emp_id", "full_name", "salary", "dept_id", "title", "security_level",
             F.col("changed_at").alias("loaded_at"))
     .write.mode("append").parquet(out + "/employees"))
    write_table(stored.where(F.col("outcome") == "REFUSED"), out + "/refused")
    return stored.select("update_id", "emp_id", "author", "outcome")


def role_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate roles for users' direct grants after all events; writes the roles and who gets them."""
    perms = materialize(P.current_permissions(table(spark, data_dir, "perm_events").distinct()))
    roles, assignments = P.mine_roles(perms, table(spark, data_dir, "logins"))
    out = output_dir(spark, "role_mining")
    write_table(assignments, out + "/assignments")
    return write_table(roles, out + "/roles")


def stale_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live permission entries that can never apply, for clean-up.

    An entry is stale when its object is absent from the catalog
    ('unknown_object'), its column is not a catalog column of the object
    ('unknown_column'), or its grantee is named by no membership event and no
    login ('unknown_grantee'); the first reason in that order is given.
    """
    me, pe, oc = _logs(spark, data_dir)
    live = P.current_permissions(pe.distinct())
    objs = oc.select("object_name").distinct().withColumn("obj_ok", F.lit(True))
    cols = (oc.where(F.col("column_name").isNotNull()).select("object_name", "column_name")
            .distinct().withColumn("col_ok", F.lit(True)))
    names = (me.select(F.col("member").alias("grantee"))
             .unionByName(me.select(F.col("role_name").alias("grantee")))
             .unionByName(table(spark, data_dir, "logins").select(F.col("user_name").alias("grantee")))
             .distinct().withColumn("who_ok", F.lit(True)))
    j = (live.join(objs, "object_name", "left").join(cols, ["object_name", "column_name"], "left")
         .join(names, "grantee", "left"))
    reason = (F.when(F.col("obj_ok").isNull(), "unknown_object")
              .when(F.col("column_name").isNotNull() & F.col("col_ok").isNull(), "unknown_column")
              .when(F.col("who_ok").isNull(), "unknown_grantee"))
    return (j.select("grantee", "action", "object_name", "column_name", "state", "seq",
                     reason.alias("reason"))
            .where(F.col("reason").isNotNull()))

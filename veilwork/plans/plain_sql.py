"""Plain SQL statements of what some jobs compute, used to cross-check them.

Each statement runs over the tables registered as views under their names
(DuckDB dialect) and returns the same columns as the job of the same name.
Exact averages use integer division of the sum in units of 0.0001, which
truncates toward zero like Spark's ``div``.
"""

# Current employees: distinct valid rows, latest load per emp_id with ties to
# the greatest values (NULL lowest).
CURRENT_EMPLOYEES = """
current_employees AS (
  SELECT emp_id, full_name, salary, dept_id, title, security_level, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY loaded_at DESC NULLS LAST,
      salary DESC NULLS LAST, full_name DESC NULLS LAST, dept_id DESC NULLS LAST,
      title DESC NULLS LAST, security_level DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM employees) d
    WHERE full_name IS NOT NULL AND salary IS NOT NULL AND length(full_name) <= 100
      AND (title IS NULL OR length(title) <= 50)) r
  WHERE rn = 1)
"""


def _avg(total: str, n: str) -> str:
    return (f"CAST(CAST(CAST(({total}) * 10000 AS HUGEINT) // ({n}) AS DECIMAL(38,4)) * 0.0001"
            f" AS DECIMAL(19,4))")


LIVE_EDGES = """
live_edges AS (
  SELECT member, role_name, seq AS added_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY member, role_name ORDER BY seq DESC) AS rn
    FROM (SELECT DISTINCT * FROM member_events) d WHERE op IN ('ADD', 'DROP')) r
  WHERE rn = 1 AND op = 'ADD')
"""

CLOSURE = """
reach(principal, role_name, depth, path) AS (
  SELECT member, role_name, 1, [role_name] FROM live_edges
  UNION
  SELECT r.principal, e.role_name, r.depth + 1, list_append(r.path, e.role_name)
  FROM reach r JOIN live_edges e ON r.role_name = e.member
  WHERE NOT list_contains(r.path, e.role_name)),
closure AS (
  SELECT principal, role_name, CAST(min(depth) AS INTEGER) AS depth FROM reach
  WHERE principal <> role_name GROUP BY principal, role_name)
"""

LIVE_PERMS = """
perm_fold AS (
  SELECT grantee, action, object_name, column_name, op AS state, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY grantee, action, object_name, column_name
      ORDER BY seq DESC, CASE op WHEN 'DENY' THEN 3 WHEN 'GRANT' THEN 2 ELSE 1 END DESC) AS rn
    FROM (SELECT DISTINCT * FROM perm_events) d WHERE op IN ('GRANT', 'DENY', 'REVOKE')) r
  WHERE rn = 1 AND op <> 'REVOKE'),
drops AS (SELECT object_name, max(seq) AS drop_seq FROM perm_events WHERE op = 'DROP'
          GROUP BY object_name),
live_perms AS (
  SELECT p.* FROM perm_fold p LEFT JOIN drops d USING (object_name)
  WHERE d.drop_seq IS NULL OR p.seq >= d.drop_seq)
"""

PRIVILEGES = """
principals AS (
  SELECT member AS principal FROM member_events UNION SELECT role_name FROM member_events
  UNION SELECT grantee FROM perm_events WHERE grantee IS NOT NULL),
holders AS (
  SELECT principal, principal AS grantee FROM principals
  UNION ALL SELECT principal, role_name FROM closure),
cat AS (SELECT DISTINCT object_name, column_name FROM object_columns),
held AS (
  SELECT h.principal, p.action, p.object_name, p.column_name, p.state
  FROM holders h JOIN live_perms p ON h.grantee = p.grantee),
cand AS (
  SELECT DISTINCT h.principal, h.action, c.object_name, c.column_name
  FROM held h JOIN cat c ON h.object_name = c.object_name
   AND (h.column_name IS NULL OR h.column_name = c.column_name)
  WHERE h.state = 'GRANT'),
privileges AS (
  SELECT c.* FROM cand c WHERE NOT EXISTS (
    SELECT 1 FROM held h WHERE h.state = 'DENY' AND h.principal = c.principal
      AND h.action = c.action AND h.object_name = c.object_name
      AND (h.column_name IS NULL OR h.column_name IS NOT DISTINCT FROM c.column_name)))
"""

LINEAGE = """
lin_edges AS (
  SELECT DISTINCT object_name AS v, column_name AS c, source_object AS so, source_column AS sc
  FROM object_columns WHERE object_kind = 'VIEW' AND source_object IS NOT NULL),
kinds AS (SELECT DISTINCT object_name AS o, column_name AS c, object_kind AS kind
          FROM object_columns WHERE column_name IS NOT NULL),
walk(view_name, view_column, node_obj, node_col, levels, path) AS (
  SELECT v, c, so, sc, 1, [(so, sc)] FROM lin_edges
  UNION
  SELECT w.view_name, w.view_column, e.so, e.sc, w.levels + 1, list_append(w.path, (e.so, e.sc))
  FROM walk w JOIN kinds k ON k.o = w.node_obj AND k.c = w.node_col AND k.kind = 'VIEW'
  JOIN lin_edges e ON e.v = w.node_obj AND e.c = w.node_col
  WHERE NOT list_contains(w.path, (e.so, e.sc))),
lineage AS (
  SELECT view_name, view_column, node_obj AS base_object, node_col AS base_column,
         CASE WHEN k.kind = 'TABLE' THEN 'TABLE' END AS base_kind, CAST(min(levels) AS INTEGER) AS levels
  FROM walk LEFT JOIN kinds k ON k.o = node_obj AND k.c = node_col
  WHERE k.kind IS NULL OR k.kind <> 'VIEW'
  GROUP BY view_name, view_column, node_obj, node_col, k.kind)
"""

SELECT_SETS = """
sel AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM access_log
        WHERE action = 'SELECT') WHERE rn = 1),
sets AS (
  SELECT a.request_id, lower(c.column_name) AS attr FROM sel a
  JOIN object_columns c ON c.object_name = a.object_name AND c.column_name IS NOT NULL
  WHERE a.columns IS NULL OR len(a.columns) = 0
  UNION
  SELECT request_id, lower(col) FROM (SELECT request_id, unnest(columns) AS col FROM sel
                                      WHERE len(columns) > 0) WHERE col IS NOT NULL),
flags AS (
  SELECT request_id, bool_or(attr = 'emp_id') AS e, bool_or(attr = 'title') AS t,
         bool_or(attr = 'dept_name') AS d, bool_or(attr = 'grade') AS g, bool_or(attr = 'bonus') AS b
  FROM sets GROUP BY request_id),
rounds AS (
  SELECT request_id, b, rd, rg,
         CASE WHEN b THEN 0 WHEN rd IS NOT NULL AND rg IS NOT NULL THEN greatest(rd, rg) + 1 END AS rb
  FROM (SELECT request_id, b, CASE WHEN d THEN 0 WHEN e THEN 1 END AS rd,
               CASE WHEN g THEN 0 WHEN t THEN 1 END AS rg FROM flags))
"""

CUSTOMER_BALANCE_K_SUPPRESSED_SQL = f"""
WITH g AS (
  SELECT c_nationkey, c_mktsegment, sum(CAST(round(c_acctbal, 2) AS DECIMAL(19,4))) AS total,
         count(c_acctbal) AS n
  FROM customer GROUP BY c_nationkey, c_mktsegment)
SELECT c_nationkey, c_mktsegment,
       CASE WHEN n >= 3 THEN {_avg('total', 'n')} END AS avg_balance,
       CASE WHEN n >= 3 THEN n END AS group_size
FROM g"""

INGEST_EMPLOYEES_SQL = f"WITH {CURRENT_EMPLOYEES} SELECT * FROM current_employees"

K_SUPPRESSED_SALARY_RELEASE_SQL = f"""
WITH {CURRENT_EMPLOYEES}, g AS (
  SELECT dept_id, sum(salary) AS total, count(*) AS n FROM current_employees GROUP BY dept_id)
SELECT dept_id, CASE WHEN n >= 3 THEN {_avg('total', 'n')} END AS safe_avg_salary,
       CASE WHEN n >= 3 THEN n END AS group_size FROM g"""

DEPARTMENT_SALARY_STATS_SQL = f"""
WITH {CURRENT_EMPLOYEES}, g AS (
  SELECT dept_id, sum(salary) AS total, count(*) AS n FROM current_employees GROUP BY dept_id)
SELECT dept_id, CAST(total AS DECIMAL(38,4)) AS total_salary, {_avg('total', 'n')} AS avg_salary,
       n AS group_size FROM g"""

SECURE_EMPLOYEE_VIEW_SQL = f"""
WITH {CURRENT_EMPLOYEES} SELECT emp_id, full_name, dept_id, title, loaded_at FROM current_employees"""

TOP_N_EMPLOYEES_SQL = f"""
WITH {CURRENT_EMPLOYEES} SELECT * FROM current_employees ORDER BY emp_id LIMIT 3"""

CHECK_EMPLOYEE_KEYS_SQL = """
SELECT emp_id, count(*) AS row_count, count(DISTINCT (full_name, salary, dept_id, title,
       security_level, loaded_at)) AS distinct_rows
FROM employees GROUP BY emp_id HAVING count(*) > 1"""

CHECK_EMPLOYEE_COLUMNS_SQL = """
SELECT 'full_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE full_name IS NULL) AS violations FROM employees
UNION ALL SELECT 'salary', 'not_null', count(*) FILTER (WHERE salary IS NULL) FROM employees
UNION ALL SELECT 'full_name', 'max_length', count(*) FILTER (WHERE length(full_name) > 100) FROM employees
UNION ALL SELECT 'title', 'max_length', count(*) FILTER (WHERE length(title) > 50) FROM employees"""

CHECK_LINEITEM_KEYS_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS row_count FROM lineitem
GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1"""

K_ANONYMITY_PROFILE_SQL = f"""
WITH {CURRENT_EMPLOYEES}
SELECT dept_id, title, CAST(floor(salary / 2500) AS BIGINT) AS band, count(*) AS class_size,
       count(*) < 3 AS below_k
FROM current_employees GROUP BY ALL"""

TRACKER_AUDIT_SQL = f"""
WITH {CURRENT_EMPLOYEES}, g AS (
  SELECT dept_id, title, count(*) AS n, sum(salary) AS s FROM current_employees GROUP BY dept_id, title),
t AS (
  SELECT count(*) AS big_n, count(*) FILTER (WHERE security_level = 0) AS t_n,
         count(*) FILTER (WHERE security_level IS DISTINCT FROM 0) AS nt_n FROM current_employees),
ct AS (
  SELECT dept_id, title, count(*) FILTER (WHERE security_level = 0) AS ct_n FROM current_employees
  GROUP BY dept_id, title)
SELECT g.dept_id, g.title, g.n AS recovered_count, CAST(g.s AS DECIMAL(38,4)) AS recovered_sum,
       (t.t_n + g.n - ct.ct_n BETWEEN 3 AND t.big_n - 3) AND (t.nt_n + ct.ct_n BETWEEN 3 AND t.big_n - 3)
       AND (t.t_n BETWEEN 3 AND t.big_n - 3) AND (t.nt_n BETWEEN 3 AND t.big_n - 3) AS passes
FROM g JOIN ct ON g.dept_id IS NOT DISTINCT FROM ct.dept_id AND g.title IS NOT DISTINCT FROM ct.title,
     t
WHERE g.n < 3"""

MAC_READABLE_EMPLOYEES_SQL = f"""
WITH {CURRENT_EMPLOYEES}
SELECT e.emp_id, e.full_name, e.dept_id, e.title, e.security_level
FROM current_employees e JOIN logins l ON l.login = 'svc_reporting'
WHERE e.security_level <= l.clearance"""

COHORT_AGGREGATES_SQL = f"""
WITH {CURRENT_EMPLOYEES}, m AS (
  SELECT DISTINCT query_id, unnest(member_ids) AS emp_id FROM aggregate_queries),
g AS (
  SELECT query_id, dept_id, sum(salary) AS total, count(*) AS n
  FROM m JOIN current_employees USING (emp_id) GROUP BY query_id, dept_id)
SELECT query_id, dept_id, {_avg('total', 'n')} AS avg_salary, n AS group_size FROM g"""

DIFFERENCING_ATTACK_AUDIT_SQL = f"""
WITH {CURRENT_EMPLOYEES}, m AS (
  SELECT DISTINCT query_id, unnest(member_ids) AS emp_id FROM aggregate_queries),
c AS (SELECT m.query_id, m.emp_id, e.salary FROM m JOIN current_employees e USING (emp_id)),
s AS (SELECT query_id, count(*) AS n, sum(salary) AS total FROM c GROUP BY query_id),
sz AS (SELECT query_id, n, {_avg('total', 'n')} AS avg FROM s),
shared AS (
  SELECT b.query_id AS big, sm.query_id AS small, count(*) AS k
  FROM c b JOIN c sm ON b.emp_id = sm.emp_id GROUP BY b.query_id, sm.query_id),
pairs AS (
  SELECT sh.big, sh.small, bs.n AS n_big, bs.avg AS avg_big, ss.avg AS avg_small
  FROM shared sh JOIN sz bs ON bs.query_id = sh.big JOIN sz ss ON ss.query_id = sh.small
  WHERE ss.n = bs.n - 1 AND sh.k = ss.n AND ss.n > 0),
tgt AS (
  SELECT p.*, b.emp_id AS target_emp_id, b.salary AS target_salary
  FROM pairs p JOIN c b ON b.query_id = p.big
  WHERE NOT EXISTS (SELECT 1 FROM c x WHERE x.query_id = p.small AND x.emp_id = b.emp_id))
SELECT big AS big_query_id, small AS small_query_id, target_emp_id, n_big,
       CAST(avg_big * n_big - avg_small * (n_big - 1) AS DECIMAL(38,4)) AS recovered,
       CAST(avg_big * n_big - avg_small * (n_big - 1) - target_salary AS DECIMAL(38,4)) AS error
FROM tgt"""

SENSITIVE_BONUS_VIEW_SQL = f"""
WITH {CURRENT_EMPLOYEES}
SELECT e.emp_id, b.bonus FROM current_employees e JOIN titles t ON e.title = t.title_name
JOIN bonus_map b ON b.dept_id = e.dept_id AND b.grade = t.grade"""

DERIVE_BONUS_BY_INFERENCE_SQL = f"""
WITH {CURRENT_EMPLOYEES}
SELECT e.emp_id, d.dept_name, e.title, t.grade, b.bonus AS derived_bonus
FROM current_employees e JOIN departments d ON d.dept_id = e.dept_id
JOIN titles t ON t.title_name = e.title
JOIN departments d2 ON d2.dept_name = d.dept_name
JOIN bonus_map b ON b.dept_id = d2.dept_id AND b.grade = t.grade"""

FD_VIOLATIONS_SQL = """
SELECT 'title->grade' AS dependency, title_name AS lhs, count(*) AS distinct_rhs
FROM (SELECT DISTINCT title_name, grade FROM titles) GROUP BY title_name HAVING count(*) > 1
UNION ALL
SELECT 'dept_grade->bonus', CAST(dept_id AS VARCHAR) || '|' || grade, count(*)
FROM (SELECT DISTINCT dept_id, grade, bonus FROM bonus_map) GROUP BY dept_id, grade HAVING count(*) > 1
UNION ALL
SELECT 'dept->dept_name', CAST(dept_id AS VARCHAR), count(*)
FROM (SELECT DISTINCT dept_id, dept_name FROM departments) GROUP BY dept_id HAVING count(*) > 1"""

UNMAPPED_EMPLOYEES_SQL = f"""
WITH {CURRENT_EMPLOYEES}
SELECT emp_id, loaded_at FROM current_employees WHERE emp_id NOT IN (SELECT emp_id FROM id_map)"""

RESOLVE_PRINCIPALS_SQL = """
SELECT a.request_id, a.login, l.user_name
FROM (SELECT DISTINCT request_id, login FROM access_log) a LEFT JOIN logins l ON l.login = a.login"""

UNMAPPED_LOGINS_SQL = """
SELECT login, count(*) AS requests, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at
FROM (SELECT DISTINCT request_id, login, requested_at FROM access_log)
WHERE login NOT IN (SELECT login FROM logins) GROUP BY login"""

TOP_REQUESTERS_DAILY_SQL = """
WITH c AS (
  SELECT CAST(requested_at AS DATE) AS day, login, count(*) AS requests
  FROM (SELECT DISTINCT request_id, login, requested_at FROM access_log) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, login ASC) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, login, requests FROM r WHERE rank <= 5"""

CURRENT_MEMBERSHIPS_SQL = f"WITH {LIVE_EDGES} SELECT * FROM live_edges"

ROLE_CLOSURE_SQL = f"WITH RECURSIVE {LIVE_EDGES}, {CLOSURE} SELECT * FROM closure"

CURRENT_PERMISSIONS_SQL = f"WITH {LIVE_PERMS} SELECT * FROM live_perms"

ENTITLEMENT_SNAPSHOT_SQL = f"""
WITH RECURSIVE {LIVE_EDGES}, {CLOSURE}, {LIVE_PERMS}, {PRIVILEGES}
SELECT principal, action, object_name, column_name FROM privileges"""

ROLE_MEMBER_COUNTS_SQL = f"""
WITH RECURSIVE {LIVE_EDGES}, {CLOSURE}, users AS (SELECT DISTINCT user_name FROM logins)
SELECT c.role_name,
  (SELECT count(DISTINCT e.member) FROM live_edges e JOIN users u ON u.user_name = e.member
   WHERE e.role_name = c.role_name AND e.member <> e.role_name) AS direct_users,
  count(DISTINCT c.principal) AS total_users
FROM closure c JOIN users u ON u.user_name = c.principal GROUP BY c.role_name"""

DORMANT_LOGINS_SQL = f"""
WITH RECURSIVE {LIVE_EDGES}, {CLOSURE}
SELECT l.login, l.user_name,
  (SELECT count(DISTINCT role_name) FROM closure c WHERE c.principal = l.user_name) AS roles
FROM logins l WHERE l.login NOT IN (SELECT login FROM access_log)"""

ROLE_CYCLES_SQL = f"""
WITH RECURSIVE {LIVE_EDGES}, {CLOSURE}
SELECT member, CAST(min(len) AS INTEGER) AS cycle_length FROM (
  SELECT member, 1 AS len FROM live_edges WHERE member = role_name
  UNION ALL
  SELECT e.member, c.depth + 1 FROM live_edges e JOIN closure c
    ON c.principal = e.role_name AND c.role_name = e.member WHERE e.member <> e.role_name)
GROUP BY member"""

LINKAGE_ATTACK_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM employees),
once AS (SELECT emp_id FROM d GROUP BY emp_id HAVING count(*) = 1)
SELECT d.emp_id, d.full_name, d.salary FROM d JOIN once USING (emp_id)"""

ID_MAP_INTEGRITY_SQL = """
WITH ids AS (SELECT emp_id, name_public_id AS value FROM id_map
             UNION ALL SELECT emp_id, salary_public_id FROM id_map),
reused AS (SELECT value FROM ids GROUP BY value HAVING count(*) > 1)
SELECT DISTINCT * FROM (
  SELECT 'duplicate_emp_id' AS problem, emp_id, CAST(NULL AS VARCHAR) AS value FROM id_map
  GROUP BY emp_id HAVING count(*) > 1
  UNION ALL SELECT 'reused_id', emp_id, value FROM ids WHERE value IN (SELECT value FROM reused)
  UNION ALL SELECT 'malformed_id', emp_id, value FROM ids WHERE NOT coalesce(regexp_full_match(
    value, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false)
  UNION ALL SELECT 'orphan', emp_id, NULL FROM id_map WHERE emp_id NOT IN (SELECT emp_id FROM employees))"""

VERIFY_UNLINKABLE_SQL = f"""
WITH {CURRENT_EMPLOYEES},
n AS (SELECT m.name_public_id AS id FROM current_employees e JOIN id_map m USING (emp_id)),
s AS (SELECT m.salary_public_id AS id FROM current_employees e JOIN id_map m USING (emp_id))
SELECT (SELECT count(*) FROM n) AS names_rows, (SELECT count(*) FROM s) AS salaries_rows,
       (SELECT count(*) FROM (SELECT id FROM n INTERSECT SELECT id FROM s)) AS matching_ids"""

ANONYMIZE_EMPLOYEES_SQL = f"""
WITH {CURRENT_EMPLOYEES},
g AS (SELECT title_name, min(grade) AS grade FROM titles GROUP BY title_name),
r AS (SELECT e.dept_id, g.grade, CAST(floor(e.salary / 10000) * 10000 AS BIGINT) AS band_low,
             e.security_level FROM current_employees e LEFT JOIN g ON g.title_name = e.title),
c AS (SELECT dept_id, grade, band_low FROM r GROUP BY ALL HAVING count(*) >= 3)
SELECT r.* FROM r JOIN c ON r.dept_id IS NOT DISTINCT FROM c.dept_id
  AND r.grade IS NOT DISTINCT FROM c.grade AND r.band_low IS NOT DISTINCT FROM c.band_low"""

EVENTS_HOURLY_K_SUPPRESSED_SQL = """
WITH g AS (
  SELECT date_trunc('hour', ts) AS hour, event_type, avg(value) AS a,
         count(DISTINCT CASE WHEN value IS NOT NULL THEN user_id END) AS n
  FROM events GROUP BY ALL)
SELECT hour, event_type, CASE WHEN n >= 3 THEN a END AS safe_avg_value,
       CASE WHEN n >= 3 THEN n END AS group_size FROM g"""

APPEND_EMPLOYEE_INSERTS_SQL = """
SELECT * FROM employees
UNION ALL
SELECT emp_id, full_name, salary, dept_id, title, security_level, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY update_id) AS rn FROM employee_updates WHERE op = 'INSERT')
WHERE rn = 1"""

DELETE_EMPLOYEE_ROWS_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS rn
           FROM employee_updates) WHERE rn = 1),
l AS (SELECT emp_id, op FROM (SELECT *, row_number() OVER (PARTITION BY emp_id
        ORDER BY changed_at DESC, update_id DESC) AS k FROM c WHERE op IN ('INSERT', 'DELETE')) WHERE k = 1)
SELECT * FROM employees WHERE emp_id NOT IN (SELECT emp_id FROM l WHERE op = 'DELETE')"""

DEDUPE_ACCESS_LOG_SQL = """
SELECT request_id, login, action, object_name, columns, query_text, client_app, requested_at, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, query_text) AS rn
      FROM access_log) WHERE rn = 1"""

VALIDATE_POLICY_EVENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM perm_events),
pr AS (
  SELECT 'perm_events' AS source_table, seq, grantee AS subject, object_name AS target, action,
         column_name,
    CASE WHEN op NOT IN ('GRANT', 'DENY', 'REVOKE', 'DROP') THEN 'bad_op'
         WHEN op <> 'DROP' AND (grantee IS NULL OR action IS NULL
              OR action NOT IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE', 'CREATE VIEW')) THEN 'bad_grant'
         WHEN NOT EXISTS (SELECT 1 FROM object_columns o WHERE o.object_name = p.object_name) THEN 'unknown_object'
         WHEN column_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM object_columns o
              WHERE o.object_name = p.object_name AND o.column_name = p.column_name) THEN 'unknown_column'
    END AS reason FROM p),
mr AS (
  SELECT 'member_events' AS source_table, seq, member AS subject, role_name AS target,
    CAST(NULL AS VARCHAR) AS action, CAST(NULL AS VARCHAR) AS column_name,
    CASE WHEN op NOT IN ('ADD', 'DROP') THEN 'bad_op' WHEN member = role_name THEN 'self_edge' END AS reason
  FROM (SELECT DISTINCT * FROM member_events))
SELECT * FROM pr WHERE reason IS NOT NULL
UNION ALL SELECT * FROM mr WHERE reason IS NOT NULL"""

VIEW_LINEAGE_CLOSURE_SQL = f"WITH RECURSIVE {LINEAGE} SELECT * FROM lineage"

VIEW_EXPOSURE_REPORT_SQL = f"""
WITH RECURSIVE {LIVE_EDGES}, {CLOSURE}, {LIVE_PERMS}, {PRIVILEGES}, {LINEAGE},
sel_p AS (SELECT principal, object_name, column_name FROM privileges WHERE action = 'SELECT')
SELECT DISTINCT s.principal, l.view_name, l.base_object AS source_object, l.base_column AS source_column
FROM sel_p s JOIN lineage l ON l.view_name = s.object_name AND l.view_column = s.column_name
WHERE l.base_kind = 'TABLE' AND NOT EXISTS (
  SELECT 1 FROM sel_p d WHERE d.principal = s.principal AND d.object_name = l.base_object
    AND d.column_name = l.base_column)"""

SALARY_READERS_SQL = f"""
WITH RECURSIVE {LIVE_EDGES}, {CLOSURE}, {LIVE_PERMS}, {PRIVILEGES}, {LINEAGE},
targets AS (SELECT 'employees' AS o, 'salary' AS c
            UNION SELECT view_name, view_column FROM lineage
            WHERE base_object = 'employees' AND base_column = 'salary')
SELECT DISTINCT p.principal AS user_name, p.object_name, p.column_name, p.object_name = 'employees' AS direct
FROM privileges p JOIN targets t ON t.o = p.object_name AND t.c = p.column_name
WHERE p.action = 'SELECT' AND p.principal IN (SELECT user_name FROM logins)"""

FD_INFERENCE_AUDIT_SQL = f"""
WITH {SELECT_SETS}
SELECT q.request_id, CASE WHEN r.rb IS NOT NULL THEN 'REJECT' ELSE 'ALLOW' END AS decision,
       CAST(greatest(coalesce(r.rd, 0), coalesce(r.rg, 0), coalesce(r.rb, 0)) AS INTEGER) AS rounds
FROM (SELECT request_id FROM sel) q LEFT JOIN rounds r USING (request_id)"""

FD_CLOSURE_SQL = f"""
WITH {SELECT_SETS}
SELECT request_id, attr, 0 AS round FROM sets
UNION ALL SELECT request_id, 'dept_name', 1 FROM rounds WHERE rd = 1
UNION ALL SELECT request_id, 'grade', 1 FROM rounds WHERE rg = 1
UNION ALL SELECT request_id, 'bonus', rb FROM rounds WHERE rb > 0"""

STALE_GRANTS_SQL = f"""
WITH {LIVE_PERMS},
names AS (SELECT member AS n FROM member_events UNION SELECT role_name FROM member_events
          UNION SELECT user_name FROM logins)
SELECT grantee, action, object_name, column_name, state, seq,
  CASE WHEN NOT EXISTS (SELECT 1 FROM object_columns o WHERE o.object_name = p.object_name) THEN 'unknown_object'
       WHEN column_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM object_columns o
            WHERE o.object_name = p.object_name AND o.column_name = p.column_name) THEN 'unknown_column'
       WHEN grantee IS NULL OR grantee NOT IN (SELECT n FROM names) THEN 'unknown_grantee' END AS reason
FROM live_perms p
WHERE NOT EXISTS (SELECT 1 FROM object_columns o WHERE o.object_name = p.object_name)
   OR (column_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM object_columns o
        WHERE o.object_name = p.object_name AND o.column_name = p.column_name))
   OR grantee IS NULL OR grantee NOT IN (SELECT n FROM names)"""

SEPARATION_OF_DUTY_SQL = f"""WITH RECURSIVE {LIVE_EDGES}, {CLOSURE},
pairs AS (SELECT DISTINCT least(role_a, role_b) AS role_1, greatest(role_a, role_b) AS role_2 FROM role_conflicts
          WHERE role_a <> role_b),
users AS (SELECT DISTINCT user_name FROM logins)
SELECT user_name, role_1, role_2, a.depth AS depth_1, b.depth AS depth_2
FROM pairs JOIN closure a ON a.role_name = role_1 JOIN closure b ON b.role_name = role_2 AND b.principal = a.principal
JOIN users ON user_name = a.principal"""

REVOCATION_IMPACT_SQL = f"""WITH RECURSIVE {LIVE_EDGES}, {CLOSURE}, {LIVE_PERMS}, {PRIVILEGES},
users AS (SELECT DISTINCT user_name FROM logins),
grants AS (SELECT * FROM live_perms WHERE state = 'GRANT'),
lost AS (
  SELECT p.principal, p.action, p.object_name, p.column_name, min(g.grantee) AS grantee, min(g.column_name) AS on_column
  FROM privileges p JOIN users ON user_name = p.principal JOIN holders h ON h.principal = p.principal
  JOIN grants g ON g.grantee = h.grantee AND g.action IS NOT DISTINCT FROM p.action AND g.object_name = p.object_name
   AND (g.column_name IS NULL OR g.column_name = p.column_name)
  GROUP BY ALL HAVING count(*) = 1),
requests AS (SELECT DISTINCT ON (request_id) request_id, user_name, action, object_name, columns
             FROM access_log JOIN logins USING (login)),
relied AS (
  SELECT DISTINCT l.grantee, l.action, l.object_name, l.on_column, r.request_id
  FROM lost l JOIN requests r ON r.user_name = l.principal AND r.action = l.action AND r.object_name = l.object_name
  WHERE coalesce(len(r.columns), 0) = 0 OR list_contains(list_transform(r.columns, lambda c: lower(c)), lower(l.column_name)))
SELECT g.grantee, g.action, g.object_name, g.column_name,
  (SELECT count(DISTINCT principal) FROM lost l WHERE (l.grantee, l.object_name) = (g.grantee, g.object_name)
    AND l.action IS NOT DISTINCT FROM g.action
    AND l.on_column IS NOT DISTINCT FROM g.column_name) AS lost_users,
  (SELECT count(*) FROM lost l WHERE (l.grantee, l.object_name) = (g.grantee, g.object_name)
    AND l.action IS NOT DISTINCT FROM g.action
    AND l.on_column IS NOT DISTINCT FROM g.column_name) AS lost_privileges,
  (SELECT count(*) FROM relied l WHERE (l.grantee, l.action, l.object_name) = (g.grantee, g.action, g.object_name)
    AND l.on_column IS NOT DISTINCT FROM g.column_name) AS blocked_requests
FROM grants g"""

QUERIES: dict[str, str] = {
    "stale_grants": STALE_GRANTS_SQL,
    "customer_balance_k_suppressed": CUSTOMER_BALANCE_K_SUPPRESSED_SQL,
    "ingest_employees": INGEST_EMPLOYEES_SQL,
    "k_suppressed_salary_release": K_SUPPRESSED_SALARY_RELEASE_SQL,
    "department_salary_stats": DEPARTMENT_SALARY_STATS_SQL,
    "secure_employee_view": SECURE_EMPLOYEE_VIEW_SQL,
    "top_n_employees": TOP_N_EMPLOYEES_SQL,
    "check_employee_keys": CHECK_EMPLOYEE_KEYS_SQL,
    "check_employee_columns": CHECK_EMPLOYEE_COLUMNS_SQL,
    "check_lineitem_keys": CHECK_LINEITEM_KEYS_SQL,
    "k_anonymity_profile": K_ANONYMITY_PROFILE_SQL,
    "tracker_audit": TRACKER_AUDIT_SQL,
    "mac_readable_employees": MAC_READABLE_EMPLOYEES_SQL,
    "cohort_aggregates": COHORT_AGGREGATES_SQL,
    "differencing_attack_audit": DIFFERENCING_ATTACK_AUDIT_SQL,
    "sensitive_bonus_view": SENSITIVE_BONUS_VIEW_SQL,
    "derive_bonus_by_inference": DERIVE_BONUS_BY_INFERENCE_SQL,
    "fd_violations": FD_VIOLATIONS_SQL,
    "resolve_principals": RESOLVE_PRINCIPALS_SQL,
    "unmapped_logins": UNMAPPED_LOGINS_SQL,
    "top_requesters_daily": TOP_REQUESTERS_DAILY_SQL,
    "current_memberships": CURRENT_MEMBERSHIPS_SQL,
    "role_closure": ROLE_CLOSURE_SQL,
    "current_permissions": CURRENT_PERMISSIONS_SQL,
    "entitlement_snapshot": ENTITLEMENT_SNAPSHOT_SQL,
    "role_member_counts": ROLE_MEMBER_COUNTS_SQL,
    "dormant_logins": DORMANT_LOGINS_SQL,
    "role_cycles": ROLE_CYCLES_SQL,
    "anonymize_employees": ANONYMIZE_EMPLOYEES_SQL,
    "events_hourly_k_suppressed": EVENTS_HOURLY_K_SUPPRESSED_SQL,
    "append_employee_inserts": APPEND_EMPLOYEE_INSERTS_SQL,
    "delete_employee_rows": DELETE_EMPLOYEE_ROWS_SQL,
    "dedupe_access_log": DEDUPE_ACCESS_LOG_SQL,
    "validate_policy_events": VALIDATE_POLICY_EVENTS_SQL,
    "view_lineage_closure": VIEW_LINEAGE_CLOSURE_SQL,
    "view_exposure_report": VIEW_EXPOSURE_REPORT_SQL,
    "salary_readers": SALARY_READERS_SQL,
    "fd_inference_audit": FD_INFERENCE_AUDIT_SQL,
    "fd_closure": FD_CLOSURE_SQL,
}

"""Reference SQL (DuckDB dialect) stating what each query returns.

These statements are the test oracle for the Spark jobs: they run over the
same Parquet tables registered as views under their table names.  They use
the most direct formulation -- ranking windows, range joins -- rather than
the scalable plans of the Spark code, so the two are independent.
Shared fragments are composed into one full statement per query.
"""

# Product codes excluded from reporting, as an SQL list.
EXCLUDED_LIST = ("1205, 1206, 1207, 1210, 1223, 1224, 1237, 1238, 1239, 1240, "
                 "1241, 1242, 1244, 1248, 1258, 1269, 1288, 1289, 1291")


def state_order_sql(a: str = "") -> str:
    """The state order as an SQL ORDER BY list; ``a`` is a table alias prefix such as ``"s."``."""
    return (f"{a}valid_from DESC NULLS LAST, {a}valid_to DESC NULLS FIRST, {a}principal DESC NULLS LAST, "
            f"{a}dpd DESC NULLS LAST, {a}principal_dpd DESC NULLS LAST, {a}interest DESC NULLS LAST")


STATE_ORDER_SQL = state_order_sql()

ELIGIBLE_CTE = f"""
eligible AS (
  SELECT * FROM loans WHERE product_id IS NOT NULL AND product_id NOT IN ({EXCLUDED_LIST})
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_key
                                    ORDER BY disbursed_on ASC NULLS LAST, loan_key) AS INTEGER) AS seq
  FROM eligible
),
status AS (
  SELECT *, CASE WHEN seq = 1 THEN 'new' ELSE 'repeat' END AS client_status FROM ranked
)"""

PERIOD = "BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'"


def month_ends_cte(first: str = "2025-07-01", last: str = "2026-06-01") -> str:
    return f"""
month_ends AS (
  SELECT CAST(last_day(d) AS DATE) AS e
  FROM generate_series(TIMESTAMP '{first}', TIMESTAMP '{last}', INTERVAL 1 MONTH) t(d)
)"""


def book_cte(name: str = "book", first: str = "2025-07-01") -> str:
    return f"""
{name}_month_ends AS (
  SELECT CAST(last_day(d) AS DATE) AS e
  FROM generate_series(TIMESTAMP '{first}', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) t(d)
),
{name}_points AS (
  SELECT s.*, m.e AS snapshot_date,
         row_number() OVER (PARTITION BY s.loan_key, m.e ORDER BY {state_order_sql('s.')}) AS rn
  FROM loan_states s JOIN {name}_month_ends m
    ON (s.valid_from IS NULL OR s.valid_from <= m.e) AND (s.valid_to IS NULL OR m.e < s.valid_to)
),
{name} AS (
  SELECT l.loan_key, l.loan_id, p.snapshot_date, p.valid_from, p.valid_to, p.principal, p.interest,
         p.dpd, p.principal_dpd
  FROM {name}_points p JOIN eligible l ON l.loan_key = p.loan_key
  WHERE p.rn = 1
)"""


DISBURSEMENTS = f"""
WITH {ELIGIBLE_CTE}
SELECT customer_id, loan_id, product_id, amount, term_months, disbursed_on,
       coalesce(closed_on = disbursed_on, false) AS closed_same_day, client_status,
       originating_officer, branch_id, office_id
FROM status WHERE disbursed_on {PERIOD}
"""

ELIGIBLE_LOANS = f"""
SELECT * FROM loans WHERE product_id IS NOT NULL AND product_id NOT IN ({EXCLUDED_LIST})
"""

LOAN_SEQUENCE = f"""
WITH {ELIGIBLE_CTE}
SELECT loan_key, loan_id, customer_key, disbursed_on, seq AS sequence, client_status FROM status
"""

MONTH_END_BOOK = f"""
WITH {ELIGIBLE_CTE}, {book_cte()}
SELECT * FROM book
"""

PORTFOLIO_SNAPSHOTS = f"""
WITH {ELIGIBLE_CTE},
starts AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY loan_key, valid_from ORDER BY {STATE_ORDER_SQL}) AS rn
    FROM loan_states s WHERE valid_from {PERIOD}) WHERE rn = 1
),
officer AS (
  SELECT * FROM (
    SELECT st.loan_key, st.valid_from, a.user_key, a.officer_type_id,
           row_number() OVER (PARTITION BY st.loan_key, st.valid_from
                              ORDER BY a.start_date DESC, a.user_key ASC, a.officer_type_id ASC NULLS LAST) AS rn
    FROM starts st JOIN officer_assignments a
      ON a.loan_key = st.loan_key AND a.start_date <= st.valid_from
     AND (a.end_date IS NULL OR st.valid_from <= a.end_date)) WHERE rn = 1
)
SELECT l.customer_id, l.loan_id, l.product_id, st.valid_from AS snapshot_date, st.principal,
       st.interest, st.dpd, l.client_status,
       CASE WHEN st.dpd > 0 AND st.principal = l.amount THEN 'none_repaid'
            WHEN st.dpd > 0 AND st.principal <> l.amount THEN 'some_repaid'
            ELSE 'not_overdue' END AS repayment_status,
       u.full_name AS officer_name,
       CASE WHEN o.user_key IS NULL THEN NULL WHEN o.officer_type_id = 5 THEN 'lawyer'
            WHEN o.officer_type_id = 6 THEN 'collector' ELSE 'credit_officer' END AS officer_role,
       l.branch_id, l.office_id
FROM starts st JOIN status l ON l.loan_key = st.loan_key
LEFT JOIN officer o ON o.loan_key = st.loan_key AND o.valid_from = st.valid_from
LEFT JOIN users u ON u.user_key = o.user_key
"""

LOAN_RESERVES = f"""
WITH {ELIGIBLE_CTE}
SELECT l.customer_id, r.loan_id, l.product_id, l.disbursed_on, r.reserve_type_name,
       CASE WHEN r.reserve_type_id IN (4, 5, 6) THEN 'classified' ELSE 'unclassified' END AS reserve_category,
       r.principal_reserve, r.interest_reserve, r.reserve_reason, r.reserve_date, l.client_status,
       l.branch_id, l.office_id
FROM reserves r JOIN status l ON l.loan_key = r.loan_key
WHERE r.reserve_date {PERIOD}
"""

FIRST_DUE_DATE = """
SELECT loan_key, min(pay_date) AS first_due_date, count(DISTINCT pay_date) AS instalments
FROM payment_schedule WHERE pay_date IS NOT NULL GROUP BY loan_key
"""

_FPD_BASE = f"""
WITH {ELIGIBLE_CTE},
due AS (SELECT loan_key, min(pay_date) AS first_due_date FROM payment_schedule
        WHERE pay_date IS NOT NULL GROUP BY loan_key),
base AS (SELECT l.*, d.first_due_date FROM status l JOIN due d ON d.loan_key = l.loan_key
         WHERE l.disbursed_on {PERIOD})
"""


def _fpd_flag(days: int) -> str:
    return (f"EXISTS (SELECT 1 FROM loan_states s WHERE s.loan_key = b.loan_key AND s.dpd > 0 "
            f"AND s.valid_from BETWEEN b.first_due_date + INTERVAL 1 DAY "
            f"AND b.first_due_date + INTERVAL {days} DAY)")


FIRST_PAYMENT_DEFAULT = _FPD_BASE + f"""
SELECT customer_id, loan_id, product_id, disbursed_on, branch_id, office_id, first_due_date,
       {_fpd_flag(15)} AS is_fpd, client_status
FROM base b
"""

FIRST_PAYMENT_DEFAULT_BANDS = _FPD_BASE + f"""
SELECT loan_id, first_due_date, {_fpd_flag(15)} AS default_15, {_fpd_flag(30)} AS default_30,
       {_fpd_flag(60)} AS default_60
FROM base b
"""

EXPAND_MONTHS = f"""
WITH {ELIGIBLE_CTE}, {month_ends_cte()}
SELECT l.loan_id, CAST(date_trunc('month', l.disbursed_on) AS DATE) AS cohort_month, m.e AS snapshot_date,
       CAST(12 * (year(m.e) - year(l.disbursed_on)) + month(m.e) - month(l.disbursed_on) AS INTEGER) AS mob
FROM eligible l JOIN month_ends m ON m.e >= l.disbursed_on
WHERE l.disbursed_on {PERIOD}
"""

VINTAGE = f"""
WITH {ELIGIBLE_CTE}, {month_ends_cte()},
grid AS (
  SELECT l.*, m.e AS snapshot_date FROM status l JOIN month_ends m ON m.e >= l.disbursed_on
  WHERE l.disbursed_on {PERIOD}
),
cand AS (
  SELECT * FROM (
    SELECT g.loan_key, g.snapshot_date, s.principal, s.dpd,
           row_number() OVER (PARTITION BY g.loan_key, g.snapshot_date
                              ORDER BY s.valid_from DESC NULLS LAST, s.valid_to DESC NULLS FIRST,
                                       s.principal DESC NULLS LAST, s.dpd DESC NULLS LAST,
                                       s.principal_dpd DESC NULLS LAST, s.interest DESC NULLS LAST) AS rn
    FROM grid g JOIN loan_states s ON s.loan_key = g.loan_key AND s.valid_from IS NOT NULL
     AND s.valid_from >= g.disbursed_on AND s.valid_from <= g.snapshot_date
     AND (s.valid_to IS NULL OR s.valid_to > g.snapshot_date)) WHERE rn = 1
)
SELECT g.customer_id, g.loan_id, g.product_id, g.disbursed_on,
       CAST(date_trunc('month', g.disbursed_on) AS DATE) AS cohort_month, g.amount, g.snapshot_date,
       CAST(12 * (year(g.snapshot_date) - year(g.disbursed_on)) + month(g.snapshot_date)
            - month(g.disbursed_on) AS INTEGER) AS mob,
       c.principal, c.dpd,
       CAST(CASE WHEN c.dpd > 0 THEN c.principal ELSE 0 END AS DECIMAL(18,2)) AS overdue_principal,
       g.client_status, g.branch_id, g.office_id
FROM grid g LEFT JOIN cand c ON c.loan_key = g.loan_key AND c.snapshot_date = g.snapshot_date
"""

_BUCKET_SQL = """CASE WHEN {c} = 0 THEN '0' WHEN {c} BETWEEN 1 AND 30 THEN '1-30'
                      WHEN {c} BETWEEN 31 AND 60 THEN '31-60' WHEN {c} BETWEEN 61 AND 90 THEN '61-90'
                      ELSE '90+' END"""

ROLL_RATE_CTE = f"""
rr_month_ends AS (
  SELECT CAST(last_day(d) AS DATE) AS e
  FROM generate_series(TIMESTAMP '2025-06-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) t(d)
),
rr_points AS (
  SELECT s.*, m.e AS snapshot_date,
         row_number() OVER (PARTITION BY s.loan_key, m.e
                            ORDER BY s.valid_from DESC NULLS LAST, s.valid_to DESC NULLS FIRST,
                                     s.principal DESC NULLS LAST, s.dpd DESC NULLS LAST,
                                     s.principal_dpd DESC NULLS LAST, s.interest DESC NULLS LAST) AS rn
  FROM loan_states s JOIN rr_month_ends m
    ON (s.valid_from IS NULL OR s.valid_from <= m.e) AND (s.valid_to IS NULL OR m.e < s.valid_to)
),
rr_chosen AS (
  SELECT loan_key, loan_id, snapshot_date, principal, {_BUCKET_SQL.format(c='principal_dpd')} AS bucket
  FROM rr_points WHERE rn = 1
),
roll_rate AS (
  SELECT c.loan_id, l.product_id, p.bucket AS previous_bucket, c.bucket AS current_bucket, c.principal,
         c.snapshot_date, l.branch_id, l.office_id, l.client_status
  FROM rr_chosen c
  JOIN rr_chosen p ON p.loan_key = c.loan_key AND p.snapshot_date = last_day(c.snapshot_date - INTERVAL 1 MONTH)
  JOIN status l ON l.loan_key = c.loan_key
)"""

ROLL_RATE = f"""
WITH {ELIGIBLE_CTE}, {ROLL_RATE_CTE}
SELECT * FROM roll_rate
"""

DAILY_BOOK = f"""
WITH {ELIGIBLE_CTE},
days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-06-30',
                                                          INTERVAL 1 DAY) t(d)),
pts AS (
  SELECT s.*, days.d AS snapshot_date,
         row_number() OVER (PARTITION BY s.loan_key, days.d
                            ORDER BY s.valid_from DESC NULLS LAST, s.valid_to DESC NULLS FIRST,
                                     s.principal DESC NULLS LAST, s.dpd DESC NULLS LAST,
                                     s.principal_dpd DESC NULLS LAST, s.interest DESC NULLS LAST) AS rn
  FROM loan_states s JOIN days
    ON (s.valid_from IS NULL OR s.valid_from <= days.d) AND (s.valid_to IS NULL OR days.d < s.valid_to)
)
SELECT l.loan_id, p.snapshot_date, l.branch_id, p.principal, p.interest, p.dpd, p.principal_dpd
FROM pts p JOIN eligible l ON l.loan_key = p.loan_key WHERE p.rn = 1
"""


def _book_with(columns: str, first: str = "2025-07-01") -> str:
    """The month-end book joined to columns of the loan master (``l.``-prefixed)."""
    return f"""
WITH {ELIGIBLE_CTE}, {book_cte(first=first)},
bk AS (SELECT b.*, {columns} FROM book b JOIN status l ON l.loan_key = b.loan_key)
"""


PORTFOLIO_VOLUME = _book_with("l.branch_id") + """
SELECT snapshot_date, branch_id, CAST(sum(principal) AS DECIMAL(28,2)) AS volume, count(*) AS loans
FROM bk GROUP BY snapshot_date, branch_id
"""

LOAN_COUNT = _book_with("l.branch_id, l.client_status") + """
SELECT snapshot_date, branch_id, client_status, count(*) FILTER (WHERE principal > 0) AS active_loans
FROM bk GROUP BY snapshot_date, branch_id, client_status
"""

_PAR_SELECT = """
SELECT snapshot_date, branch_id, CAST(sum(principal) AS DECIMAL(28,2)) AS volume,
       CAST(coalesce(sum(CASE WHEN dpd >= 1 THEN principal END), 0) AS DECIMAL(28,2)) AS par1_principal,
       CAST(coalesce(sum(CASE WHEN dpd > 30 THEN principal END), 0) AS DECIMAL(28,2)) AS par30_principal,
       CAST(coalesce(sum(CASE WHEN dpd > 90 THEN principal END), 0) AS DECIMAL(28,2)) AS par90_principal
FROM bk GROUP BY snapshot_date, branch_id
"""


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


PORTFOLIO_AT_RISK = _book_with("l.branch_id") + f"""
, par AS ({_PAR_SELECT})
SELECT *, {_ratio('par1_principal', 'volume')} AS par1_share, {_ratio('par30_principal', 'volume')} AS par30_share,
       {_ratio('par90_principal', 'volume')} AS par90_share
FROM par
"""

PAR30_BRANCH_PIVOT = _book_with("l.branch_id") + f"""
, par AS ({_PAR_SELECT}),
s AS (SELECT branch_id, snapshot_date, {_ratio('par30_principal', 'volume')} AS v FROM par)
SELECT branch_id,
""" + ",\n".join(
    f"  max(CASE WHEN snapshot_date = last_day(DATE '{y}-{m:02d}-01') THEN v END) AS m_{y}_{m:02d}"
    for y, m in [(2025, 7), (2025, 8), (2025, 9), (2025, 10), (2025, 11), (2025, 12),
                 (2026, 1), (2026, 2), (2026, 3), (2026, 4), (2026, 5), (2026, 6)]) + """
FROM s GROUP BY branch_id
"""

DPD_BUCKET_DISTRIBUTION = _book_with("1 AS one") + f"""
SELECT snapshot_date, {_BUCKET_SQL.format(c='principal_dpd')} AS bucket, count(*) AS loans,
       CAST(sum(principal) AS DECIMAL(28,2)) AS principal
FROM bk GROUP BY ALL
"""

CUSTOMER_EXPOSURE = _book_with("l.customer_key") + """
SELECT snapshot_date, customer_key, count(*) AS loans, count(*) FILTER (WHERE principal > 0) AS live_loans,
       CAST(sum(principal) AS DECIMAL(28,2)) AS principal, max(dpd) AS max_dpd,
       coalesce(bool_or(dpd > 0), false) AS in_arrears
FROM bk WHERE customer_key IS NOT NULL GROUP BY snapshot_date, customer_key
"""

TOP_CUSTOMER_CONCENTRATION = _book_with("l.customer_key") + f"""
, tot AS (SELECT snapshot_date, sum(principal) AS total FROM bk GROUP BY snapshot_date),
ex AS (SELECT snapshot_date, customer_key, CAST(sum(principal) AS DECIMAL(28,2)) AS principal
       FROM bk WHERE customer_key IS NOT NULL GROUP BY ALL HAVING sum(principal) IS NOT NULL),
rk AS (SELECT e.*, CAST(row_number() OVER (PARTITION BY e.snapshot_date ORDER BY e.principal DESC, e.customer_key) AS INTEGER) AS rank,
              {_ratio('e.principal', 't.total')} AS share
       FROM ex e JOIN tot t USING (snapshot_date))
SELECT snapshot_date, rank, customer_key, principal, share,
       sum(share) OVER (PARTITION BY snapshot_date ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cumulative_share
FROM rk WHERE rank <= 20
"""

OFFICE_PAR_TOP10 = _book_with("l.branch_id, l.office_id") + f"""
, o AS (SELECT snapshot_date, branch_id, office_id, CAST(sum(principal) AS DECIMAL(28,2)) AS volume,
               coalesce(sum(CASE WHEN dpd > 30 THEN principal END), 0) AS par30
        FROM bk WHERE office_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, {_ratio('par30', 'volume')} AS par30_share FROM o WHERE volume <> 0),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date
                 ORDER BY par30_share DESC, volume DESC, branch_id, office_id) AS INTEGER) AS rank FROM r)
SELECT snapshot_date, rank, branch_id, office_id, volume, par30_share FROM k WHERE rank <= 10
"""

PRODUCT_PERFORMANCE = _book_with("l.product_id") + f"""
, stock AS (SELECT snapshot_date AS month_end, product_id, sum(principal) AS vol,
                   count(*) FILTER (WHERE principal > 0) AS live,
                   sum(CASE WHEN dpd > 30 THEN principal END) AS par30
            FROM bk GROUP BY ALL),
flow AS (SELECT CAST(last_day(disbursed_on) AS DATE) AS month_end, product_id, count(*) AS n, sum(amount) AS amt
         FROM status WHERE disbursed_on {PERIOD} GROUP BY ALL),
j AS (SELECT coalesce(s.month_end, f.month_end) AS month_end, coalesce(s.product_id, f.product_id) AS product_id,
             CAST(coalesce(s.vol, 0) AS DECIMAL(28,2)) AS volume, coalesce(s.live, 0) AS live_loans,
             coalesce(s.par30, 0) AS par30, coalesce(f.n, 0) AS disbursed_loans,
             CAST(coalesce(f.amt, 0) AS DECIMAL(28,2)) AS disbursed_amount
      FROM stock s FULL JOIN flow f ON s.month_end = f.month_end AND s.product_id = f.product_id)
SELECT month_end, product_id, volume, live_loans, {_ratio('par30', 'volume')} AS par30_share,
       disbursed_loans, disbursed_amount FROM j
"""

_OFFICER_AT_END = """
, asg AS (
  SELECT * FROM (
    SELECT b.loan_key, b.snapshot_date, a.user_key, a.officer_type_id,
           row_number() OVER (PARTITION BY b.loan_key, b.snapshot_date
                              ORDER BY a.start_date DESC, a.user_key, a.officer_type_id NULLS LAST) AS rn
    FROM bk b JOIN officer_assignments a ON a.loan_key = b.loan_key AND a.start_date <= b.snapshot_date
     AND (a.end_date IS NULL OR b.snapshot_date <= a.end_date)) WHERE rn = 1
),
bo AS (SELECT b.*, a.user_key, a.officer_type_id FROM bk b LEFT JOIN asg a
       ON a.loan_key = b.loan_key AND a.snapshot_date = b.snapshot_date)
"""

_ROLE = ("CASE WHEN officer_type_id = 5 THEN 'lawyer' WHEN officer_type_id = 6 THEN 'collector' "
         "ELSE 'credit_officer' END")

OFFICER_PORTFOLIO_QUALITY = _book_with("1 AS one") + _OFFICER_AT_END + f"""
, g AS (SELECT snapshot_date, user_key, CASE WHEN user_key IS NULL THEN NULL ELSE {_ROLE} END AS officer_role,
               count(*) AS loans, CAST(coalesce(sum(principal), 0) AS DECIMAL(28,2)) AS volume,
               CAST(coalesce(sum(CASE WHEN dpd > 30 THEN principal END), 0) AS DECIMAL(28,2)) AS par30_principal
        FROM bo GROUP BY ALL)
SELECT g.snapshot_date, g.user_key, g.officer_role, u.full_name AS officer_name, g.loans, g.volume,
       g.par30_principal, {_ratio('g.par30_principal', 'g.volume')} AS par30_share
FROM g LEFT JOIN users u ON u.user_key = g.user_key
"""

COLLECTION_WORKLOAD = _book_with("1 AS one") + _OFFICER_AT_END + f"""
SELECT snapshot_date, CASE WHEN user_key IS NULL THEN 'unassigned' ELSE {_ROLE} END AS role,
       count(*) AS loans, CAST(coalesce(sum(principal), 0) AS DECIMAL(28,2)) AS overdue_principal,
       count(*) FILTER (WHERE dpd > 90) AS over_90, avg(CAST(dpd AS DOUBLE)) AS mean_dpd
FROM bo WHERE dpd > 0 GROUP BY ALL
"""

DISBURSEMENT_SUMMARY = f"""
WITH {ELIGIBLE_CTE}
SELECT CAST(date_trunc('month', disbursed_on) AS DATE) AS disbursement_month, client_status, product_id,
       count(*) AS loans, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       count(*) FILTER (WHERE coalesce(closed_on = disbursed_on, false)) AS closed_same_day_loans,
       avg(CAST(term_months AS DOUBLE)) AS average_term
FROM status WHERE disbursed_on {PERIOD} GROUP BY ALL
"""

FPD_RATE = f"""
WITH fpd AS ({FIRST_PAYMENT_DEFAULT})
SELECT CAST(date_trunc('month', disbursed_on) AS DATE) AS cohort_month, client_status, count(*) AS loans,
       count(*) FILTER (WHERE is_fpd) AS fpd_loans,
       CAST(count(*) FILTER (WHERE is_fpd) AS DOUBLE) / count(*) AS fpd_rate
FROM fpd GROUP BY ALL
"""

RESERVE_SUMMARY = f"""
WITH {ELIGIBLE_CTE},
r AS (SELECT r.*, CASE WHEN r.reserve_type_id IN (4, 5, 6) THEN 'classified' ELSE 'unclassified' END AS reserve_category
      FROM reserves r JOIN eligible l ON l.loan_key = r.loan_key WHERE r.reserve_date {PERIOD}),
g AS (
  SELECT reserve_date, reserve_category, reserve_type_id, GROUPING(reserve_date, reserve_category, reserve_type_id) AS gid,
         count(*) AS records, count(DISTINCT loan_id) AS loans,
         CAST(sum(principal_reserve) AS DECIMAL(28,2)) AS principal_reserve,
         CAST(sum(interest_reserve) AS DECIMAL(28,2)) AS interest_reserve
  FROM r GROUP BY ROLLUP (reserve_date, reserve_category, reserve_type_id))
SELECT reserve_date, CASE gid WHEN 0 THEN 'type' WHEN 1 THEN 'category' ELSE 'date' END AS level,
       reserve_category, reserve_type_id, records, loans, principal_reserve, interest_reserve,
       CAST(principal_reserve + interest_reserve AS DECIMAL(29,2)) AS total_reserve
FROM g WHERE gid <> 7
"""

REPAYMENT_STATUS_SUMMARY = f"""
WITH p AS ({PORTFOLIO_SNAPSHOTS})
SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS snapshot_month, client_status, repayment_status,
       count(*) AS snapshots, count(DISTINCT loan_id) AS loans, CAST(sum(principal) AS DECIMAL(28,2)) AS principal
FROM p GROUP BY ALL
"""

ROLL_RATE_MATRIX = f"""
WITH {ELIGIBLE_CTE}, {ROLL_RATE_CTE},
g AS (SELECT snapshot_date, previous_bucket, current_bucket, count(*) AS loans,
             CAST(coalesce(sum(principal), 0) AS DECIMAL(28,2)) AS principal
      FROM roll_rate GROUP BY ALL)
SELECT *, {_ratio('loans', 'sum(loans) OVER (PARTITION BY snapshot_date, previous_bucket)')} AS loan_share,
       {_ratio('principal', 'sum(principal) OVER (PARTITION BY snapshot_date, previous_bucket)')} AS principal_share
FROM g
"""


def _flow(a: str, b: str) -> str:
    return _ratio(f"count(*) FILTER (WHERE previous_bucket = '{a}' AND current_bucket = '{b}')",
                  f"count(*) FILTER (WHERE previous_bucket = '{a}')")


FLOW_RATES = f"""
WITH {ELIGIBLE_CTE}, {ROLL_RATE_CTE}
SELECT snapshot_date, {_flow('0', '1-30')} AS flow_0, {_flow('1-30', '31-60')} AS flow_30,
       {_flow('31-60', '61-90')} AS flow_60, {_flow('61-90', '90+')} AS flow_90, {_flow('1-30', '0')} AS cure
FROM roll_rate GROUP BY snapshot_date
"""

VINTAGE_CURVE = f"""
WITH v AS ({VINTAGE}),
g AS (SELECT cohort_month, mob, count(*) AS loans, CAST(sum(amount) AS DECIMAL(28,2)) AS cohort_amount,
             CAST(coalesce(sum(CASE WHEN dpd >= 1 THEN principal END), 0) AS DECIMAL(28,2)) AS overdue_1,
             CAST(coalesce(sum(CASE WHEN dpd > 30 THEN principal END), 0) AS DECIMAL(28,2)) AS overdue_30
      FROM v GROUP BY ALL)
SELECT *, {_ratio('overdue_1', 'cohort_amount')} AS ratio_1, {_ratio('overdue_30', 'cohort_amount')} AS ratio_30 FROM g
"""

VINTAGE_TRIANGLE_WIDE = f"""
WITH c AS ({VINTAGE_CURVE})
SELECT cohort_month, """ + ", ".join(f"max(CASE WHEN mob = {k} THEN ratio_30 END) AS mob_{k}" for k in range(12)) + """
FROM c GROUP BY cohort_month
"""

CUMULATIVE_DEFAULT_CURVE = f"""
WITH v AS ({VINTAGE}),
cells AS (SELECT DISTINCT cohort_month, mob FROM v),
size AS (SELECT cohort_month, count(DISTINCT loan_id) AS loans FROM v GROUP BY cohort_month)
SELECT c.cohort_month, c.mob, s.loans,
       (SELECT count(DISTINCT v2.loan_id) FROM v v2 WHERE v2.cohort_month = c.cohort_month AND v2.mob <= c.mob
          AND v2.dpd > 90) AS defaulted,
       CAST((SELECT count(DISTINCT v2.loan_id) FROM v v2 WHERE v2.cohort_month = c.cohort_month AND v2.mob <= c.mob
          AND v2.dpd > 90) AS DOUBLE) / s.loans AS cum_default_rate
FROM cells c JOIN size s USING (cohort_month)
"""

CLIENT_STATUS_QUALITY = f"""
WITH v AS ({VINTAGE}),
f AS (SELECT CAST(date_trunc('month', disbursed_on) AS DATE) AS cohort_month, client_status,
             CAST(count(*) FILTER (WHERE is_fpd) AS DOUBLE) / count(*) AS fpd_rate
      FROM ({FIRST_PAYMENT_DEFAULT}) GROUP BY ALL),
q AS (SELECT cohort_month, client_status, count(DISTINCT loan_id) AS loans,
             {_ratio("count(*) FILTER (WHERE mob = 3 AND dpd > 30)", "count(*) FILTER (WHERE mob = 3)")} AS bad_3,
             {_ratio("count(*) FILTER (WHERE mob = 6 AND dpd > 30)", "count(*) FILTER (WHERE mob = 6)")} AS bad_6
      FROM v GROUP BY ALL)
SELECT q.cohort_month, q.client_status, q.loans, f.fpd_rate, q.bad_3, q.bad_6
FROM q LEFT JOIN f USING (cohort_month, client_status)
"""

EARLY_WARNING_LIST = f"""
WITH {ELIGIBLE_CTE}, {book_cte(first="2026-04-01")},
p AS (SELECT loan_id,
             max(CASE WHEN snapshot_date = DATE '2026-04-30' THEN dpd END) AS dpd_m1,
             max(CASE WHEN snapshot_date = DATE '2026-05-31' THEN dpd END) AS dpd_m2,
             max(CASE WHEN snapshot_date = DATE '2026-06-30' THEN dpd END) AS dpd_now,
             max(CASE WHEN snapshot_date = DATE '2026-06-30' THEN principal END) AS principal
      FROM book GROUP BY loan_id)
SELECT * FROM p WHERE dpd_m1 < dpd_m2 AND dpd_m2 < dpd_now
"""

LOAN_LIFETIME_SUMMARY = f"""
WITH {ELIGIBLE_CTE}
SELECT l.loan_id, l.disbursed_on, min(s.valid_from) AS first_state, max(s.valid_from) AS last_state,
       max(s.dpd) AS max_dpd, min(CASE WHEN s.dpd > 30 THEN s.valid_from END) AS first_30,
       min(CASE WHEN s.dpd > 90 THEN s.valid_from END) AS first_90,
       CAST(min(CASE WHEN s.dpd > 30 THEN s.valid_from END) - l.disbursed_on AS INTEGER) AS days_to_30,
       count(DISTINCT (s.valid_from, s.valid_to)) AS states
FROM eligible l JOIN loan_states s ON s.loan_key = l.loan_key AND s.valid_from IS NOT NULL
GROUP BY l.loan_key, l.loan_id, l.disbursed_on
"""


SURVIVAL_TO_30_DPD = f"""
WITH {ELIGIBLE_CTE},
d AS (SELECT * FROM status WHERE disbursed_on {PERIOD}),
ev AS (SELECT loan_key, min(valid_from) AS e FROM loan_states WHERE dpd > 30 AND valid_from IS NOT NULL GROUP BY loan_key),
sp AS (SELECT d.client_status, greatest(CAST(coalesce(ev.e, d.closed_on, DATE '2026-08-05') - d.disbursed_on AS INTEGER), 0) AS time,
              ev.e IS NOT NULL AS event
       FROM d LEFT JOIN ev USING (loan_key)),
u AS (SELECT client_status, time, count(*) FILTER (WHERE event) AS dd FROM sp GROUP BY ALL HAVING count(*) FILTER (WHERE event) > 0),
f AS (SELECT u.client_status, u.time, 1 - u.dd / (SELECT count(*) FROM sp WHERE sp.client_status = u.client_status AND sp.time >= u.time) AS factor FROM u),
h AS (SELECT DISTINCT client_status, CAST(t AS INTEGER) AS t FROM sp, range(30, 361, 30) r(t))
SELECT h.client_status, h.t,
       (SELECT count(*) FROM sp WHERE sp.client_status = h.client_status AND sp.time >= h.t) AS at_risk,
       coalesce((SELECT CASE WHEN min(factor) <= 0 THEN 0.0 ELSE exp(sum(ln(factor))) END FROM f
                 WHERE f.client_status = h.client_status AND f.time <= h.t), 1.0) AS survival
FROM h
"""

VALIDATE_LOANS = """
WITH k AS (SELECT loan_key FROM loans WHERE loan_key IS NOT NULL GROUP BY loan_key HAVING count(*) > 1),
i AS (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL GROUP BY loan_id
      HAVING count(DISTINCT loan_key) > 1 OR (count(loan_key) > 0 AND count(loan_key) < count(*))),
r AS (
  SELECT loan_key, loan_id, 'null_key' AS reason FROM loans WHERE loan_key IS NULL
  UNION ALL SELECT loan_key, loan_id, 'repeated_key' FROM loans WHERE loan_key IN (SELECT loan_key FROM k)
  UNION ALL SELECT loan_key, loan_id, 'loan_id_conflict' FROM loans
            WHERE loan_id IS NULL OR loan_id IN (SELECT loan_id FROM i))
SELECT * FROM r
"""

VALIDATE_LOAN_STATES = """
WITH s AS (SELECT s.*, l.loan_key AS mk, l.loan_id AS mid FROM loan_states s LEFT JOIN loans l ON l.loan_key = s.loan_key)
SELECT loan_key, loan_id, valid_from, valid_to, principal, interest, dpd, principal_dpd, loaded_at, 'unknown_loan' AS reason
FROM s WHERE mk IS NULL
UNION ALL SELECT loan_key, loan_id, valid_from, valid_to, principal, interest, dpd, principal_dpd, loaded_at, 'loan_id_mismatch'
FROM s WHERE mk IS NOT NULL AND loan_id IS DISTINCT FROM mid
UNION ALL SELECT loan_key, loan_id, valid_from, valid_to, principal, interest, dpd, principal_dpd, loaded_at, 'null_start'
FROM s WHERE valid_from IS NULL
UNION ALL SELECT loan_key, loan_id, valid_from, valid_to, principal, interest, dpd, principal_dpd, loaded_at, 'empty_range'
FROM s WHERE valid_to IS NOT NULL AND valid_to <= valid_from
"""

DEDUPE_LOAN_STATES = "SELECT DISTINCT * FROM loan_states"

HOT_LOAN_STATE_COMPACTION = f"""
SELECT loan_key, loan_id, valid_from, valid_to, principal, interest, dpd, principal_dpd, loaded_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_key, valid_from ORDER BY {STATE_ORDER_SQL}, loaded_at DESC, loan_id DESC) AS rn,
         count(*) OVER (PARTITION BY loan_key, valid_from) AS versions
  FROM loan_states) WHERE rn = 1
"""

OVERLAPPING_STATES = """
WITH r AS (SELECT DISTINCT loan_key, valid_from, valid_to FROM loan_states
           WHERE NOT (valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_to <= valid_from))
SELECT a.loan_key, a.valid_from, a.valid_to, count(*) AS other_ranges
FROM r a JOIN r b ON a.loan_key = b.loan_key
 AND NOT (a.valid_from IS NOT DISTINCT FROM b.valid_from AND a.valid_to IS NOT DISTINCT FROM b.valid_to)
 AND (a.valid_from IS NULL OR b.valid_to IS NULL OR a.valid_from < b.valid_to)
 AND (b.valid_from IS NULL OR a.valid_to IS NULL OR b.valid_from < a.valid_to)
GROUP BY a.loan_key, a.valid_from, a.valid_to
"""

STATE_GAPS = """
WITH r AS (SELECT loan_key, coalesce(valid_from, DATE '0001-01-01') AS a, coalesce(valid_to, DATE '9999-12-31') AS b
           FROM loan_states WHERE NOT (valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_to <= valid_from)),
s AS (SELECT loan_key, a, max(b) AS b FROM r GROUP BY loan_key, a),
w AS (SELECT *, max(b) OVER (PARTITION BY loan_key ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM s)
SELECT loan_key, reach AS gap_from, a AS gap_to, CAST(a - reach AS INTEGER) AS gap_days FROM w WHERE a > reach
"""

ORPHAN_REFERENCES = """
SELECT 'loan_states' AS table_name, 'loan_key' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE loan_key IS NULL OR loan_key NOT IN (SELECT loan_key FROM loans WHERE loan_key IS NOT NULL)) AS orphan_rows,
       count(DISTINCT loan_key) FILTER (WHERE loan_key NOT IN (SELECT loan_key FROM loans WHERE loan_key IS NOT NULL)) AS orphan_values
FROM loan_states
UNION ALL
SELECT 'payment_schedule', 'loan_key', count(*),
       count(*) FILTER (WHERE loan_key IS NULL OR loan_key NOT IN (SELECT loan_key FROM loans WHERE loan_key IS NOT NULL)),
       count(DISTINCT loan_key) FILTER (WHERE loan_key NOT IN (SELECT loan_key FROM loans WHERE loan_key IS NOT NULL))
FROM payment_schedule
UNION ALL
SELECT 'officer_assignments', 'loan_key', count(*),
       count(*) FILTER (WHERE loan_key IS NULL OR loan_key NOT IN (SELECT loan_key FROM loans WHERE loan_key IS NOT NULL)),
       count(DISTINCT loan_key) FILTER (WHERE loan_key NOT IN (SELECT loan_key FROM loans WHERE loan_key IS NOT NULL))
FROM officer_assignments
UNION ALL
SELECT 'reserves', 'loan_key', count(*),
       count(*) FILTER (WHERE loan_key IS NULL OR loan_key NOT IN (SELECT loan_key FROM loans WHERE loan_key IS NOT NULL)),
       count(DISTINCT loan_key) FILTER (WHERE loan_key NOT IN (SELECT loan_key FROM loans WHERE loan_key IS NOT NULL))
FROM reserves
UNION ALL
SELECT 'officer_assignments', 'user_key', count(*),
       count(*) FILTER (WHERE user_key IS NULL OR user_key NOT IN (SELECT user_key FROM users WHERE user_key IS NOT NULL)),
       count(DISTINCT user_key) FILTER (WHERE user_key NOT IN (SELECT user_key FROM users WHERE user_key IS NOT NULL))
FROM officer_assignments
"""

LATE_ARRIVALS = """
WITH r AS (
  SELECT 'loan_states' AS table_name, valid_from AS d, loaded_at FROM loan_states WHERE valid_from IS NOT NULL
  UNION ALL SELECT 'reserves', reserve_date, loaded_at FROM reserves),
x AS (SELECT table_name, CAST(date_trunc('month', d) AS DATE) AS business_month,
             CAST(CAST(timezone('UTC', loaded_at) AS DATE) - last_day(d) AS INTEGER) AS delay FROM r)
SELECT table_name, business_month, count(*) AS rows, count(*) FILTER (WHERE delay > 5) AS late_rows,
       max(delay) AS max_delay_days
FROM x GROUP BY ALL
"""

RESTRUCTURED_LOANS = """
WITH p AS (SELECT loan_key, instalment_no FROM payment_schedule WHERE pay_date IS NOT NULL
           GROUP BY ALL HAVING count(DISTINCT pay_date) >= 2),
c AS (SELECT loan_key, count(*) AS changed_instalments FROM p GROUP BY loan_key),
m AS (SELECT loan_key, max(pay_date) AS last_pay_date FROM payment_schedule GROUP BY loan_key)
SELECT c.loan_key, l.loan_id, l.branch_id, c.changed_instalments, m.last_pay_date
FROM c JOIN m USING (loan_key) JOIN loans l USING (loan_key)
"""

BITEMPORAL_STATE_AS_OF = f"""
SELECT loan_key, loan_id, valid_from, valid_to, principal, interest, dpd, principal_dpd FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_key ORDER BY {STATE_ORDER_SQL}) AS rn
  FROM loan_states
  WHERE loaded_at <= TIMESTAMPTZ '2026-04-05 00:00:00+00'
    AND (valid_from IS NULL OR valid_from <= DATE '2026-03-31')
    AND (valid_to IS NULL OR DATE '2026-03-31' < valid_to)) WHERE rn = 1
"""

RESERVES_LATEST_VERSION = """
SELECT loan_key, loan_id, reserve_date, reserve_type_id, reserve_type_name, principal_reserve, interest_reserve,
       reserve_reason, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_key, reserve_date
      ORDER BY loaded_at DESC, principal_reserve DESC, interest_reserve DESC, reserve_type_id DESC NULLS LAST,
               reserve_type_name ASC NULLS LAST, reserve_reason ASC NULLS LAST, loan_id ASC NULLS LAST) AS rn
  FROM reserves) WHERE rn = 1
"""

PAYMENT_SCHEDULE_CURRENT = """
SELECT loan_key, instalment_no, pay_date, amount_due, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_key, instalment_no
      ORDER BY loaded_at DESC, pay_date DESC NULLS LAST, amount_due DESC) AS rn
  FROM payment_schedule) WHERE rn = 1
"""

ASSIGNMENT_AS_OF = """
SELECT a.loan_key, a.user_key, a.officer_type_id,
       CASE WHEN a.officer_type_id = 5 THEN 'lawyer' WHEN a.officer_type_id = 6 THEN 'collector'
            ELSE 'credit_officer' END AS officer_role,
       u.full_name AS officer_name, a.start_date
FROM (SELECT *, row_number() OVER (PARTITION BY loan_key ORDER BY start_date DESC, user_key, officer_type_id NULLS LAST) AS rn
      FROM officer_assignments
      WHERE start_date <= DATE '2026-06-30' AND (end_date IS NULL OR DATE '2026-06-30' <= end_date)) a
LEFT JOIN users u ON u.user_key = a.user_key
WHERE a.rn = 1
"""


def _name_key_sql(c: str) -> str:
    return f"lower(regexp_replace(trim(nfc_normalize({c})), '\\s+', ' ', 'g'))"


RESERVE_TYPE_NAME_CHECK = f"""
SELECT reserve_type_id, {_name_key_sql('reserve_type_name')} AS name_key, count(*) AS rows,
       count(DISTINCT reserve_type_name) AS spellings
FROM reserves GROUP BY ALL
"""

ARREARS_BY_OFFICER_NAME = f"""
WITH {ELIGIBLE_CTE}, {book_cte(first="2026-06-01")},
b AS (SELECT k.*, {_name_key_sql('l.originating_officer')} AS officer_key FROM book k JOIN eligible l USING (loan_key))
SELECT officer_key, count(*) AS loans, count(*) FILTER (WHERE dpd > 0) AS overdue_loans,
       CAST(coalesce(sum(CASE WHEN dpd > 0 THEN principal END), 0) AS DECIMAL(28,2)) AS overdue_principal
FROM b GROUP BY officer_key
"""

OFFICER_RESPONSIBILITY_SEGMENTS = """
WITH a AS (SELECT DISTINCT loan_key, user_key, start_date, end_date, officer_type_id FROM officer_assignments),
span AS (SELECT loan_key, min(start_date) AS lo,
                max(greatest(start_date, coalesce(end_date + INTERVAL 1 DAY, start_date))) AS hi
         FROM a GROUP BY loan_key),
days AS (SELECT loan_key, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d, hi FROM span),
resp AS (
  SELECT * FROM (
    SELECT d.loan_key, d.d, d.hi, a.user_key, a.officer_type_id,
           row_number() OVER (PARTITION BY d.loan_key, d.d
                              ORDER BY a.start_date DESC, a.user_key, a.officer_type_id NULLS LAST) AS rn
    FROM days d JOIN a ON a.loan_key = d.loan_key AND a.start_date <= d.d AND (a.end_date IS NULL OR d.d <= a.end_date))
  WHERE rn = 1),
g AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY loan_key, user_key, officer_type_id ORDER BY d) AS INTEGER) AS grp
      FROM resp)
SELECT loan_key, min(d) AS segment_from, CASE WHEN max(d) = max(hi) THEN NULL ELSE max(d) END AS segment_to,
       user_key, officer_type_id,
       CASE WHEN officer_type_id = 5 THEN 'lawyer' WHEN officer_type_id = 6 THEN 'collector'
            ELSE 'credit_officer' END AS officer_role
FROM g GROUP BY loan_key, user_key, officer_type_id, grp
"""

PORTFOLIO_INCREMENTAL_REFRESH = PORTFOLIO_SNAPSHOTS
LOAN_RESERVES_INCREMENTAL_APPEND = LOAN_RESERVES

RISK_DASHBOARD = f"""
WITH {ELIGIBLE_CTE}, {book_cte()},
bk AS (SELECT b.*, l.branch_id FROM book b JOIN eligible l USING (loan_key)),
disb AS (SELECT CAST(last_day(disbursed_on) AS DATE) AS month_end, branch_id, count(*) AS n, sum(amount) AS amt
         FROM status WHERE disbursed_on {PERIOD} GROUP BY ALL),
par AS (SELECT snapshot_date AS month_end, branch_id, sum(principal) AS vol,
               sum(CASE WHEN dpd > 30 THEN principal END) AS par30 FROM bk GROUP BY ALL),
fpd AS (SELECT CAST(last_day(disbursed_on) AS DATE) AS month_end, branch_id, count(*) FILTER (WHERE is_fpd) AS f,
               count(*) AS c FROM ({FIRST_PAYMENT_DEFAULT}) GROUP BY ALL),
res AS (SELECT reserve_date AS month_end, branch_id, sum(principal_reserve + interest_reserve) AS r
        FROM ({LOAN_RESERVES}) WHERE reserve_date = last_day(reserve_date) GROUP BY ALL),
k AS (SELECT month_end, branch_id FROM disb UNION SELECT month_end, branch_id FROM par
      UNION SELECT month_end, branch_id FROM fpd UNION SELECT month_end, branch_id FROM res)
SELECT k.month_end, k.branch_id, coalesce(disb.n, 0) AS disbursed_loans,
       CAST(coalesce(disb.amt, 0) AS DECIMAL(28,2)) AS disbursed_amount,
       CAST(coalesce(par.vol, 0) AS DECIMAL(28,2)) AS volume,
       CAST(coalesce(par.par30, 0) AS DECIMAL(28,2)) AS par30_principal,
       {_ratio('coalesce(par.par30, 0)', 'coalesce(par.vol, 0)')} AS par30_share,
       coalesce(fpd.f, 0) AS fpd_loans, coalesce(fpd.c, 0) AS fpd_cohort,
       CAST(coalesce(res.r, 0) AS DECIMAL(29,2)) AS reserve
FROM k LEFT JOIN disb USING (month_end, branch_id) LEFT JOIN par USING (month_end, branch_id)
LEFT JOIN fpd USING (month_end, branch_id) LEFT JOIN res USING (month_end, branch_id)
"""

REFRESH_ALL_MARTS = f"""
SELECT 'disbursements' AS mart, (SELECT count(*) FROM ({DISBURSEMENTS})) AS row_count
UNION ALL SELECT 'portfolio_snapshots', (SELECT count(*) FROM ({PORTFOLIO_SNAPSHOTS}))
UNION ALL SELECT 'loan_reserves', (SELECT count(*) FROM ({LOAN_RESERVES}))
UNION ALL SELECT 'first_payment_default', (SELECT count(*) FROM ({FIRST_PAYMENT_DEFAULT}))
UNION ALL SELECT 'vintage', (SELECT count(*) FROM ({VINTAGE}))
UNION ALL SELECT 'roll_rate', (SELECT count(*) FROM ({ROLL_RATE}))
"""

DISPLAY_LABELS = f"""
WITH p AS ({PORTFOLIO_SNAPSHOTS})
SELECT customer_id AS "ID клиента", loan_id AS "ID кредита", product_id AS "ID продукта",
       snapshot_date AS "Дата среза", principal AS "Остаток по ОД", interest AS "Остаток по процентам",
       dpd AS "Кол-во дней просрочки",
       CASE client_status WHEN 'new' THEN 'Новый' WHEN 'repeat' THEN 'Повторный' END AS "Статус клиента",
       CASE repayment_status WHEN 'none_repaid' THEN 'Нет' WHEN 'some_repaid' THEN 'Да'
            WHEN 'not_overdue' THEN 'Просрочки нет' END AS "Погашения по просроченному кредиту",
       officer_name AS "Сотрудник",
       CASE officer_role WHEN 'lawyer' THEN 'Юрист' WHEN 'collector' THEN 'Коллектор'
            WHEN 'credit_officer' THEN 'КС' END AS "Тип сотрудника",
       branch_id AS "ID филиала", office_id AS "ID отделения"
FROM p
"""

DAILY_PAR = f"""
WITH bk AS ({DAILY_BOOK}), par AS ({_PAR_SELECT})
SELECT *, {_ratio('par1_principal', 'volume')} AS par1_share, {_ratio('par30_principal', 'volume')} AS par30_share,
       {_ratio('par90_principal', 'volume')} AS par90_share
FROM par
"""

_LATEST_ELIGIBLE_RESERVES = f"""
lr AS (
  SELECT r.*, l.branch_id, r.principal_reserve + r.interest_reserve AS reserve
  FROM ({RESERVES_LATEST_VERSION}) r
  JOIN loans l ON l.loan_key = r.loan_key
  WHERE l.product_id IS NOT NULL AND l.product_id NOT IN ({EXCLUDED_LIST})
)"""

RESERVE_CLASS_MIGRATION = f"""
WITH {_LATEST_ELIGIBLE_RESERVES}
SELECT c.reserve_date AS snapshot_date, p.reserve_type_id AS previous_type, c.reserve_type_id AS current_type,
       count(*) AS loans, CAST(sum(c.reserve) AS DECIMAL(29,2)) AS reserve
FROM lr c JOIN lr p ON p.loan_key = c.loan_key AND p.reserve_date = last_day(c.reserve_date - INTERVAL 1 MONTH)
WHERE c.reserve_date {PERIOD} AND c.reserve_date = last_day(c.reserve_date)
GROUP BY ALL
"""

RESERVE_MOVEMENT = f"""
WITH {_LATEST_ELIGIBLE_RESERVES}, {month_ends_cte()},
cur AS (SELECT m.e, lr.loan_key, lr.branch_id, lr.reserve FROM month_ends m JOIN lr ON lr.reserve_date = m.e),
prev AS (SELECT m.e, lr.loan_key, lr.branch_id, lr.reserve FROM month_ends m
         JOIN lr ON lr.reserve_date = last_day(m.e - INTERVAL 1 MONTH)),
j AS (SELECT coalesce(c.e, p.e) AS snapshot_date, coalesce(c.branch_id, p.branch_id) AS branch_id,
             c.reserve AS cur, p.reserve AS prv
      FROM cur c FULL JOIN prev p ON c.e = p.e AND c.loan_key = p.loan_key)
SELECT snapshot_date, branch_id,
       CAST(coalesce(sum(prv), 0) AS DECIMAL(29,2)) AS opening,
       CAST(coalesce(sum(CASE WHEN prv IS NULL THEN cur END), 0) AS DECIMAL(29,2)) AS added,
       CAST(coalesce(sum(CASE WHEN cur IS NULL THEN prv END), 0) AS DECIMAL(29,2)) AS released,
       CAST(coalesce(sum(CASE WHEN cur IS NOT NULL AND prv IS NOT NULL THEN cur - prv END), 0) AS DECIMAL(30,2)) AS changed,
       CAST(coalesce(sum(cur), 0) AS DECIMAL(29,2)) AS closing
FROM j GROUP BY ALL
"""

RESERVE_COVERAGE = f"""
WITH {ELIGIBLE_CTE}, {_LATEST_ELIGIBLE_RESERVES}, {month_ends_cte()}, {book_cte()},
res AS (SELECT lr.reserve_date AS snapshot_date, lr.branch_id, sum(lr.reserve) AS r
        FROM lr JOIN month_ends m ON m.e = lr.reserve_date GROUP BY ALL),
bk AS (SELECT b.snapshot_date, l.branch_id, sum(CASE WHEN b.dpd > 90 THEN b.principal END) AS p90,
              sum(b.principal) AS vol
       FROM book b JOIN loans l USING (loan_key) GROUP BY ALL),
j AS (SELECT coalesce(res.snapshot_date, bk.snapshot_date) AS snapshot_date,
             coalesce(res.branch_id, bk.branch_id) AS branch_id,
             CAST(coalesce(res.r, 0) AS DECIMAL(29,2)) AS reserve,
             CAST(coalesce(bk.p90, 0) AS DECIMAL(28,2)) AS par90_principal,
             CAST(coalesce(bk.vol, 0) AS DECIMAL(28,2)) AS volume
      FROM res FULL JOIN bk ON res.snapshot_date = bk.snapshot_date AND res.branch_id = bk.branch_id)
SELECT *, {_ratio('reserve', 'par90_principal')} AS coverage, {_ratio('reserve', 'volume')} AS reserve_ratio FROM j
"""

_STATUS_LABEL = "CASE client_status WHEN 'new' THEN 'Новый' WHEN 'repeat' THEN 'Повторный' END AS client_status"
_YES_NO = "CASE {c} WHEN true THEN 'Да' WHEN false THEN 'Нет' END AS {c}"

DISBURSEMENTS_DISPLAY = f"SELECT * REPLACE ({_STATUS_LABEL}, {_YES_NO.format(c='closed_same_day')}) FROM ({DISBURSEMENTS})"
LOAN_RESERVES_DISPLAY = f"""
SELECT * REPLACE ({_STATUS_LABEL}, CASE reserve_category WHEN 'classified' THEN 'Классифицированные активы'
       ELSE 'Неклассифицированные активы' END AS reserve_category) FROM ({LOAN_RESERVES})
"""
FIRST_PAYMENT_DEFAULT_DISPLAY = f"SELECT * REPLACE ({_STATUS_LABEL}, {_YES_NO.format(c='is_fpd')}) FROM ({FIRST_PAYMENT_DEFAULT})"
VINTAGE_DISPLAY = f"SELECT * REPLACE ({_STATUS_LABEL}) FROM ({VINTAGE})"
ROLL_RATE_DISPLAY = f"SELECT * REPLACE ({_STATUS_LABEL}) FROM ({ROLL_RATE})"


def _recovered(n: int) -> str:
    seen = f"d + INTERVAL {n} MONTH <= DATE '2026-08-05'"
    back = f"{seen} AND least(coalesce(cured, closed), coalesce(closed, cured)) <= d + INTERVAL {n} MONTH"
    return (f"count(*) FILTER (WHERE {seen}) AS observed_{n}, count(*) FILTER (WHERE {back}) AS recovered_{n}, "
            f"count(*) FILTER (WHERE {back}) / nullif(count(*) FILTER (WHERE {seen}), 0) AS rate_{n}")


CURE_AND_RECOVERY = f"""
WITH {ELIGIBLE_CTE},
bad AS (SELECT loan_key, min(valid_from) AS d FROM loan_states WHERE dpd > 90 AND valid_from IS NOT NULL GROUP BY loan_key),
r AS (SELECT e.disbursed_on, e.branch_id, b.d, CASE WHEN e.closed_on >= b.d THEN e.closed_on END AS closed,
             (SELECT min(s.valid_from) FROM loan_states s WHERE s.loan_key = b.loan_key AND s.dpd = 0 AND s.valid_from > b.d) AS cured
      FROM eligible e JOIN bad b USING (loan_key))
SELECT CAST(date_trunc('month', disbursed_on) AS DATE) AS cohort_month, branch_id, count(*) AS loans, {_recovered(6)}, {_recovered(12)}
FROM r GROUP BY ALL
"""

OFFICER_HANDOVER_REPORT = f"""
WITH {ELIGIBLE_CTE},
g AS (SELECT *, lag(user_key) OVER w AS u, lag(officer_role) OVER w AS from_role FROM ({OFFICER_RESPONSIBILITY_SEGMENTS})
      WHERE loan_key IN (SELECT loan_key FROM eligible) WINDOW w AS (PARTITION BY loan_key ORDER BY segment_from))
SELECT CAST(date_trunc('month', segment_from) AS DATE) AS handover_month, from_role, officer_role AS to_role,
       count(*) AS handovers, count(DISTINCT loan_key) AS loans
FROM g WHERE u <> user_key AND segment_from {PERIOD} GROUP BY ALL
"""

RESERVE_VS_PAR_BY_CLASS = f"""
WITH {ELIGIBLE_CTE}, {_LATEST_ELIGIBLE_RESERVES}, {month_ends_cte()}, {book_cte()},
res AS (SELECT lr.* FROM lr JOIN month_ends m ON m.e = lr.reserve_date),
j AS (SELECT coalesce(res.reserve_date, b.snapshot_date) AS snapshot_date, res.loan_key IS NOT NULL AS reserved, res.reserve_type_id,
             CASE WHEN b.loan_key IS NOT NULL THEN {_BUCKET_SQL.format(c='b.principal_dpd')} END AS bucket, res.reserve, b.principal
      FROM res FULL JOIN book b ON b.loan_key = res.loan_key AND b.snapshot_date = res.reserve_date)
SELECT snapshot_date, reserved, reserve_type_id, bucket, count(*) AS loans,
       CAST(coalesce(sum(reserve), 0) AS DECIMAL(29,2)) AS reserve, CAST(coalesce(sum(principal), 0) AS DECIMAL(28,2)) AS principal,
       CAST(coalesce(sum(reserve), 0) AS DOUBLE) / nullif(CAST(coalesce(sum(principal), 0) AS DOUBLE), 0) AS coverage
FROM j GROUP BY ALL
"""

PAR_RESTATEMENT = f"""
WITH {ELIGIBLE_CTE}, {month_ends_cte()},
covering AS (
  SELECT s.*, m.e, CAST(s.loaded_at AS DATE) <= m.e + 5 AS in_time
  FROM loan_states s JOIN month_ends m ON (s.valid_from IS NULL OR s.valid_from <= m.e) AND (s.valid_to IS NULL OR m.e < s.valid_to)
),
now AS (SELECT * FROM covering QUALIFY row_number() OVER (PARTITION BY loan_key, e ORDER BY {STATE_ORDER_SQL}) = 1),
then_ AS (SELECT * FROM covering WHERE in_time QUALIFY row_number() OVER (PARTITION BY loan_key, e ORDER BY {STATE_ORDER_SQL}) = 1),
books AS (
  SELECT n.e, l.branch_id, n.principal AS p1, n.dpd AS d1, t.principal AS p0, t.dpd AS d0,
         t.loan_key IS NOT NULL AND CAST(l.loaded_at AS DATE) <= n.e + 5 AS reported
  FROM now n JOIN eligible l ON l.loan_key = n.loan_key LEFT JOIN then_ t ON t.loan_key = n.loan_key AND t.e = n.e
),
sums AS (
  SELECT e AS snapshot_date, branch_id,
         CAST(coalesce(sum(p0) FILTER (reported), 0) AS DECIMAL(28,2)) AS reported_volume,
         CAST(coalesce(sum(p1), 0) AS DECIMAL(28,2)) AS current_volume,
         CAST(coalesce(sum(p0) FILTER (reported AND d0 > 30), 0) AS DECIMAL(28,2)) AS reported_par30,
         CAST(coalesce(sum(p1) FILTER (d1 > 30), 0) AS DECIMAL(28,2)) AS current_par30,
         count(*) FILTER (NOT reported OR p0 IS DISTINCT FROM p1 OR d0 IS DISTINCT FROM d1) AS changed_loans
  FROM books GROUP BY ALL
)
SELECT snapshot_date, branch_id, reported_volume, current_volume, reported_par30, current_par30,
       {_ratio('reported_par30', 'reported_volume')} AS reported_par30_share,
       {_ratio('current_par30', 'current_volume')} AS current_par30_share, changed_loans
FROM sums
"""

PAR_MOVEMENT = f"""
WITH {ELIGIBLE_CTE}, {book_cte(first='2025-06-01')},
b AS (SELECT b.*, l.branch_id, coalesce(b.dpd > 30, false) AS bad, coalesce(b.principal, 0) AS amount
      FROM book b JOIN loans l ON l.loan_key = b.loan_key),
pairs AS (
  SELECT coalesce(c.snapshot_date, last_day(p.snapshot_date + INTERVAL 1 DAY)) AS snapshot_date, coalesce(c.branch_id, p.branch_id) AS branch_id,
         c.loan_key IS NOT NULL AS there, coalesce(c.bad, false) AS bad, c.amount, coalesce(p.bad, false) AS was_bad, p.amount AS was
  FROM b c FULL JOIN b p ON p.loan_key = c.loan_key AND last_day(p.snapshot_date + INTERVAL 1 DAY) = c.snapshot_date
)
SELECT CAST(snapshot_date AS DATE) AS snapshot_date, branch_id,
       CAST(coalesce(sum(was) FILTER (was_bad), 0) AS DECIMAL(28,2)) AS opening,
       CAST(coalesce(sum(amount) FILTER (bad AND NOT was_bad), 0) AS DECIMAL(28,2)) AS entered,
       CAST(coalesce(sum(was) FILTER (was_bad AND there AND NOT bad), 0) AS DECIMAL(28,2)) AS cured,
       CAST(coalesce(sum(was) FILTER (was_bad AND NOT there), 0) AS DECIMAL(28,2)) AS gone,
       CAST(coalesce(sum(amount - was) FILTER (bad AND was_bad), 0) AS DECIMAL(29,2)) AS changed,
       CAST(coalesce(sum(amount) FILTER (bad), 0) AS DECIMAL(28,2)) AS closing
FROM pairs WHERE snapshot_date {PERIOD} GROUP BY ALL
"""

LIFETIME_DEFAULT_FORECAST = f"""
WITH RECURSIVE {ELIGIBLE_CTE},
bad AS (SELECT loan_key, min(valid_from) AS first_90 FROM loan_states WHERE dpd > 90 AND valid_from IS NOT NULL GROUP BY loan_key),
aged AS (
  SELECT CAST(date_trunc('month', disbursed_on) AS DATE) AS cohort_month,
         CASE WHEN first_90 IS NOT NULL THEN greatest(date_diff('month', disbursed_on, first_90), 0) END AS age,
         date_diff('month', disbursed_on, DATE '2026-06-30') AS known
  FROM eligible LEFT JOIN bad USING (loan_key) WHERE disbursed_on < DATE '2026-07-01'
),
cohorts AS (SELECT cohort_month, known, count(*) AS loans FROM aged GROUP BY ALL),
hazard AS (
  SELECT k, coalesce((SELECT count(*) FROM aged WHERE known >= k AND age = k) / nullif((SELECT sum(loans) FROM cohorts WHERE known >= k), 0), 0) AS h
  FROM range(37) t(k)
),
curve AS (
  SELECT cohort_month, known, loans, CAST(-1 AS BIGINT) AS mob, CAST(0 AS DOUBLE) AS rate FROM cohorts
  UNION ALL
  SELECT c.cohort_month, c.known, c.loans, c.mob + 1,
         CASE WHEN c.mob < c.known THEN (SELECT count(*) FROM aged a WHERE a.cohort_month = c.cohort_month AND a.age <= c.mob + 1) / c.loans
              ELSE least(c.rate + (SELECT h FROM hazard WHERE k = c.mob + 1), 1) END
  FROM curve c WHERE c.mob < 36
)
SELECT cohort_month, CAST(mob AS INTEGER) AS mob, loans, mob <= known AS observed, rate AS default_rate FROM curve WHERE mob >= 0
"""

STANDING_MARTS_REFRESH = f"""
SELECT 'disbursements' AS mart, CAST(date_trunc('month', disbursed_on) AS DATE) AS month, count(*) AS row_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(29,2)) AS total FROM ({DISBURSEMENTS}) GROUP BY ALL UNION ALL
SELECT 'portfolio_snapshots' AS mart, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, count(*) AS row_count,
       CAST(coalesce(sum(principal), 0) AS DECIMAL(29,2)) AS total FROM ({PORTFOLIO_SNAPSHOTS}) GROUP BY ALL UNION ALL
SELECT 'loan_reserves' AS mart, CAST(date_trunc('month', reserve_date) AS DATE) AS month, count(*) AS row_count,
       CAST(coalesce(sum(principal_reserve + interest_reserve), 0) AS DECIMAL(29,2)) AS total FROM ({LOAN_RESERVES}) GROUP BY ALL UNION ALL
SELECT 'first_payment_default' AS mart, CAST(date_trunc('month', disbursed_on) AS DATE) AS month, count(*) AS row_count,
       CAST(NULL AS DECIMAL(29,2)) AS total FROM ({FIRST_PAYMENT_DEFAULT}) GROUP BY ALL UNION ALL
SELECT 'vintage' AS mart, CAST(date_trunc('month', disbursed_on) AS DATE) AS month, count(*) AS row_count,
       CAST(coalesce(sum(principal), 0) AS DECIMAL(29,2)) AS total FROM ({VINTAGE}) GROUP BY ALL UNION ALL
SELECT 'roll_rate' AS mart, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, count(*) AS row_count,
       CAST(coalesce(sum(principal), 0) AS DECIMAL(29,2)) AS total FROM ({ROLL_RATE}) GROUP BY ALL
"""

DEFAULT_OR_CLOSURE = f"""
WITH {ELIGIBLE_CTE},
bad AS (SELECT loan_key, min(valid_from) AS b FROM loan_states WHERE dpd > 90 AND valid_from IS NOT NULL GROUP BY loan_key),
spells AS (
  SELECT term_months, CASE WHEN b <= coalesce(closed_on, b) THEN 'd' WHEN closed_on IS NOT NULL THEN 'c' END AS event,
         greatest(CAST(coalesce(least(b, closed_on), DATE '2026-08-05') - disbursed_on AS INTEGER), 0) AS time
  FROM eligible LEFT JOIN bad USING (loan_key) WHERE disbursed_on IS NOT NULL
),
days AS (SELECT term_months, time, count(*) FILTER (event = 'd') AS d, count(*) FILTER (event = 'c') AS c, count(*) AS loans FROM spells GROUP BY ALL),
risk AS (SELECT *, sum(loans) OVER (PARTITION BY term_months ORDER BY time DESC) AS n FROM days),
curve AS (
  SELECT *, coalesce(product(1 - (d + c) / n) OVER (PARTITION BY term_months ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS s
  FROM risk
)
SELECT term_months, CAST(t AS INTEGER) AS t, CAST(coalesce(sum(loans) FILTER (time >= t), 0) AS BIGINT) AS at_risk,
       coalesce(sum(s * d / n) FILTER (time <= t), 0) AS default_share, coalesce(sum(s * c / n) FILTER (time <= t), 0) AS closed_share
FROM curve, range(90, 1081, 90) h(t) GROUP BY ALL
"""

DISBURSEMENT_DRIFT = f"""
WITH loans_out AS (SELECT *, CAST(date_trunc('month', disbursed_on) AS DATE) AS month FROM ({DISBURSEMENTS})),
cuts AS (SELECT i, (SELECT min(a.amount) FROM loans_out a WHERE a.month = DATE '2025-07-01' AND
                    10 * (SELECT count(*) FROM loans_out b WHERE b.month = DATE '2025-07-01' AND b.amount <= a.amount)
                    >= i * (SELECT count(*) FROM loans_out WHERE month = DATE '2025-07-01')) AS cut FROM range(1, 10) t(i)),
long AS (
  SELECT month, 'amount' AS feature, CAST((SELECT count(*) FROM cuts WHERE cut < amount) AS VARCHAR) AS bin FROM loans_out
  UNION ALL SELECT month, 'term_months', CAST(term_months AS VARCHAR) FROM loans_out
  UNION ALL SELECT month, 'product_id', CAST(product_id AS VARCHAR) FROM loans_out
  UNION ALL SELECT month, 'branch_id', CAST(branch_id AS VARCHAR) FROM loans_out
  UNION ALL SELECT month, 'client_status', client_status FROM loans_out
),
months AS (SELECT month, count(*) AS loans FROM loans_out GROUP BY month),
grid AS (SELECT m.month, m.loans, b.feature, b.bin FROM months m, (SELECT DISTINCT feature, bin FROM long) b),
shares AS (
  SELECT g.month, g.loans, g.feature,
         (SELECT count(*) FROM long l WHERE l.month = g.month AND l.feature = g.feature AND l.bin IS NOT DISTINCT FROM g.bin) / g.loans AS p,
         (SELECT count(*) FROM long l WHERE l.month = DATE '2025-07-01' AND l.feature = g.feature AND l.bin IS NOT DISTINCT FROM g.bin)
           / (SELECT loans FROM months WHERE month = DATE '2025-07-01') AS q
  FROM grid g
)
SELECT month, feature, loans, sum((greatest(p, CASE WHEN p = 0 THEN 0.0001 ELSE 0 END) - greatest(q, CASE WHEN q = 0 THEN 0.0001 ELSE 0 END))
         * ln(greatest(p, CASE WHEN p = 0 THEN 0.0001 ELSE 0 END) / greatest(q, CASE WHEN q = 0 THEN 0.0001 ELSE 0 END))) AS drift
FROM shares GROUP BY ALL
"""


# Current payments, instalments with the loan's total up to each, and the loan's money up to each day.
_MONEY_CTE = f"""
pay AS (
  SELECT loan_key, paid_on, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC, amount DESC, paid_on DESC, loan_key DESC) AS rn
    FROM payments) WHERE rn = 1 AND amount > 0
),
inst AS (
  SELECT *, sum(amount_due) OVER (PARTITION BY loan_key ORDER BY pay_date, instalment_no) AS upto
  FROM ({PAYMENT_SCHEDULE_CURRENT}) WHERE pay_date IS NOT NULL AND amount_due > 0
),
got AS (SELECT loan_key, paid_on, sum(sum(amount)) OVER (PARTITION BY loan_key ORDER BY paid_on) AS total FROM pay GROUP BY loan_key, paid_on)"""

REPAYMENT_LEDGER = f"""
WITH {_MONEY_CTE}
SELECT i.loan_key, i.instalment_no, i.pay_date, i.amount_due,
       CAST(greatest(0, least(i.amount_due, coalesce(max(g.total), 0) - i.upto + i.amount_due)) AS DECIMAL(18,2)) AS amount_paid,
       min(g.paid_on) FILTER (g.total >= i.upto) AS settled_on,
       CAST(min(g.paid_on) FILTER (g.total >= i.upto) - i.pay_date AS INTEGER) AS days_late
FROM inst i LEFT JOIN got g ON g.loan_key = i.loan_key
GROUP BY i.loan_key, i.instalment_no, i.pay_date, i.amount_due, i.upto
"""

ARREARS_FROM_PAYMENTS = f"""
WITH {ELIGIBLE_CTE}, {book_cte()}, {_MONEY_CTE},
paid AS (SELECT b.loan_key, b.snapshot_date, coalesce(sum(p.amount), 0) AS total
         FROM book b LEFT JOIN pay p ON p.loan_key = b.loan_key AND p.paid_on <= b.snapshot_date GROUP BY ALL),
checked AS (
  SELECT b.loan_key, b.loan_id, b.snapshot_date, l.branch_id, b.dpd,
         coalesce(CAST(b.snapshot_date - min(i.pay_date) FILTER (i.pay_date < b.snapshot_date AND i.upto > p.total) AS INTEGER), 0) AS days,
         coalesce(sum(least(i.amount_due, i.upto - p.total)) FILTER (i.pay_date < b.snapshot_date AND i.upto > p.total), 0) AS overdue
  FROM book b JOIN paid p USING (loan_key, snapshot_date) JOIN inst i ON i.loan_key = b.loan_key JOIN loans l ON l.loan_key = b.loan_key
  GROUP BY b.loan_key, b.loan_id, b.snapshot_date, l.branch_id, b.dpd
)
SELECT loan_key, loan_id, snapshot_date, branch_id, days AS computed_dpd, dpd AS recorded_dpd,
       CAST(overdue AS DECIMAL(28,2)) AS overdue_amount, (days > 30) = coalesce(dpd > 30, false) AS same_par30
FROM checked
"""

PREPAYMENT_SPEED = f"""
WITH {ELIGIBLE_CTE}, {_MONEY_CTE},
months AS (SELECT CAST(d AS DATE) AS month, CAST(last_day(d) AS DATE) AS e
           FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) t(d)),
live AS (SELECT m.month, m.e, l.loan_key, l.product_id,
                coalesce((SELECT sum(amount) FROM pay p WHERE p.loan_key = l.loan_key AND p.paid_on < m.month), 0) AS before,
                coalesce((SELECT sum(amount) FROM pay p WHERE p.loan_key = l.loan_key AND p.paid_on <= m.e), 0) AS after
         FROM eligible l JOIN months m ON l.disbursed_on < m.month AND (l.closed_on IS NULL OR l.closed_on >= m.month)),
parts AS (SELECT month, product_id, amount_due, greatest(0, least(amount_due, before - upto + amount_due)) AS old,
                 greatest(0, least(amount_due, after - upto + amount_due)) AS new
          FROM live v JOIN inst i ON i.loan_key = v.loan_key AND i.pay_date > v.e),
sums AS (SELECT month, product_id, sum(amount_due - old) AS open_due, sum(new - old) AS prepaid FROM parts GROUP BY ALL)
SELECT month, product_id, CAST(open_due AS DECIMAL(28,2)) AS open_due, CAST(prepaid AS DECIMAL(28,2)) AS prepaid,
       CAST(prepaid AS DOUBLE) / CAST(open_due AS DOUBLE) AS prepayment_rate,
       1 - pow(1 - CAST(prepaid AS DOUBLE) / CAST(open_due AS DOUBLE), 12) AS annual_rate
FROM sums WHERE open_due > 0
"""

RECOVERY_AFTER_DEFAULT = f"""
WITH {ELIGIBLE_CTE}, {_MONEY_CTE},
bad AS (SELECT loan_key, min(valid_from) AS d FROM loan_states JOIN eligible USING (loan_key) WHERE dpd > 90 AND valid_from IS NOT NULL GROUP BY loan_key),
debt AS (
  SELECT loan_key, d, principal FROM (
    SELECT s.*, b.d, row_number() OVER (PARTITION BY s.loan_key ORDER BY {state_order_sql('s.')}) AS rn
    FROM loan_states s JOIN bad b ON b.loan_key = s.loan_key
     AND (s.valid_from IS NULL OR s.valid_from <= b.d) AND (s.valid_to IS NULL OR b.d < s.valid_to))
  WHERE rn = 1 AND principal > 0
),
grid AS (SELECT loan_key, d, principal, m, CAST(d + to_months(CAST(m AS INTEGER)) AS DATE) AS until FROM debt, range(1, 25) t(m)),
sums AS (
  SELECT g.*, coalesce((SELECT sum(amount) FROM pay p WHERE p.loan_key = g.loan_key AND p.paid_on > g.d AND p.paid_on <= g.until), 0) AS paid
  FROM grid g WHERE until <= DATE '2026-08-05'
)
SELECT CAST(date_trunc('quarter', d) AS DATE) AS default_quarter, CAST(m AS INTEGER) AS m, count(*) AS loans,
       CAST(sum(principal) AS DECIMAL(28,2)) AS exposure, CAST(sum(paid) AS DECIMAL(28,2)) AS recovered,
       CAST(sum(paid) AS DOUBLE) / CAST(sum(principal) AS DOUBLE) AS recovery_rate
FROM sums GROUP BY ALL
"""

RESERVE_POLICY_CHECK = f"""
WITH {ELIGIBLE_CTE}, {book_cte()},
res AS (SELECT r.* FROM ({RESERVES_LATEST_VERSION}) r JOIN eligible USING (loan_key)
        WHERE reserve_date IN (SELECT e FROM book_month_ends)),
both_sides AS (
  SELECT coalesce(b.loan_key, r.loan_key) AS loan_key, coalesce(b.snapshot_date, r.reserve_date) AS snapshot_date,
         r.loan_key IS NOT NULL AS reserved, r.reserve_type_id, b.principal, r.principal_reserve
  FROM book b FULL JOIN res r ON r.loan_key = b.loan_key AND r.reserve_date = b.snapshot_date
),
rated AS (
  SELECT s.*, l.branch_id, (SELECT p.rate FROM provisioning_rates p WHERE p.reserve_type_id = s.reserve_type_id AND p.valid_from <= s.snapshot_date
                            ORDER BY p.valid_from DESC, p.rate_key DESC LIMIT 1) AS rate
  FROM both_sides s JOIN loans l USING (loan_key)
),
needed AS (SELECT *, CAST(round(CAST(principal AS DECIMAL(20,2)) * rate * 0.01, 2) AS DECIMAL(18,2)) AS required FROM rated)
SELECT loan_key, snapshot_date, branch_id, reserve_type_id, principal, principal_reserve, rate, required,
       CASE WHEN NOT reserved THEN 'no_reserve' WHEN principal IS NULL THEN 'no_balance' WHEN rate IS NULL THEN 'no_rate'
            WHEN principal_reserve < required THEN 'short' WHEN principal_reserve > required THEN 'over' ELSE 'ok' END AS finding
FROM needed
"""

FIRST_PAYMENT_WATCH = _FPD_BASE + f""", hits AS (
  SELECT b.loan_key, min(s.loaded_at) AS reported_at
  FROM base b JOIN loan_states s ON s.loan_key = b.loan_key AND s.dpd > 0
   AND s.valid_from BETWEEN b.first_due_date + INTERVAL 1 DAY AND b.first_due_date + INTERVAL 15 DAY
  GROUP BY b.loan_key
)
SELECT b.loan_id, b.branch_id, b.first_due_date,
       CASE WHEN h.loan_key IS NOT NULL THEN 'default' WHEN b.first_due_date + INTERVAL 15 DAY <= DATE '2026-08-05' THEN 'passed' ELSE 'open' END AS outcome,
       h.reported_at
FROM base b LEFT JOIN hits h ON h.loan_key = b.loan_key
"""

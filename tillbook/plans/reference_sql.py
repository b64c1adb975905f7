"""Reference SQL for the reports, written for DuckDB over the raw extracts
registered as views under their table names.

These statements restate each report's rules in plain SQL, the way a
database-backed report would run them (per-group joins, correlated
filters), so they share no code with the Spark plans.  The test suite runs
both over the same tables and compares the results; they are checks, not
part of the Spark jobs.  Parameters are the reports' defaults: 2026-01-01 to
2026-03-31 and branch Saihat for one-branch reports.
"""

# Current version of each invoice with its posting timestamp, NULL-as-zero
# money, channel (a NULL customer is Home) and drill-down channel (a NULL
# customer is in none); payment rows once each; submitted-entry allocations.
_BASE = r"""
WITH
inv AS (
  SELECT name, customer, pos_profile, posting_date, posting_time, docstatus, is_pos, is_return,
         grand_total, paid_amount, change_amount,
         coalesce(paid_amount, 0) AS paid, coalesce(change_amount, 0) AS chg,
         CASE WHEN regexp_full_match(trim(posting_time), '\d{1,2}:\d{2}:\d{2}(\.\d{1,6})?')
               AND CAST(split_part(trim(posting_time), ':', 1) AS INTEGER) < 24
              THEN posting_date + TRY_CAST(trim(posting_time) AS TIME) END AS ts,
         CASE WHEN customer IN ('HUNGER STATION', 'KETA', 'JAHEZ', 'TO YOU') THEN 'Online Sales'
              WHEN customer = 'Walk-in Customer' THEN 'Counter Sales'
              ELSE 'Home Sales' END AS channel,
         CASE WHEN customer IS NULL THEN NULL
              WHEN customer IN ('HUNGER STATION', 'KETA', 'JAHEZ', 'TO YOU') THEN 'Online Sales'
              WHEN customer = 'Walk-in Customer' THEN 'Counter Sales'
              ELSE 'Home Sales' END AS dchannel
  FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY modified DESC) AS rn FROM sales_invoice)
  WHERE rn = 1
),
pay AS (SELECT DISTINCT name, parent, parenttype, parentfield, mode_of_payment, amount FROM invoice_payment),
till AS (SELECT * FROM pay WHERE parenttype = 'Sales Invoice' AND parentfield = 'payments'),
eref AS (
  SELECT r.name AS reference, r.parent AS entry, r.reference_doctype, r.reference_name, r.allocated_amount,
         r.advance_voucher_type, r.advance_voucher_no, e.mode_of_payment AS entry_mode,
         e.payment_type AS entry_type, e.posting_date AS entry_date
  FROM payment_reference r JOIN payment_entry e ON e.name = r.parent AND e.docstatus = 1
)
"""

# Group label parts: channel, return flag by suffix, last segment without
# ' (Return)' (what drill-downs match modes against).
_G2 = r"""
g2 AS (
  SELECT label, amount,
         CASE WHEN label LIKE '% (Return)' THEN 1 ELSE 0 END AS gr,
         split_part(label, ' - ', 1) AS gch,
         replace(string_split(label, ' - ')[-1], ' (Return)', '') AS mode_only
  FROM groups
)
"""

_VAT = "CAST(round(CAST(total AS DOUBLE) * 3 / 23, 2) AS DECIMAL(18,2))"


def _summary(cash_test: str, card_test: str) -> str:
    return f"""
fig AS (
  SELECT CAST(coalesce(sum(amount) FILTER (WHERE gch IN ('Counter Sales', 'Home Sales') AND {cash_test}), 0) AS DECIMAL(18,2)) AS cash,
         CAST(coalesce(sum(amount) FILTER (WHERE gch IN ('Counter Sales', 'Home Sales') AND NOT ({cash_test}) AND {card_test}), 0) AS DECIMAL(18,2)) AS card,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total
  FROM g2
),
summ AS (
  SELECT 1 AS section, 'Total Cash (Counter + Home)' AS name, cash AS amount FROM fig
  UNION ALL SELECT 2, 'Total Card (Counter + Home)', card FROM fig
  UNION ALL SELECT 3, 'Total W/O VAT', CAST(total - {_VAT} AS DECIMAL(18,2)) FROM fig
  UNION ALL SELECT 4, 'Total VAT (15%)', {_VAT} FROM fig
  UNION ALL SELECT 5, 'TOTAL', total FROM fig
)
"""


def _tree(details: str) -> str:
    return f"""
SELECT label AS name, CAST(amount AS DECIMAL(18,2)) AS amount, NULL AS invoice, NULL AS parent,
       0 AS indent, 0 AS section, label AS group_label, gr AS is_return FROM g2
UNION ALL
SELECT inv, CAST(amt AS DECIMAL(18,2)), inv, label, 1, 0, label, gr FROM {details}
UNION ALL
SELECT name, amount, NULL, NULL, 0, section, NULL, 0 FROM summ
"""


# -- residual ---------------------------------------------------------------------

_RESIDUAL = _BASE + r""",
s AS (
  SELECT * FROM inv
  WHERE docstatus = 1 AND ts BETWEEN TIMESTAMP '2026-01-01 03:00:00' AND TIMESTAMP '2026-04-01 03:00:00'
),
nc AS (
  SELECT parent, sum(amount) FILTER (WHERE mode_of_payment IS NOT NULL AND lower(mode_of_payment) NOT LIKE 'cash%') AS nc
  FROM pay GROUP BY parent
),
rrows AS (
  SELECT s.name AS invoice, t.name AS payment_row, t.mode_of_payment, s.is_return, s.dchannel, s.grand_total,
         s.channel || ' - ' || coalesce(t.mode_of_payment, 'Credit Sale')
           || CASE WHEN s.is_return = 1 THEN ' (Return)' ELSE '' END AS label,
         CASE WHEN s.is_return = 1 THEN s.grand_total
              WHEN t.mode_of_payment IS NULL THEN s.grand_total
              WHEN lower(t.mode_of_payment) LIKE 'cash%' THEN s.paid - s.chg - coalesce(nc.nc, 0)
              ELSE t.amount END AS amt
  FROM s LEFT JOIN till t ON t.parent = s.name LEFT JOIN nc ON nc.parent = s.name
),
groups AS (SELECT label, sum(amt) AS amount FROM rrows GROUP BY label),
""" + _G2 + r""",
cand AS (
  SELECT g.label, g.gr, g.mode_only, c.name AS inv, c.grand_total, c.paid, c.chg, t.name AS prow, t.amount
  FROM g2 g
  JOIN s c ON c.dchannel = g.gch AND c.is_return = g.gr
  LEFT JOIN till t ON t.parent = c.name AND t.mode_of_payment = g.mode_only
),
det AS (
  SELECT cand.label, cand.gr, cand.inv,
         CASE WHEN gr = 1 OR mode_only = 'Credit Sale' THEN grand_total
              WHEN lower(mode_only) LIKE 'cash%' THEN paid - chg - coalesce(nc.nc, 0)
              ELSE amount END AS amt
  FROM cand LEFT JOIN nc ON nc.parent = cand.inv
  WHERE gr = 1 OR (mode_only = 'Credit Sale' AND prow IS NULL) OR (mode_only <> 'Credit Sale' AND prow IS NOT NULL)
),
det_nz AS (SELECT * FROM det WHERE amt IS NOT NULL AND amt <> 0),
""" + _summary("mode_only LIKE 'Cash%'", "mode_only <> 'Credit Sale'")

RESIDUAL_REPORT_SQL = _RESIDUAL + _tree("det_nz")
RESIDUAL_GROUP_SUBTOTALS_SQL = _RESIDUAL + "SELECT label AS group_label, gr AS is_return, CAST(amount AS DECIMAL(18,2)) AS amount FROM g2"
RESIDUAL_DETAILS_SQL = _RESIDUAL + "SELECT label AS group_label, inv AS invoice, CAST(amt AS DECIMAL(18,2)) AS amount FROM det_nz"
RESIDUAL_AMOUNTS_SQL = _RESIDUAL + "SELECT invoice, payment_row, label, CAST(amt AS DECIMAL(18,2)) AS amount FROM rrows"
RESIDUAL_CASH_CARD_SQL = _RESIDUAL + "SELECT cash AS total_cash, card AS total_card FROM fig"

# -- residual per branch and business day -------------------------------------------

RESIDUAL_BY_BRANCH_DAY_SQL = _BASE + r""",
days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY)),
s AS (
  SELECT inv.*, days.d AS business_date FROM inv
  JOIN days ON inv.ts BETWEEN days.d + INTERVAL 3 HOUR AND days.d + INTERVAL 27 HOUR
  WHERE docstatus = 1 AND pos_profile IS NOT NULL
),
nc AS (
  SELECT parent, sum(amount) FILTER (WHERE mode_of_payment IS NOT NULL AND lower(mode_of_payment) NOT LIKE 'cash%') AS nc
  FROM pay GROUP BY parent
)
SELECT s.pos_profile, s.business_date,
       s.channel || ' - ' || coalesce(t.mode_of_payment, 'Credit Sale') || CASE WHEN s.is_return = 1 THEN ' (Return)' ELSE '' END AS group_label,
       CAST(sum(CASE WHEN s.is_return = 1 THEN s.grand_total
                     WHEN t.mode_of_payment IS NULL THEN s.grand_total
                     WHEN lower(t.mode_of_payment) LIKE 'cash%' THEN s.paid - s.chg - coalesce(nc.nc, 0)
                     ELSE t.amount END) AS DECIMAL(18,2)) AS amount
FROM s LEFT JOIN till t ON t.parent = s.name LEFT JOIN nc ON nc.parent = s.name
GROUP BY ALL
"""

# -- precedence ------------------------------------------------------------------------

_PRECEDENCE = _BASE + r""",
s AS (
  SELECT * FROM inv
  WHERE docstatus = 1 AND pos_profile = 'Saihat'
    AND ts BETWEEN TIMESTAMP '2026-01-01 04:00:00' AND TIMESTAMP '2026-04-01 04:00:00'
),
pbm AS (SELECT p.parent AS inv, p.mode_of_payment AS mode, sum(p.amount) AS amt FROM pay p JOIN s ON s.name = p.parent GROUP BY ALL),
ebm AS (
  SELECT r.reference_name AS inv, r.entry_mode AS mode, sum(r.allocated_amount) AS amt
  FROM eref r JOIN s ON s.name = r.reference_name
  WHERE r.reference_doctype = 'Sales Invoice' GROUP BY ALL
),
dual AS (
  SELECT s.name AS inv, s.channel, s.dchannel, s.is_return, s.grand_total, s.chg,
         pbm.mode AS pos_mode, pbm.amt AS pos_amount, ebm.mode AS entry_mode, ebm.amt AS entry_amount
  FROM s LEFT JOIN pbm ON pbm.inv = s.name LEFT JOIN ebm ON ebm.inv = s.name
),
val AS (
  SELECT d.*, coalesce(entry_mode, pos_mode) AS label_mode,
         CASE WHEN entry_amount IS NOT NULL THEN entry_amount
              WHEN m.type = 'Cash' THEN pos_amount - chg
              WHEN pos_amount IS NOT NULL THEN pos_amount
              ELSE grand_total END AS amt
  FROM dual d LEFT JOIN mode_of_payment m ON m.name = d.pos_mode
),
lab AS (
  SELECT *, channel || ' - ' || coalesce(label_mode, 'Credit Sale') || CASE WHEN is_return = 1 THEN ' (Return)' ELSE '' END AS label
  FROM val
),
groups AS (SELECT label, sum(amt) AS amount FROM lab GROUP BY label),
""" + _G2 + r""",
det AS (
  SELECT g.label, g.gr, l.inv, sum(l.amt) AS amt
  FROM g2 g JOIN lab l ON l.dchannel = g.gch AND l.is_return = g.gr
   AND CASE WHEN g.mode_only = 'Credit Sale' THEN l.entry_mode IS NULL AND l.pos_mode IS NULL
            ELSE coalesce(l.entry_mode = g.mode_only, false) OR coalesce(l.pos_mode = g.mode_only, false) END
  GROUP BY ALL
  HAVING sum(l.amt) <> 0
),
""" + _summary("mode_only LIKE '%Cash%'", "mode_only <> 'Credit Sale'")

PRECEDENCE_REPORT_SQL = _PRECEDENCE + _tree("det")
PRECEDENCE_AMOUNTS_SQL = _PRECEDENCE + "SELECT inv AS invoice, pos_mode, entry_mode, label_mode, CAST(amt AS DECIMAL(18,2)) AS amount FROM lab"
PRECEDENCE_DETAILS_SQL = _PRECEDENCE + "SELECT label AS group_label, inv AS invoice, CAST(amt AS DECIMAL(18,2)) AS amount FROM det"
PRECEDENCE_CASH_CARD_SQL = _PRECEDENCE + "SELECT cash AS total_cash, card AS total_card FROM fig"

# -- till only ---------------------------------------------------------------------------

_POS_ONLY = _BASE + r""",
s AS (
  SELECT * FROM inv
  WHERE docstatus = 1 AND is_pos = 1 AND pos_profile = 'Saihat'
    AND posting_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
),
prow AS (
  SELECT s.name AS inv, t.name AS payment_row, t.mode_of_payment AS mode, s.is_return, s.grand_total,
         CASE WHEN s.customer = 'Home Sales Customer' THEN 'Home Sales'
              WHEN s.customer = 'Walk-in Customer' THEN 'Counter Sales'
              ELSE 'Online Sales' END
           || ' - ' || coalesce(t.mode_of_payment, 'Credit Sale')
           || CASE WHEN s.is_return = 1 THEN ' (Return)' ELSE '' END AS label,
         CASE WHEN t.mode_of_payment IS NULL THEN s.grand_total ELSE coalesce(t.amount, 0) - s.chg END AS amt
  FROM s LEFT JOIN till t ON t.parent = s.name
),
groups AS (SELECT label, sum(amt) AS amount FROM prow GROUP BY label),
""" + _G2 + r""",
det AS (
  SELECT g.label, g.gr, r.inv, r.grand_total AS amt
  FROM g2 g JOIN prow r ON r.is_return = g.gr
   AND (coalesce(r.mode, 'Credit Sale') = g.mode_only OR (r.mode IS NULL AND g.label LIKE '%Credit Sale%'))
),
summ AS (SELECT 1 AS section, 'x' AS name, CAST(0 AS DECIMAL(18,2)) AS amount WHERE false)
"""

POS_ONLY_REPORT_SQL = _POS_ONLY + _tree("det")
POS_ONLY_AMOUNTS_SQL = _POS_ONLY + "SELECT inv AS invoice, payment_row, CAST(amt AS DECIMAL(18,2)) AS amount FROM prow"

# -- ledgers ---------------------------------------------------------------------------------

_HOME = "(customer IS NOT NULL AND customer NOT IN ('HUNGER STATION', 'KETA', 'JAHEZ', 'TO YOU', 'Walk-in Customer'))"
_AGGREGATOR_COLUMNS = """
  CAST(CASE WHEN customer = 'HUNGER STATION' THEN grand_total ELSE 0 END AS DECIMAL(18,2)) AS hunger_station,
  CAST(CASE WHEN customer = 'KETA' THEN grand_total ELSE 0 END AS DECIMAL(18,2)) AS keeta,
  CAST(CASE WHEN customer = 'JAHEZ' THEN grand_total ELSE 0 END AS DECIMAL(18,2)) AS jahez,
  CAST(CASE WHEN customer = 'TO YOU' THEN grand_total ELSE 0 END AS DECIMAL(18,2)) AS to_you"""

LEDGER_BASIC_SQL = _BASE + r""",
s AS (SELECT * FROM inv WHERE docstatus = 1 AND posting_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'),
f AS (
  SELECT parent, sum(amount) FILTER (WHERE mode_of_payment = 'Card') AS card,
         bool_or(lower(mode_of_payment) LIKE 'cash%') AS has_cash
  FROM pay GROUP BY parent
)
SELECT posting_date, pos_profile, name AS invoice, grand_total,
  CAST(CASE WHEN customer = 'Walk-in Customer' AND coalesce(has_cash, false) THEN paid - chg - coalesce(card, 0) ELSE 0 END AS DECIMAL(18,2)) AS walkin_cash,
  CAST(CASE WHEN customer = 'Walk-in Customer' THEN coalesce(card, 0) ELSE 0 END AS DECIMAL(18,2)) AS walkin_card,
  CAST(CASE WHEN """ + _HOME + r""" AND coalesce(has_cash, false) THEN paid - chg - coalesce(card, 0) ELSE 0 END AS DECIMAL(18,2)) AS home_cash,
  CAST(CASE WHEN """ + _HOME + r""" THEN coalesce(card, 0) ELSE 0 END AS DECIMAL(18,2)) AS home_card,
""" + _AGGREGATOR_COLUMNS + r"""
FROM s LEFT JOIN f ON f.parent = s.name
"""

_BRANCH_LEDGER = _BASE + r""",
bm(branch, mode, cls) AS (VALUES
  ('Saihat', 'Cash-Saihat', 'cash'), ('Faisaliya', 'Cash-FA', 'cash'), ('Doha', 'Cash-Doha', 'cash'),
  ('Saihat', 'Card-SA', 'card'), ('Saihat', 'Card-FA', 'card'), ('Faisaliya', 'Card-FA', 'card'),
  ('Doha', 'Card-DO', 'card'), ('Doha', 'Card-FA', 'card')),
s AS (
  SELECT * FROM inv
  WHERE docstatus = 1 AND ts BETWEEN TIMESTAMP '2026-01-01 03:00:00' AND TIMESTAMP '2026-04-01 03:00:00'
),
f AS (
  SELECT s.name AS inv,
         sum(p.amount) FILTER (WHERE bm.cls = 'card') AS card,
         bool_or(coalesce(bm.cls = 'cash', false)) AS cash_branch,
         bool_or(lower(p.mode_of_payment) LIKE 'cash%') AS cash_prefix,
         bool_or(coalesce(p.mode_of_payment IN ('Cash-Saihat', 'Cash-FA', 'Cash-Doha', 'Card-SA', 'Card-FA', 'Card-DO'), false)) AS known
  FROM s JOIN pay p ON p.parent = s.name
  LEFT JOIN bm ON bm.branch = s.pos_profile AND bm.mode = p.mode_of_payment
  GROUP BY s.name
),
er AS (
  SELECT reference_name AS inv, sum(allocated_amount) AS amt,
         max({'k': lower(entry_mode), 'm': entry_mode}) FILTER (WHERE entry_mode IS NOT NULL) AS top
  FROM eref WHERE reference_doctype = 'Sales Invoice' GROUP BY reference_name
),
er2 AS (
  SELECT inv, amt,
         CASE WHEN lower(top.m) LIKE 'cash%' THEN 'Cash'
              WHEN lower(top.m) LIKE 'card%' OR lower(top.m) LIKE 'mada%' OR lower(top.m) LIKE 'visa%' THEN 'Card'
              ELSE top.m END AS cls
  FROM er
),
j AS (
  SELECT s.*, coalesce(f.card, 0) AS card, coalesce(f.cash_branch, false) AS cash_branch,
         coalesce(f.cash_prefix, false) AS cash_prefix, coalesce(f.known, false) AS known,
         er2.inv IS NOT NULL AS has_entry, er2.amt AS entry_amount, er2.cls AS entry_class
  FROM s LEFT JOIN f ON f.inv = s.name LEFT JOIN er2 ON er2.inv = s.name
),
led AS (
  SELECT ts, posting_date, pos_profile, name AS invoice, grand_total,
    CAST(CASE WHEN customer = 'Walk-in Customer' AND cash_branch THEN paid - chg - card ELSE 0 END AS DECIMAL(18,2)) AS walkin_cash,
    CAST(CASE WHEN customer = 'Walk-in Customer' THEN card ELSE 0 END AS DECIMAL(18,2)) AS walkin_card,
    CAST(CASE WHEN """ + _HOME + r""" AND (cash_branch OR coalesce(entry_class = 'Cash', false))
              THEN CASE WHEN card > 0 THEN paid - chg - card WHEN has_entry THEN entry_amount ELSE grand_total END
              ELSE 0 END AS DECIMAL(18,2)) AS home_cash,
    CAST(CASE WHEN """ + _HOME + r""" AND (card > 0 OR coalesce(entry_class = 'Card', false))
              THEN CASE WHEN card > 0 THEN card WHEN has_entry THEN entry_amount ELSE grand_total END
              ELSE 0 END AS DECIMAL(18,2)) AS home_card,
    CAST(CASE WHEN """ + _HOME + r""" AND NOT known AND NOT has_entry THEN grand_total ELSE 0 END AS DECIMAL(18,2)) AS home_credit,
""" + _AGGREGATOR_COLUMNS + r""",
    cash_prefix, cash_branch, known, has_entry, card, entry_class, entry_amount
  FROM j
)
"""

LEDGER_BRANCH_SQL = _BRANCH_LEDGER + r"""
SELECT posting_date, pos_profile, invoice, grand_total, walkin_cash, walkin_card, home_cash, home_card, home_credit,
       hunger_station, keeta, jahez, to_you
FROM led
"""
HAS_CASH_PAYMENT_SQL = _BRANCH_LEDGER + "SELECT invoice, cash_prefix AS cash_by_prefix, cash_branch AS cash_by_branch FROM led"
NO_KNOWN_PAYMENT_SQL = _BRANCH_LEDGER + "SELECT invoice, NOT known AND NOT has_entry AS no_known FROM led"
INVOICE_TOTALS_LEFT_SQL = _BRANCH_LEDGER + "SELECT invoice, CAST(card AS DECIMAL(18,2)) AS card, entry_class, CAST(entry_amount AS DECIMAL(18,2)) AS entry_amount FROM led"

# -- allocation ---------------------------------------------------------------------------------

_ALLOCATION = _BASE + r""",
s AS (
  SELECT * FROM inv
  WHERE docstatus = 1 AND pos_profile = 'Saihat'
    AND ts BETWEEN TIMESTAMP '2026-01-01 04:00:00' AND TIMESTAMP '2026-04-01 04:00:00'
),
wh AS (SELECT warehouse FROM pos_profile WHERE name = 'Saihat'),
refs AS (
  SELECT r.*, s.name AS inv,
         coalesce(r.advance_voucher_type = 'Sales Order' AND o.name IS NOT NULL
                  AND o.set_warehouse = (SELECT warehouse FROM wh), false) AS is_adv
  FROM eref r JOIN s ON s.name = r.reference_name
  LEFT JOIN sales_order o ON o.name = r.advance_voucher_no
  WHERE r.reference_doctype = 'Sales Invoice'
),
pbm AS (SELECT p.parent AS inv, p.mode_of_payment AS mode, sum(p.amount) AS amt FROM pay p JOIN s ON s.name = p.parent GROUP BY ALL),
tend AS (
  SELECT inv, mode, amt FROM pbm
  UNION ALL SELECT inv, entry_mode, allocated_amount FROM refs WHERE NOT is_adv
),
buckets AS (
  SELECT t.inv,
         CASE WHEN cm.name IS NOT NULL THEN 'cash' ELSE 'tender' END AS kind,
         CASE WHEN cm.name IS NOT NULL THEN NULL ELSE t.mode END AS mode,
         sum(t.amt) AS amt
  FROM tend t LEFT JOIN (SELECT name FROM mode_of_payment WHERE type = 'Cash') cm ON cm.name = t.mode
  GROUP BY ALL
  UNION ALL
  SELECT inv, 'advance', NULL, sum(allocated_amount) FROM refs WHERE is_adv GROUP BY inv
),
agg AS (
  SELECT inv, sum(amt) FILTER (WHERE kind = 'cash') AS cash, sum(amt) FILTER (WHERE kind = 'tender') AS tsum,
         sum(amt) FILTER (WHERE kind = 'advance') AS asum
  FROM buckets GROUP BY inv
),
bal AS (
  SELECT s.name AS inv, s.channel || CASE WHEN s.is_return = 1 THEN ' - Return' ELSE '' END AS head,
         coalesce(agg.cash, 0) AS cash,
         CASE WHEN s.is_return = 0 AND coalesce(agg.cash, 0) > 0 AND s.change_amount IS NOT NULL AND s.change_amount <> 0
              THEN greatest(coalesce(agg.cash, 0) - s.change_amount, 0) ELSE coalesce(agg.cash, 0) END AS net,
         s.grand_total - coalesce(agg.asum, 0)
           - CASE WHEN s.is_return = 0 AND coalesce(agg.cash, 0) > 0 AND s.change_amount IS NOT NULL AND s.change_amount <> 0
                  THEN greatest(coalesce(agg.cash, 0) - s.change_amount, 0) ELSE coalesce(agg.cash, 0) END
           - coalesce(agg.tsum, 0) AS balance,
         CASE WHEN s.is_return = 1 AND s.grand_total > 0 THEN -1 ELSE 1 END AS sgn
  FROM s LEFT JOIN agg ON agg.inv = s.name
),
oa AS (
  SELECT DISTINCT r.entry, o.name AS ord, r.allocated_amount AS amt, r.entry_mode AS mode, o.customer
  FROM eref r JOIN sales_order o ON o.name = r.reference_name
  WHERE r.reference_doctype = 'Sales Order' AND r.entry_type = 'Receive'
    AND r.entry_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
    AND o.set_warehouse = (SELECT warehouse FROM wh)
),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry ORDER BY ord DESC, amt DESC) AS rn FROM oa) WHERE rn = 1
),
lines AS (
  SELECT 'advance' AS kind, b.head || ' - Sales Advance - ' || coalesce(r.entry_mode, 'None') AS label,
         r.advance_voucher_no AS name, NULL AS invoice, r.allocated_amount * b.sgn AS amt
  FROM refs r JOIN bal b ON b.inv = r.inv WHERE r.is_adv
  UNION ALL
  SELECT 'cash', head || ' - Cash', inv, inv, net * sgn FROM bal WHERE net > 0
  UNION ALL
  SELECT 'tender', b.head || ' - ' || coalesce(k.mode, 'None'), b.inv, b.inv, k.amt * b.sgn
  FROM buckets k JOIN bal b ON b.inv = k.inv WHERE k.kind = 'tender' AND k.amt > 0
  UNION ALL
  SELECT 'credit', head || ' - Credit Sale', inv, inv, balance * sgn FROM bal WHERE balance > 0
  UNION ALL
  SELECT 'open_advance',
         CASE WHEN customer IN ('HUNGER STATION', 'KETA', 'JAHEZ', 'TO YOU') THEN 'Online Sales'
              WHEN customer = 'Walk-in Customer' THEN 'Counter Sales' ELSE 'Home Sales' END
           || ' - Sales Advance - ' || coalesce(mode, 'None'),
         ord, NULL, amt
  FROM one WHERE entry NOT IN (SELECT entry FROM refs WHERE is_adv)
),
groups AS (SELECT label, sum(amt) AS amount FROM lines GROUP BY label),
ga AS (
  SELECT label, amount, string_split(label, ' - ') AS parts FROM groups
),
g2 AS (
  SELECT label, amount,
         CASE WHEN len(parts) >= 2 AND parts[2] = 'Return' THEN 1 ELSE 0 END AS gr,
         parts[1] AS gch,
         array_to_string(list_slice(parts, CASE WHEN len(parts) >= 2 AND parts[2] = 'Return' THEN 3 ELSE 2 END, len(parts)), ' - ') AS tail
  FROM ga
),
det AS (SELECT l.label, g2.gr, l.name AS inv, l.invoice, l.amt FROM lines l JOIN g2 ON g2.label = l.label),
""" + _summary("tail LIKE '%Cash%'", "tail NOT LIKE '%Sales Advance%' AND tail <> 'Credit Sale'")

ALLOCATION_REPORT_SQL = _ALLOCATION + r"""
SELECT label AS name, CAST(amount AS DECIMAL(18,2)) AS amount, NULL AS invoice, NULL AS parent,
       0 AS indent, 0 AS section, label AS group_label, gr AS is_return FROM g2
UNION ALL
SELECT inv, CAST(amt AS DECIMAL(18,2)), invoice, label, 1, 0, label, gr FROM det
UNION ALL
SELECT name, amount, NULL, NULL, 0, section, NULL, 0 FROM summ
"""
COLLECTION_LINES_SQL = _ALLOCATION + "SELECT kind, label, name, invoice, CAST(amt AS DECIMAL(18,2)) AS amount FROM lines"
ALLOCATION_CASH_CARD_SQL = _ALLOCATION + "SELECT cash AS total_cash, card AS total_card FROM fig"
CREDIT_BALANCE_SQL = _ALLOCATION + "SELECT inv AS invoice, CAST(balance AS DECIMAL(18,2)) AS balance FROM bal"

# -- simple steps --------------------------------------------------------------------------------

SCAN_INVOICES_SQL = _BASE + r"""
SELECT name, customer, pos_profile, posting_date, ts AS posting_ts, docstatus, is_pos, is_return, grand_total,
       CAST(paid AS DECIMAL(18,2)) AS paid, CAST(chg AS DECIMAL(18,2)) AS change
FROM inv
"""
SALES_CHANNEL_SQL = _BASE + "SELECT name, customer, channel FROM inv"
CARD_AMOUNT_SQL = _BASE + r"""
SELECT parent AS invoice, CAST(sum(amount) AS DECIMAL(18,2)) AS card FROM pay WHERE mode_of_payment = 'Card' GROUP BY parent
"""
USER_DEFAULT_BRANCH_SQL = "SELECT user, min(parent) AS branch FROM pos_profile_user GROUP BY user"
INVOICE_PAYMENT_ROWS_SQL = _BASE + "SELECT name, parent, mode_of_payment, amount FROM till"
ENTRY_REFERENCES_SQL = _BASE + r"""
SELECT reference, entry, reference_doctype, reference_name, allocated_amount, advance_voucher_type, advance_voucher_no, entry_mode
FROM eref
"""
BUSINESS_DAY_RANGE_SQL = _BASE + r"""
SELECT name, ts AS posting_ts FROM inv
WHERE ts BETWEEN TIMESTAMP '2026-02-01 04:00:00' AND TIMESTAMP '2026-02-15 04:00:00'
"""
SUBMITTED_ONLY_SQL = _BASE + r"""
SELECT 'Sales Invoice' AS doc_type, name FROM inv WHERE docstatus = 1
UNION ALL
SELECT 'Payment Entry', name FROM payment_entry WHERE docstatus = 1
"""


# -- scope filters, rules and small lookups ------------------------------------------

POS_INVOICES_ONLY_SQL = _BASE + "SELECT name, docstatus FROM inv WHERE is_pos = 1"
ONE_BRANCH_SQL = _BASE + "SELECT name FROM inv WHERE pos_profile = 'Saihat'"
MANY_BRANCHES_SQL = _BASE + "SELECT name, pos_profile FROM inv WHERE pos_profile IN ('Saihat', 'Doha')"
CALENDAR_RANGE_SQL = _BASE + r"""
SELECT name, posting_date FROM inv WHERE posting_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-14'
"""
INVOICE_REFERENCES_SQL = r"""
SELECT name, parent, reference_name, allocated_amount FROM payment_reference WHERE reference_doctype = 'Sales Invoice'
"""
SALES_CHANNEL_LEGACY_SQL = _BASE + r"""
SELECT name, customer,
       CASE WHEN customer = 'Home Sales Customer' THEN 'Home Sales'
            WHEN customer = 'Walk-in Customer' THEN 'Counter Sales'
            ELSE 'Online Sales' END AS channel
FROM inv
"""
CASH_BY_NAME_SQL = _BASE + r"""
SELECT name, mode_of_payment, coalesce(lower(mode_of_payment) LIKE 'cash%', false) AS is_cash FROM till
"""

# Entry mode classes: Cash by prefix, else Card by one of three prefixes,
# else the name itself; prefixes ignore case.
_ENTRY_CLASS = r"""CASE WHEN lower({m}) LIKE 'cash%' THEN 'Cash'
            WHEN lower({m}) LIKE 'card%' OR lower({m}) LIKE 'mada%' OR lower({m}) LIKE 'visa%' THEN 'Card'
            ELSE {m} END"""

ENTRY_TENDER_CLASS_SQL = f"""
SELECT mode, {_ENTRY_CLASS.format(m="mode")} AS class
FROM (SELECT DISTINCT mode_of_payment AS mode FROM payment_entry)
"""
GROUP_LABEL_SQL = _RESIDUAL + "SELECT invoice, payment_row, label FROM rrows"
RETURN_SIGN_SQL = _BASE + "SELECT name, CASE WHEN is_return = 1 AND grand_total > 0 THEN -1 ELSE 1 END AS sign FROM inv"
CASH_MODES_SQL = "SELECT name AS mode FROM mode_of_payment WHERE type = 'Cash'"
BRANCH_WAREHOUSE_SQL = "SELECT name AS branch, warehouse FROM pos_profile"
MODE_TYPES_SQL = _BASE + r"""
SELECT p.name, p.mode_of_payment, m.type FROM pay p LEFT JOIN mode_of_payment m ON m.name = p.mode_of_payment
"""

# -- per-invoice tender aggregates -----------------------------------------------------

POS_BY_MODE_SQL = _PRECEDENCE + "SELECT inv AS invoice, mode, CAST(amt AS DECIMAL(18,2)) AS amount FROM pbm"
ENTRIES_BY_MODE_SQL = _PRECEDENCE + "SELECT inv AS invoice, mode, CAST(amt AS DECIMAL(18,2)) AS amount FROM ebm"
ENTRY_ROLLUP_SQL = _BASE + f""",
r AS (SELECT * FROM eref WHERE reference_doctype = 'Sales Invoice'),
top AS (
  SELECT reference_name, entry_mode AS top FROM (
    SELECT reference_name, entry_mode,
           row_number() OVER (PARTITION BY reference_name ORDER BY lower(entry_mode) DESC, entry_mode DESC) AS rn
    FROM r WHERE entry_mode IS NOT NULL)
  WHERE rn = 1
),
total AS (SELECT reference_name, sum(allocated_amount) AS amount FROM r GROUP BY reference_name)
SELECT total.reference_name AS invoice, {_ENTRY_CLASS.format(m="top")} AS class, CAST(amount AS DECIMAL(18,2)) AS amount
FROM total LEFT JOIN top USING (reference_name)
"""
NON_CASH_PAID_SQL = _RESIDUAL + r"""
SELECT s.name AS invoice, CAST(coalesce(nc.nc, 0) AS DECIMAL(18,2)) AS non_cash FROM s LEFT JOIN nc ON nc.parent = s.name
"""
BRANCH_CARD_AMOUNT_SQL = _BASE + r""",
cm(branch, mode) AS (
  VALUES ('Saihat', 'Card-SA'), ('Saihat', 'Card-FA'), ('Faisaliya', 'Card-FA'), ('Doha', 'Card-DO'), ('Doha', 'Card-FA')
)
SELECT i.name AS invoice, CAST(sum(p.amount) AS DECIMAL(18,2)) AS card
FROM inv i JOIN pay p ON p.parent = i.name JOIN cm ON cm.branch = i.pos_profile AND cm.mode = p.mode_of_payment
GROUP BY i.name
"""


# -- allocation steps ---------------------------------------------------------------

_ORDER_CHANNEL = r"""CASE WHEN customer IN ('HUNGER STATION', 'KETA', 'JAHEZ', 'TO YOU') THEN 'Online Sales'
            WHEN customer = 'Walk-in Customer' THEN 'Counter Sales' ELSE 'Home Sales' END"""

VALID_ADVANCES_SQL = _ALLOCATION + "SELECT reference, inv AS invoice, is_adv AS is_advance FROM refs"
APPLIED_ADVANCES_SQL = _ALLOCATION + r"""
SELECT r.reference, r.advance_voucher_no AS "order", r.inv AS invoice,
       b.head || ' - Sales Advance - ' || coalesce(r.entry_mode, 'None') AS label,
       CAST(r.allocated_amount * b.sgn AS DECIMAL(18,2)) AS amount
FROM refs r JOIN bal b ON b.inv = r.inv WHERE r.is_adv
"""
ORDER_ADVANCES_SQL = _ALLOCATION + r"""
SELECT r.reference, r.entry, o.name AS "order", CAST(r.allocated_amount AS DECIMAL(18,2)) AS amount,
       r.entry_mode AS mode, o.customer
FROM eref r JOIN sales_order o ON o.name = r.reference_name
WHERE r.reference_doctype = 'Sales Order' AND r.entry_type = 'Receive'
  AND r.entry_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
  AND o.set_warehouse = (SELECT warehouse FROM wh)
"""
DISTINCT_ADVANCES_SQL = _ALLOCATION + r"""
SELECT entry, ord AS "order", CAST(amt AS DECIMAL(18,2)) AS amount, mode, customer FROM oa
"""
ONE_ADVANCE_PER_ENTRY_SQL = _ALLOCATION + r"""
SELECT entry, ord AS "order", CAST(amt AS DECIMAL(18,2)) AS amount, mode, customer FROM one
"""
OPEN_ADVANCES_SQL = _ALLOCATION + f"""
SELECT entry, ord AS "order", {_ORDER_CHANNEL} || ' - Sales Advance - ' || coalesce(mode, 'None') AS label,
       CAST(amt AS DECIMAL(18,2)) AS amount
FROM one WHERE entry NOT IN (SELECT entry FROM refs WHERE is_adv)
"""
CASH_NET_OF_CHANGE_SQL = _ALLOCATION + r"""
SELECT inv AS invoice, CAST(cash AS DECIMAL(18,2)) AS cash, CAST(net AS DECIMAL(18,2)) AS net_cash FROM bal
"""
INVOICE_TENDERS_SQL = _ALLOCATION + "SELECT inv AS invoice, kind, mode, CAST(amt AS DECIMAL(18,2)) AS amount FROM buckets"
ALLOCATION_LABEL_SQL = _ALLOCATION + "SELECT kind, name AS doc, label FROM lines"
POSITIVE_LINES_SQL = _ALLOCATION + r"""
SELECT inv AS invoice, 'Cash' AS tail, CAST(net AS DECIMAL(18,2)) AS amount, coalesce(net > 0, false) AS kept FROM bal
UNION ALL
SELECT inv, coalesce(mode, 'None'), CAST(amt AS DECIMAL(18,2)), coalesce(amt > 0, false) FROM buckets WHERE kind = 'tender'
UNION ALL
SELECT inv, 'Credit Sale', CAST(balance AS DECIMAL(18,2)), coalesce(balance > 0, false) FROM bal
"""
PAYMENTS_IN_SCOPE_SQL = _ALLOCATION + r"""
SELECT 'till' AS source, p.name AS row_name, p.parent AS invoice, CAST(p.amount AS DECIMAL(18,2)) AS amount
FROM pay p JOIN s ON s.name = p.parent
UNION ALL
SELECT 'entry', reference, inv, CAST(allocated_amount AS DECIMAL(18,2)) FROM refs
"""

# -- residual, precedence and till-only steps ------------------------------------------

INVOICE_PAYMENTS_LEFT_SQL = _RESIDUAL + r"""
SELECT s.name AS invoice, t.name AS payment_row, t.mode_of_payment, t.amount FROM s LEFT JOIN till t ON t.parent = s.name
"""
NONZERO_DETAILS_SQL = RESIDUAL_DETAILS_SQL
INVOICE_DUAL_TENDERS_SQL = _PRECEDENCE + r"""
SELECT inv AS invoice, pos_mode, CAST(pos_amount AS DECIMAL(18,2)) AS pos_amount,
       entry_mode, CAST(entry_amount AS DECIMAL(18,2)) AS entry_amount
FROM dual
"""
DRILLDOWN_POS_ONLY_SQL = _POS_ONLY + "SELECT label AS group_label, inv AS invoice, CAST(amt AS DECIMAL(18,2)) AS amount FROM det"

# -- totals across reports ---------------------------------------------------------------
# Each report's statement runs as its own sub-query.

_TREES = {"allocation": _ALLOCATION, "precedence": _PRECEDENCE, "residual": _RESIDUAL}

REPORT_GRAND_TOTAL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, total FROM ({body} SELECT total FROM fig)" for name, body in _TREES.items()
)
VAT_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, section, name, amount FROM ({body} SELECT section, name, amount FROM summ)"
    for name, body in _TREES.items()
)
_MONEY_SUMS = ", ".join(
    f"CAST(coalesce(sum({c}), 0) AS DECIMAL(18,2)) AS {c}"
    for c in ["grand_total", "walkin_cash", "walkin_card", "home_cash", "home_card"]
)
_AGGREGATOR_SUMS = ", ".join(
    f"CAST(coalesce(sum({c}), 0) AS DECIMAL(18,2)) AS {c}" for c in ["hunger_station", "keeta", "jahez", "to_you"]
)
LEDGER_TOTALS_SQL = f"""
SELECT 'basic' AS ledger, {_MONEY_SUMS}, CAST(NULL AS DECIMAL(18,2)) AS home_credit, {_AGGREGATOR_SUMS}
FROM ({LEDGER_BASIC_SQL})
UNION ALL
SELECT 'branch', {_MONEY_SUMS}, CAST(coalesce(sum(home_credit), 0) AS DECIMAL(18,2)), {_AGGREGATOR_SUMS}
FROM ({LEDGER_BRANCH_SQL})
"""


# -- ledger columns ---------------------------------------------------------------------

AGGREGATOR_COLUMNS_SQL = f"SELECT invoice, hunger_station, keeta, jahez, to_you FROM ({LEDGER_BASIC_SQL})"
LEDGER_CASH_CARD_SQL = f"SELECT invoice, walkin_cash, walkin_card, home_cash, home_card FROM ({LEDGER_BASIC_SQL})"
BRANCH_WALKIN_SPLIT_SQL = _BRANCH_LEDGER + "SELECT invoice, walkin_cash, walkin_card FROM led"
BRANCH_HOME_CASH_SQL = _BRANCH_LEDGER + "SELECT invoice, home_cash FROM led"
BRANCH_HOME_CARD_SQL = _BRANCH_LEDGER + "SELECT invoice, home_card FROM led"
BRANCH_HOME_CREDIT_SQL = _BRANCH_LEDGER + "SELECT invoice, home_credit FROM led"

# -- orderings ----------------------------------------------------------------------------

SORT_LEDGER_BY_DATE_SQL = f"""
SELECT invoice, CAST(row_number() OVER (ORDER BY posting_date DESC, invoice DESC) AS INTEGER) AS rank
FROM ({LEDGER_BASIC_SQL})
"""
SORT_LEDGER_BY_TIME_SQL = _BRANCH_LEDGER + r"""
SELECT invoice, CAST(row_number() OVER (ORDER BY ts DESC, invoice DESC) AS INTEGER) AS rank FROM led
"""
SORT_DETAILS_SQL = _PRECEDENCE + r"""
SELECT label AS group_label, inv AS invoice, CAST(row_number() OVER (PARTITION BY label ORDER BY inv) AS INTEGER) AS rank
FROM det
"""
_GROUP_ORDER = {"allocation": "label", "precedence": "lower(label), label", "residual": "lower(label), label"}
SORT_GROUPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, label AS group_label, CAST(row_number() OVER (ORDER BY {_GROUP_ORDER[name]}) AS INTEGER) AS rank"
    f" FROM ({body} SELECT label FROM g2)"
    for name, body in _TREES.items()
)
SORT_RETURNS_LAST_SQL = _POS_ONLY + r"""
SELECT label AS group_label, gr AS is_return, CAST(row_number() OVER (ORDER BY gr, label) AS INTEGER) AS rank FROM g2
"""

# -- ordered trees and the receipt ---------------------------------------------------------
# Ascending sorts put NULLs first, as Spark does.

REPORT_TREE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY section, lower(group_label) NULLS FIRST, group_label NULLS FIRST, indent, name NULLS FIRST, amount NULLS FIRST) AS INTEGER) AS line_no,
       name, amount, invoice, parent, indent, section, group_label, is_return
FROM ({RESIDUAL_REPORT_SQL})
"""
_RECEIPT = f"""
SELECT CAST(row_number() OVER (ORDER BY section, group_label NULLS FIRST, indent, name NULLS FIRST, amount NULLS FIRST) AS INTEGER) AS line_no,
       name, CAST(CAST(coalesce(amount, 0) AS DECIMAL(18,2)) AS VARCHAR) AS amount_text,
       CASE WHEN section > 0 THEN CASE WHEN name LIKE '%VAT%' THEN 'summary' ELSE '' END
            WHEN indent = 0 THEN 'parent' ELSE 'child' END AS row_class,
       amount
FROM ({ALLOCATION_REPORT_SQL})
"""
RECEIPT_LINES_SQL = f"SELECT line_no, name, amount_text, row_class FROM ({_RECEIPT})"
RECEIPT_HEADLINE_SQL = f"""
SELECT CAST(coalesce(arg_max(amount, line_no) FILTER (WHERE upper(name) LIKE '%TOTAL%'), 0) AS DECIMAL(18,2)) AS total_sales,
       CAST(coalesce(arg_max(amount, line_no) FILTER (WHERE name LIKE '%Total Cash%'), 0) AS DECIMAL(18,2)) AS total_cash,
       CAST(coalesce(arg_max(amount, line_no) FILTER (WHERE name LIKE '%Total Card%'), 0) AS DECIMAL(18,2)) AS total_card
FROM ({_RECEIPT})
"""


# -- per business day ----------------------------------------------------------------------
# Every ledger row under each 03:00 business day whose window holds it; an
# invoice exactly on the cutoff falls in two days.

LEDGER_BRANCH_DAILY_EXPORT_SQL = _BRANCH_LEDGER + r""",
days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT days.d AS business_date, posting_date, pos_profile, invoice, grand_total, walkin_cash, walkin_card,
       home_cash, home_card, home_credit, hunger_station, keeta, jahez, to_you
FROM led JOIN days ON led.ts BETWEEN days.d + INTERVAL 3 HOUR AND days.d + INTERVAL 27 HOUR
"""

LEDGER_BRANCH_TOTALS_BY_DAY_SQL = f"""
SELECT pos_profile, business_date,
       CAST(coalesce(sum(COLUMNS(* EXCLUDE (business_date, posting_date, pos_profile, invoice))), 0) AS DECIMAL(18,2))
FROM ({LEDGER_BRANCH_DAILY_EXPORT_SQL}) GROUP BY pos_profile, business_date
"""

# Deposits no submitted invoice has used by the end of March.
OPEN_ADVANCES_AGING_SQL = r"""
WITH pe AS (SELECT DISTINCT name, posting_date, payment_type FROM payment_entry WHERE docstatus = 1),
cur AS (SELECT name, arg_max(docstatus, modified) AS docstatus, arg_max(posting_date, modified) AS posting_date
        FROM sales_invoice GROUP BY name),
dep AS (SELECT DISTINCT r.parent AS entry, r.reference_name AS so, r.allocated_amount AS amt, pe.posting_date AS d
        FROM payment_reference r JOIN pe ON pe.name = r.parent
        WHERE r.reference_doctype = 'Sales Order' AND r.allocated_amount > 0
          AND pe.payment_type = 'Receive' AND pe.posting_date <= DATE '2026-03-31')
SELECT p.name AS pos_profile, o.name AS "order", o.customer, CAST(sum(amt) AS DECIMAL(18,2)) AS open_amount,
       min(d) AS oldest_date, CAST(DATE '2026-03-31' - min(d) AS INTEGER) AS days_outstanding
FROM dep JOIN (SELECT DISTINCT name, customer, set_warehouse FROM sales_order) o ON o.name = dep.so
JOIN (SELECT DISTINCT name, warehouse FROM pos_profile) p ON p.warehouse = o.set_warehouse
WHERE NOT EXISTS (SELECT 1 FROM payment_reference r JOIN cur ON cur.name = r.reference_name
                  WHERE r.parent = dep.entry AND r.reference_doctype = 'Sales Invoice'
                    AND r.advance_voucher_type = 'Sales Order' AND r.advance_voucher_no = dep.so
                    AND cur.docstatus = 1 AND cur.posting_date <= DATE '2026-03-31')
GROUP BY p.name, o.name, o.customer
"""

# -- curation --------------------------------------------------------------------------------

LOAD_SALES_INVOICES_SQL = r"""
WITH cur AS (
  SELECT * EXCLUDE (rn),
         CASE WHEN regexp_full_match(trim(posting_time), '\d{1,2}:\d{2}:\d{2}(\.\d{1,6})?')
               AND CAST(split_part(trim(posting_time), ':', 1) AS INTEGER) < 24
              THEN posting_date + TRY_CAST(trim(posting_time) AS TIME) END AS posting_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY modified DESC) AS rn FROM sales_invoice)
  WHERE rn = 1
)
SELECT name, customer, pos_profile, posting_date, posting_time, posting_ts, docstatus, is_pos, is_return,
       grand_total, paid_amount, change_amount, remarks, modified,
       posting_ts IS NOT NULL AND coalesce(docstatus IN (0, 1, 2), false)
         AND coalesce(is_pos IN (0, 1), false) AND coalesce(is_return IN (0, 1), false) AS valid
FROM cur
"""
LOAD_INVOICE_PAYMENTS_SQL = r"""
SELECT DISTINCT p.name, p.parent, p.parenttype, p.parentfield, p.idx, p.mode_of_payment, p.amount,
       NOT EXISTS (SELECT 1 FROM sales_invoice i WHERE i.name = p.parent) AS orphan
FROM invoice_payment p
"""
LOAD_PAYMENT_ENTRIES_SQL = r"""
SELECT r.name, r.parent, r.idx, r.reference_doctype, r.reference_name, r.allocated_amount, r.advance_voucher_type,
       r.advance_voucher_no, e.docstatus, e.payment_type, e.mode_of_payment AS entry_mode, e.posting_date AS entry_date,
       e.name IS NOT NULL AS entry_found
FROM payment_reference r LEFT JOIN payment_entry e ON e.name = r.parent
"""


# -- allocation for every branch and business day ---------------------------------------------
# The one-branch, one-day allocation report restated with (p, d) = (branch,
# business day) on every row: each profile's own warehouse decides its
# advances, invoices exactly on 04:00 fall in both days, open advances take
# their entry's calendar day and every branch owning the order's warehouse.

_ALLOCATION_BY_DAY = _BASE + r""",
days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS d),
br AS (SELECT name AS p, warehouse AS wh, disabled FROM pos_profile),
s AS (
  SELECT br.p, days.d, br.wh, inv.*
  FROM inv JOIN br ON inv.pos_profile = br.p
  JOIN days ON inv.ts BETWEEN days.d + INTERVAL 4 HOUR AND days.d + INTERVAL 28 HOUR
  WHERE inv.docstatus = 1
),
refs AS (
  SELECT r.*, s.p, s.d, s.name AS inv,
         coalesce(r.advance_voucher_type = 'Sales Order' AND o.name IS NOT NULL AND o.set_warehouse = s.wh, false) AS is_adv
  FROM eref r JOIN s ON s.name = r.reference_name
  LEFT JOIN sales_order o ON o.name = r.advance_voucher_no
  WHERE r.reference_doctype = 'Sales Invoice'
),
pbm AS (
  SELECT s.p, s.d, q.parent AS inv, q.mode_of_payment AS mode, sum(q.amount) AS amt
  FROM pay q JOIN s ON s.name = q.parent GROUP BY ALL
),
tend AS (
  SELECT p, d, inv, mode, amt FROM pbm
  UNION ALL SELECT p, d, inv, entry_mode, allocated_amount FROM refs WHERE NOT is_adv
),
buckets AS (
  SELECT t.p, t.d, t.inv,
         CASE WHEN cm.name IS NOT NULL THEN 'cash' ELSE 'tender' END AS kind,
         CASE WHEN cm.name IS NOT NULL THEN NULL ELSE t.mode END AS mode,
         sum(t.amt) AS amt
  FROM tend t LEFT JOIN (SELECT name FROM mode_of_payment WHERE type = 'Cash') cm ON cm.name = t.mode
  GROUP BY ALL
  UNION ALL
  SELECT p, d, inv, 'advance', NULL, sum(allocated_amount) FROM refs WHERE is_adv GROUP BY p, d, inv
),
agg AS (
  SELECT p, d, inv, sum(amt) FILTER (WHERE kind = 'cash') AS cash, sum(amt) FILTER (WHERE kind = 'tender') AS tsum,
         sum(amt) FILTER (WHERE kind = 'advance') AS asum
  FROM buckets GROUP BY p, d, inv
),
bal0 AS (
  SELECT s.p, s.d, s.name AS inv, s.channel || CASE WHEN s.is_return = 1 THEN ' - Return' ELSE '' END AS head,
         s.grand_total, coalesce(agg.asum, 0) AS asum, coalesce(agg.tsum, 0) AS tsum,
         CASE WHEN s.is_return = 0 AND coalesce(agg.cash, 0) > 0 AND s.change_amount IS NOT NULL AND s.change_amount <> 0
              THEN greatest(coalesce(agg.cash, 0) - s.change_amount, 0) ELSE coalesce(agg.cash, 0) END AS net,
         CASE WHEN s.is_return = 1 AND s.grand_total > 0 THEN -1 ELSE 1 END AS sgn
  FROM s LEFT JOIN agg ON agg.p = s.p AND agg.d = s.d AND agg.inv = s.name
),
bal AS (SELECT *, grand_total - asum - net - tsum AS balance FROM bal0),
oa AS (
  SELECT DISTINCT br.p, r.entry_date AS d, r.entry, o.name AS ord, r.allocated_amount AS amt, r.entry_mode AS mode, o.customer
  FROM eref r JOIN sales_order o ON o.name = r.reference_name JOIN br ON o.set_warehouse = br.wh
  WHERE r.reference_doctype = 'Sales Order' AND r.entry_type = 'Receive'
    AND r.entry_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY p, d, entry ORDER BY ord DESC, amt DESC) AS rn FROM oa) WHERE rn = 1
),
lines AS (
  SELECT b.p, b.d, b.head || ' - Sales Advance - ' || coalesce(r.entry_mode, 'None') AS label, r.allocated_amount * b.sgn AS amt
  FROM refs r JOIN bal b ON b.p = r.p AND b.d = r.d AND b.inv = r.inv WHERE r.is_adv
  UNION ALL
  SELECT p, d, head || ' - Cash', net * sgn FROM bal WHERE net > 0
  UNION ALL
  SELECT b.p, b.d, b.head || ' - ' || coalesce(k.mode, 'None'), k.amt * b.sgn
  FROM buckets k JOIN bal b ON b.p = k.p AND b.d = k.d AND b.inv = k.inv WHERE k.kind = 'tender' AND k.amt > 0
  UNION ALL
  SELECT p, d, head || ' - Credit Sale', balance * sgn FROM bal WHERE balance > 0
  UNION ALL
  SELECT p, d,
         CASE WHEN customer IN ('HUNGER STATION', 'KETA', 'JAHEZ', 'TO YOU') THEN 'Online Sales'
              WHEN customer = 'Walk-in Customer' THEN 'Counter Sales' ELSE 'Home Sales' END
           || ' - Sales Advance - ' || coalesce(mode, 'None'),
         amt
  FROM one
  WHERE NOT EXISTS (SELECT 1 FROM refs WHERE refs.is_adv AND refs.p = one.p AND refs.d = one.d AND refs.entry = one.entry)
),
groups AS (SELECT p, d, label, sum(amt) AS amount FROM lines GROUP BY p, d, label)
"""

ALLOCATION_BY_BRANCH_DAY_SQL = _ALLOCATION_BY_DAY + r"""
SELECT p AS pos_profile, d AS business_date, label AS group_label, CAST(amount AS DECIMAL(18,2)) AS amount FROM groups
"""
DAILY_CLOSING_SUMMARY_SQL = _ALLOCATION_BY_DAY + r""",
ga AS (SELECT p, d, label, amount, string_split(label, ' - ') AS parts FROM groups),
g2 AS (
  SELECT p, d, amount, parts[1] AS gch,
         array_to_string(list_slice(parts, CASE WHEN len(parts) >= 2 AND parts[2] = 'Return' THEN 3 ELSE 2 END, len(parts)), ' - ') AS tail
  FROM ga
),
fig AS (
  SELECT p, d,
         sum(amount) FILTER (WHERE gch IN ('Counter Sales', 'Home Sales') AND tail LIKE '%Cash%') AS cash,
         sum(amount) FILTER (WHERE gch IN ('Counter Sales', 'Home Sales') AND tail NOT LIKE '%Cash%'
                             AND tail NOT LIKE '%Sales Advance%' AND tail <> 'Credit Sale') AS card,
         sum(amount) AS total
  FROM g2 GROUP BY p, d
),
grid AS (SELECT br.p, days.d FROM br, days WHERE br.disabled = 0),
out AS (
  SELECT grid.p, grid.d, CAST(coalesce(fig.cash, 0) AS DECIMAL(18,2)) AS cash, CAST(coalesce(fig.card, 0) AS DECIMAL(18,2)) AS card,
         CAST(coalesce(fig.total, 0) AS DECIMAL(18,2)) AS total
  FROM grid LEFT JOIN fig ON fig.p = grid.p AND fig.d = grid.d
)
SELECT p AS pos_profile, d AS business_date, cash AS total_cash, card AS total_card,
       CAST(total - """ + _VAT + r""" AS DECIMAL(18,2)) AS total_wo_vat, """ + _VAT + r""" AS total_vat, total
FROM out
"""

# -- accounts -------------------------------------------------------------------

# Till money per invoice and tender, less the change given on a sale's cash.
_TILL_MONEY = _BASE + r""",
cash_modes AS (SELECT DISTINCT name AS cm FROM mode_of_payment WHERE type = 'Cash'),
sub AS (SELECT *, grand_total * CASE WHEN is_return = 1 AND grand_total > 0 THEN -1 ELSE 1 END AS total,
               CASE WHEN is_return = 1 AND grand_total > 0 THEN -1 ELSE 1 END AS sgn FROM inv WHERE docstatus = 1),
tendered AS (
  SELECT s.name, CASE WHEN t.mode_of_payment IN (SELECT cm FROM cash_modes) THEN 'Cash' ELSE t.mode_of_payment END AS tender,
         s.is_return, s.chg, s.sgn, sum(t.amount) AS amt
  FROM till t JOIN sub s ON s.name = t.parent GROUP BY ALL
),
tm AS (
  SELECT name, tender, sgn * CASE WHEN is_return = 0 AND tender = 'Cash' AND amt > 0 THEN greatest(amt - chg, 0) ELSE amt END AS till
  FROM tendered
),
tmi AS (SELECT name, sum(till) AS till FROM tm GROUP BY name)
"""

MONEY_RECEIVED_BY_DAY_SQL = _TILL_MONEY + r""",
led AS (
  SELECT r.parent AS entry, i.pos_profile AS p FROM payment_reference r JOIN inv i ON i.name = r.reference_name WHERE r.reference_doctype = 'Sales Invoice'
  UNION
  SELECT r.parent, b.name FROM payment_reference r JOIN sales_order o ON o.name = r.reference_name
  JOIN pos_profile b ON b.warehouse = o.set_warehouse WHERE r.reference_doctype = 'Sales Order'
),
eb AS (SELECT entry, max(p) AS p FROM led WHERE p IS NOT NULL GROUP BY entry HAVING count(DISTINCT p) = 1),
moved AS (
  SELECT s.pos_profile, CAST(s.ts - INTERVAL 4 HOUR AS DATE) AS day, tm.tender, tm.till, 0 AS entries FROM tm JOIN sub s ON s.name = tm.name
  UNION ALL
  SELECT eb.p, e.posting_date, CASE WHEN e.mode_of_payment IN (SELECT cm FROM cash_modes) THEN 'Cash' ELSE e.mode_of_payment END, 0,
         CASE WHEN e.payment_type = 'Pay' THEN -e.paid_amount ELSE e.paid_amount END
  FROM payment_entry e LEFT JOIN eb ON eb.entry = e.name WHERE e.docstatus = 1 AND e.payment_type IN ('Receive', 'Pay')
)
SELECT pos_profile, day, tender, CAST(sum(till) AS DECIMAL(18,2)) AS till, CAST(sum(entries) AS DECIMAL(18,2)) AS entries,
       CAST(sum(till) + sum(entries) AS DECIMAL(18,2)) AS received
FROM moved WHERE day BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' GROUP BY ALL
"""
CUSTOMER_STATEMENT_SQL = _TILL_MONEY + r""",
docs AS (
  SELECT s.customer, s.posting_date AS date, 'Sales Invoice' AS doctype, s.name AS document, s.total AS charged, coalesce(tmi.till, 0) AS paid
  FROM sub s LEFT JOIN tmi ON tmi.name = s.name
  UNION ALL
  SELECT party, posting_date, 'Payment Entry', name, 0, CASE WHEN payment_type = 'Pay' THEN -paid_amount ELSE paid_amount END
  FROM payment_entry WHERE docstatus = 1 AND party_type = 'Customer' AND payment_type IN ('Receive', 'Pay')
)
SELECT customer, date, doctype, document, CAST(charged AS DECIMAL(18,2)) AS charged, CAST(paid AS DECIMAL(18,2)) AS paid,
       CAST(sum(charged - paid) OVER (PARTITION BY customer ORDER BY date, doctype = 'Payment Entry', document ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS balance
FROM docs
"""
OVERPAID_INVOICES_SQL = _TILL_MONEY + r""",
al AS (SELECT reference_name AS name, sum(allocated_amount) AS entries FROM eref WHERE reference_doctype = 'Sales Invoice' GROUP BY ALL),
sums AS (
  SELECT s.*, coalesce(tmi.till, 0) AS till, coalesce(al.entries, 0) AS entries, coalesce(tmi.till, 0) + coalesce(al.entries, 0) - s.total AS excess
  FROM sub s LEFT JOIN tmi ON tmi.name = s.name LEFT JOIN al ON al.name = s.name
)
SELECT name AS invoice, pos_profile, customer, posting_date, CAST(total AS DECIMAL(18,2)) AS total, CAST(till AS DECIMAL(18,2)) AS till,
       CAST(entries AS DECIMAL(18,2)) AS entries, CAST(excess AS DECIMAL(18,2)) AS excess
FROM sums WHERE (is_return = 0 AND excess > 0) OR (is_return = 1 AND excess < 0)
"""

# The gap of an invoice: its printed lines minus its signed total.
CLOSING_RECONCILIATION_SQL = _ALLOCATION_BY_DAY + r""",
printed AS (
  SELECT b.p, b.d, b.inv, b.grand_total * b.sgn AS value, s.is_return,
         b.sgn * (b.asum + CASE WHEN b.net > 0 THEN b.net ELSE 0 END + CASE WHEN b.balance > 0 THEN b.balance ELSE 0 END
                  + coalesce((SELECT sum(k.amt) FROM buckets k WHERE k.kind = 'tender' AND k.amt > 0 AND k.p = b.p AND k.d = b.d AND k.inv = b.inv), 0)) AS shown
  FROM bal b JOIN s ON s.p = b.p AND s.d = b.d AND s.name = b.inv
),
pi AS (
  SELECT p, d, sum(value) AS invoiced, sum(shown - value) FILTER (WHERE is_return <> 1) AS sg, sum(shown - value) FILTER (WHERE is_return = 1) AS rg
  FROM printed GROUP BY p, d
),
op AS (
  SELECT p, d, sum(amt) AS amt FROM one
  WHERE NOT EXISTS (SELECT 1 FROM refs WHERE refs.is_adv AND refs.p = one.p AND refs.d = one.d AND refs.entry = one.entry) GROUP BY p, d
),
gt AS (SELECT p, d, sum(amount) AS total FROM groups GROUP BY p, d)
SELECT br.p AS pos_profile, days.d AS business_date, CAST(coalesce(pi.invoiced, 0) AS DECIMAL(18,2)) AS invoiced,
       CAST(coalesce(pi.sg, 0) AS DECIMAL(18,2)) AS sales_gap, CAST(coalesce(pi.rg, 0) AS DECIMAL(18,2)) AS returns_gap,
       CAST(coalesce(op.amt, 0) AS DECIMAL(18,2)) AS open_advances, CAST(0 AS DECIMAL(18,2)) AS no_closing,
       CAST(coalesce(gt.total, 0) AS DECIMAL(18,2)) AS closing_total
FROM br CROSS JOIN days LEFT JOIN pi ON pi.p = br.p AND pi.d = days.d LEFT JOIN op ON op.p = br.p AND op.d = days.d
LEFT JOIN gt ON gt.p = br.p AND gt.d = days.d
WHERE br.disabled = 0
UNION ALL
SELECT inv.pos_profile, days.d, CAST(sum(v) AS DECIMAL(18,2)), 0, 0, 0, CAST(-sum(v) AS DECIMAL(18,2)), 0
FROM (SELECT *, grand_total * CASE WHEN is_return = 1 AND grand_total > 0 THEN -1 ELSE 1 END AS v FROM inv WHERE docstatus = 1) inv
JOIN days ON inv.ts BETWEEN days.d + INTERVAL 4 HOUR AND days.d + INTERVAL 28 HOUR
WHERE inv.pos_profile IS NULL OR inv.pos_profile NOT IN (SELECT p FROM br WHERE disabled = 0)
GROUP BY inv.pos_profile, days.d
"""

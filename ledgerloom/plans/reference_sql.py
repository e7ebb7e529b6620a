"""Plain SQL statements of what the jobs compute, for checking them.

Each constant is one self-contained DuckDB statement over the stored tables
(registered under their table names).  They state results row by row, with
no attention to scale; the Spark jobs compute the same rows in parallel.
Shared steps are written once below and composed into the statements.
"""

_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _rules(name: str, table: str) -> str:
    return f"""
{name} AS (
  SELECT TRY_CAST({_trim('mcc')} AS BIGINT) AS mcc,
         NULLIF(category, '') AS category,
         NULLIF(comment, '') AS comment,
         CASE lower({_trim("coalesce(handle_marker, '')")})
           WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS handle_marker
  FROM {table}
  WHERE regexp_full_match({_trim('mcc')}, '[0-9]+')
    AND TRY_CAST({_trim('mcc')} AS BIGINT) IS NOT NULL
    AND lower({_trim("coalesce(handle_marker, '')")}) IN ('true', 'false', '')
)"""


_RULES = _rules("rules", "mcc_rules")


def _staging(lang: str, raw: str = "raw_transactions") -> str:
    return f"""
dict AS (
  SELECT mcc, struct_extract("group", 'description') AS gd, shortDescription AS sd
  FROM mcc_codes WHERE lang = '{lang}'
),
staging AS (
  SELECT r.account_id, r.id AS trn_id, r.time AS trn_unix,
         make_timestamp((r.time + 7200) * 1000000) AS ts,
         r.description AS bank_description, r.originalMcc AS mcc,
         d.gd AS mcc_group_description, d.sd AS mcc_short_description,
         coalesce(h.category, 'Other') AS category,
         coalesce(h.comment, 'Other') AS comment,
         coalesce(h.handle_marker, TRUE) AS handle_marker,
         CAST(r.amount * 0.01 AS DECIMAL(19,2)) AS amount,
         CAST(r.cashbackAmount * 0.01 AS DECIMAL(19,2)) AS cashback_amount,
         CAST(r.balance * 0.01 AS DECIMAL(19,2)) AS rest_balance
  FROM {raw} r
  LEFT JOIN dict d ON CAST(r.originalMcc AS VARCHAR) = d.mcc
  LEFT JOIN rules h ON r.originalMcc = h.mcc
)"""


_EFFECTIVE = """
eff AS (
  SELECT account_id, trn_id, seq, category, coalesce(comment, '') AS comment, decided_at, versions
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, trn_id ORDER BY seq DESC) AS rn,
           count(*) OVER (PARTITION BY account_id, trn_id) AS versions
    FROM (SELECT DISTINCT * FROM review_decisions)
  ) WHERE rn = 1
)"""

_CURRENT = """
cur AS (
  SELECT s.account_id, s.trn_id, s.trn_unix, s.ts, s.bank_description, s.mcc,
         s.mcc_group_description, s.mcc_short_description,
         CASE WHEN e.trn_id IS NOT NULL THEN e.category ELSE s.category END AS category,
         CASE WHEN e.trn_id IS NOT NULL THEN e.comment ELSE s.comment END AS comment,
         CASE WHEN e.trn_id IS NOT NULL THEN FALSE ELSE s.handle_marker END AS handle_marker,
         s.amount, s.cashback_amount, s.rest_balance
  FROM staging s LEFT JOIN eff e ON s.account_id = e.account_id AND s.trn_id = e.trn_id
)"""

_LEDGER = """
ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY account_id, id
      ORDER BY CASE WHEN hold = FALSE THEN 0 WHEN hold = TRUE THEN 1 ELSE 2 END,
               time NULLS LAST, description NULLS LAST, mcc NULLS LAST, originalMcc NULLS LAST,
               amount NULLS LAST, operationAmount NULLS LAST, currencyCode NULLS LAST,
               commissionRate NULLS LAST, cashbackAmount NULLS LAST, balance NULLS LAST,
               comment NULLS LAST, receiptId NULLS LAST, counterName NULLS LAST) AS rn
    FROM raw_transactions)
  WHERE rn = 1
)"""

_MERCHANT = r"""lower(regexp_replace(regexp_replace(description, '\s+', ' ', 'g'), '^ | $', '', 'g'))"""

CATEGORISED_STAGING_SQL = f"WITH {_RULES}, {_staging('en')} SELECT * FROM staging"

CATEGORISED_STAGING_UK_SQL = f"WITH {_RULES}, {_staging('uk')} SELECT * FROM staging"

CURRENT_STAGING_SQL = f"WITH {_RULES}, {_staging('en')}, {_EFFECTIVE}, {_CURRENT} SELECT * FROM cur"

_CUR = f"WITH {_RULES}, {_staging('en')}, {_EFFECTIVE}, {_CURRENT}"

NEXT_FOR_REVIEW_SQL = f"""{_CUR}
SELECT trn_id, strftime(ts, '%Y-%m-%d %H:%M') AS dt, amount, bank_description,
       mcc_group_description, mcc_short_description
FROM cur WHERE handle_marker = TRUE
ORDER BY trn_unix NULLS LAST, trn_id, account_id, mcc_group_description NULLS LAST,
         mcc_short_description NULLS LAST
LIMIT 1"""

QUEUE_HEADS_SQL = f"""{_CUR}
SELECT account_id, trn_id, strftime(ts, '%Y-%m-%d %H:%M') AS dt, amount, bank_description,
       mcc_group_description, mcc_short_description
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY trn_unix NULLS LAST, trn_id,
        mcc_group_description NULLS LAST, mcc_short_description NULLS LAST) AS rn
      FROM cur WHERE handle_marker = TRUE)
WHERE rn = 1"""

QUEUE_POSITIONS_SQL = f"""{_CUR}
SELECT account_id, trn_id, trn_unix,
       row_number() OVER (PARTITION BY account_id ORDER BY trn_unix NULLS LAST, trn_id,
         mcc_group_description NULLS LAST, mcc_short_description NULLS LAST) AS position
FROM cur WHERE handle_marker = TRUE"""

CATEGORY_RANKING_SQL = f"""{_CUR}
SELECT category, count(*) AS uses,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category NULLS LAST) AS INTEGER) AS position
FROM cur GROUP BY category"""

REVIEW_BACKLOG_SQL = f"""{_CUR}
SELECT account_id,
       count(*) FILTER (WHERE handle_marker = TRUE) AS pending,
       min(ts) FILTER (WHERE handle_marker = TRUE) AS oldest_ts,
       max(ts) FILTER (WHERE handle_marker = TRUE) AS newest_ts,
       CAST(sum(amount) FILTER (WHERE handle_marker = TRUE) AS DECIMAL(29,2)) AS pending_amount,
       CAST(count(*) FILTER (WHERE handle_marker = TRUE) AS DOUBLE) / count(*) AS share
FROM cur GROUP BY account_id
HAVING count(*) FILTER (WHERE handle_marker = TRUE) > 0"""

DECISIONS_IN_FORCE_SQL = f"WITH {_EFFECTIVE} SELECT * FROM eff"

DECISION_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT account_id, trn_id, seq, category FROM review_decisions),
p AS (
  SELECT account_id, trn_id, count(DISTINCT seq) AS versions,
         arg_min(category, seq) AS first_category, arg_max(category, seq) AS final_category
  FROM d GROUP BY account_id, trn_id)
SELECT account_id, trn_id, versions, first_category, final_category,
       lower(trim(first_category)) <> lower(trim(final_category)) AS changed
FROM p WHERE versions >= 2"""

ORPHAN_DECISIONS_SQL = """
SELECT DISTINCT d.account_id, d.trn_id, d.seq, d.category, d.decided_at,
       CASE WHEN d.trn_id IN (SELECT id FROM raw_transactions) THEN 'other account'
            ELSE 'unknown transaction' END AS reason
FROM review_decisions d
WHERE NOT EXISTS (SELECT 1 FROM raw_transactions r
                  WHERE r.account_id = d.account_id AND r.id = d.trn_id)"""

LABEL_CANONICAL_SQL = f"""
WITH labels AS (SELECT category AS label, count(*) AS uses FROM review_decisions GROUP BY category),
keyed AS (SELECT label, uses, lower({_trim('label')}) AS k, {_trim('label')} AS t FROM labels),
spellings AS (SELECT k, t, sum(uses) AS n FROM keyed GROUP BY k, t),
canon AS (SELECT k, t AS canonical FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, t) AS rn FROM spellings) WHERE rn = 1)
SELECT label, canonical, uses FROM keyed JOIN canon USING (k)"""

LEDGER_SQL = f"WITH {_LEDGER} SELECT * FROM ledger"

DUPLICATE_PAIRS_SQL = """
SELECT account_id, id, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_transactions r2
                              WHERE r2.account_id = r.account_id AND r2.id = r.id)) AS versions,
       coalesce(bool_or(hold = TRUE) AND bool_or(hold = FALSE), FALSE) AS settled
FROM raw_transactions r GROUP BY account_id, id HAVING count(*) >= 2"""

BALANCE_GAPS_SQL = f"""WITH {_LEDGER},
linked AS (
  SELECT account_id, id, time, amount, commissionRate, balance,
         lag(id) OVER w AS previous_id, lag(balance) OVER w AS prev_balance,
         row_number() OVER w AS rn
  FROM ledger WINDOW w AS (PARTITION BY account_id ORDER BY time, id))
SELECT account_id, id, time, previous_id,
       prev_balance + amount - coalesce(commissionRate, 0) AS expected, balance,
       balance - (prev_balance + amount - coalesce(commissionRate, 0)) AS gap
FROM linked
WHERE rn > 1 AND (balance IS NULL OR prev_balance + amount - coalesce(commissionRate, 0) IS NULL
                  OR balance <> prev_balance + amount - coalesce(commissionRate, 0))"""

MONTHLY_CATEGORY_SPEND_SQL = f"""{_CUR}, {_LEDGER},
cats AS (SELECT account_id, trn_id, min(category) AS category FROM cur GROUP BY account_id, trn_id)
SELECT l.account_id, strftime(make_timestamp((l.time + 7200) * 1000000), '%Y-%m') AS month,
       c.category,
       CAST(coalesce(sum(-l.amount) FILTER (WHERE l.amount < 0), 0) * 0.01 AS DECIMAL(29,2)) AS spend,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.amount > 0), 0) * 0.01 AS DECIMAL(29,2)) AS income,
       count(*) AS transactions
FROM ledger l LEFT JOIN cats c ON l.account_id = c.account_id AND l.id = c.trn_id
GROUP BY ALL"""

MONTHLY_STATEMENT_SQL = f"""WITH {_LEDGER}
SELECT account_id, strftime(make_timestamp((time + 7200) * 1000000), '%Y-%m') AS month,
       count(*) AS transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) * 0.01 AS DECIMAL(29,2)) AS income,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) * 0.01 AS DECIMAL(29,2)) AS spend,
       CAST(coalesce(sum(cashbackAmount), 0) * 0.01 AS DECIMAL(29,2)) AS cashback,
       CAST(coalesce(sum(commissionRate), 0) * 0.01 AS DECIMAL(29,2)) AS fees,
       CAST(arg_max(balance, (time, id)) * 0.01 AS DECIMAL(19,2)) AS closing_balance
FROM ledger GROUP BY ALL"""

TOP_MERCHANTS_SQL = f"""WITH {_LEDGER},
m AS (SELECT account_id, {_MERCHANT} AS merchant, amount FROM ledger
      WHERE amount < 0 AND description IS NOT NULL),
per AS (SELECT account_id, merchant, CAST(-sum(amount) * 0.01 AS DECIMAL(29,2)) AS spend,
               count(*) AS transactions
        FROM m WHERE merchant <> '' GROUP BY ALL)
SELECT account_id, CAST(rank AS INTEGER) AS rank, merchant, spend, transactions FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY spend DESC, merchant) AS rank FROM per)
WHERE rank <= 5"""

MERCHANT_SPELLINGS_SQL = f"""
WITH m AS (SELECT account_id, description, {_MERCHANT} AS merchant
           FROM raw_transactions WHERE description IS NOT NULL),
s AS (SELECT merchant, description, count(*) AS n FROM m WHERE merchant <> '' GROUP BY ALL),
top AS (SELECT merchant, description AS most_common FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant ORDER BY n DESC, description) AS rn FROM s)
  WHERE rn = 1)
SELECT s.merchant, count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows,
       (SELECT count(DISTINCT account_id) FROM m WHERE m.merchant = s.merchant) AS accounts,
       any_value(top.most_common) AS most_common
FROM s JOIN top USING (merchant) GROUP BY s.merchant HAVING count(*) >= 2"""

ROLLING_SPEND_SQL = f"""WITH {_LEDGER},
d AS (SELECT account_id, CAST(make_timestamp((time + 7200) * 1000000) AS DATE) AS day,
             sum(-amount) AS minor FROM ledger WHERE amount < 0 GROUP BY ALL)
SELECT a.account_id, a.day, CAST(a.minor * 0.01 AS DECIMAL(29,2)) AS day_spend,
       CAST((SELECT sum(b.minor) FROM d b WHERE b.account_id = a.account_id
             AND b.day BETWEEN a.day - 29 AND a.day) * 0.01 AS DECIMAL(29,2)) AS spend_30d
FROM d a"""

CURRENCY_MONTHS_SQL = f"""WITH {_LEDGER},
g AS (SELECT currencyCode, strftime(make_timestamp((time + 7200) * 1000000), '%Y-%m') AS month,
             count(*) AS transactions,
             CAST(coalesce(sum(amount), 0) * 0.01 AS DECIMAL(29,2)) AS amount,
             CAST(coalesce(sum(operationAmount), 0) * 0.01 AS DECIMAL(29,2)) AS operation_amount
      FROM ledger GROUP BY ALL)
SELECT *, CASE WHEN operation_amount <> 0
               THEN CAST(amount AS DOUBLE) / CAST(operation_amount AS DOUBLE) END AS rate
FROM g"""

LARGE_AMOUNTS_SQL = f"""WITH {_LEDGER}
SELECT account_id, id, make_timestamp((time + 7200) * 1000000) AS ts, description,
       CAST(amount * 0.01 AS DECIMAL(19,2)) AS amount,
       CASE WHEN amount > 0 THEN 'in' WHEN amount < 0 THEN 'out' END AS direction
FROM ledger WHERE abs(amount) >= 1000000"""

STALE_HOLDS_SQL = """
SELECT account_id, id, max(time) AS time, CAST(min(amount) * 0.01 AS DECIMAL(19,2)) AS amount,
       1735689600 - max(time) AS held_for
FROM raw_transactions GROUP BY account_id, id
HAVING bool_and(coalesce(hold = TRUE, FALSE)) AND max(time) < 1735689600 - 604800"""

MONTHLY_CHARGES_SQL = f"""WITH {_LEDGER},
m AS (SELECT account_id, {_MERCHANT} AS merchant, amount, time, id FROM ledger
      WHERE amount < 0 AND description IS NOT NULL),
g AS (SELECT *, time - lag(time) OVER (PARTITION BY account_id, merchant, amount ORDER BY time, id) AS gap
      FROM m WHERE merchant <> '')
SELECT account_id, merchant, CAST(amount * 0.01 AS DECIMAL(19,2)) AS amount, count(*) AS occurrences,
       min(time) AS first_time, max(time) AS last_time
FROM g GROUP BY account_id, merchant, amount
HAVING count(*) >= 3 AND min(gap) >= 2160000 AND max(gap) <= 3024000"""

ACCOUNT_OVERVIEW_SQL = f"""{_CUR}, {_LEDGER},
v AS (SELECT account_id, count(DISTINCT id) AS transactions, min(time) AS first_time,
             max(time) AS last_time FROM raw_transactions GROUP BY account_id),
p AS (SELECT account_id, count(DISTINCT trn_id) AS pending FROM cur WHERE handle_marker = TRUE
      GROUP BY account_id),
dd AS (SELECT d.account_id, count(DISTINCT d.trn_id) AS decided FROM review_decisions d
       WHERE EXISTS (SELECT 1 FROM raw_transactions r WHERE r.account_id = d.account_id AND r.id = d.trn_id)
       GROUP BY d.account_id),
mo AS (SELECT account_id,
              CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) * 0.01 AS DECIMAL(29,2)) AS income,
              CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) * 0.01 AS DECIMAL(29,2)) AS spend
       FROM ledger GROUP BY account_id)
SELECT v.account_id, v.transactions, v.first_time, v.last_time, coalesce(p.pending, 0) AS pending,
       coalesce(dd.decided, 0) AS decided, mo.income, mo.spend
FROM v LEFT JOIN p USING (account_id) LEFT JOIN dd USING (account_id) LEFT JOIN mo USING (account_id)"""

BILINGUAL_CODES_SQL = """
WITH e AS (SELECT mcc, lang, shortDescription AS s, struct_extract("group", 'description') AS g
           FROM mcc_codes WHERE lang IN ('en', 'uk')),
pick AS (SELECT mcc, lang, s, g, n FROM (
  SELECT *, row_number() OVER (PARTITION BY mcc, lang ORDER BY s, g NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY mcc, lang) AS n FROM e) WHERE rn = 1),
codes AS (SELECT DISTINCT mcc FROM e)
SELECT c.mcc, en.s AS en_short, en.g AS en_group, coalesce(en.n, 0) AS en_entries,
       uk.s AS uk_short, uk.g AS uk_group, coalesce(uk.n, 0) AS uk_entries
FROM codes c LEFT JOIN pick en ON en.mcc = c.mcc AND en.lang = 'en'
LEFT JOIN pick uk ON uk.mcc = c.mcc AND uk.lang = 'uk'"""

DICTIONARY_PROBLEMS_SQL = """
WITH p AS (
  SELECT lang, mcc, count(*) AS rows,
         bool_or("group" IS NULL OR struct_extract("group", 'description') IS NULL) AS no_group,
         bool_or(fullDescription IS NULL) AS no_full
  FROM mcc_codes GROUP BY lang, mcc),
l AS (
  SELECT lang, mcc, rows, concat_ws(',',
    CASE WHEN rows >= 2 THEN 'repeated' END,
    CASE WHEN NOT regexp_full_match(mcc, '[0-9]{4}') THEN 'bad key' END,
    CASE WHEN regexp_full_match(mcc, '0[0-9]{3}') THEN 'padded' END,
    CASE WHEN no_group THEN 'no group' END,
    CASE WHEN no_full THEN 'no full description' END) AS problem
  FROM p)
SELECT * FROM l WHERE problem <> ''"""

UNMATCHED_CODES_SQL = f"""WITH {_RULES}, {_staging('en')},
c AS (SELECT originalMcc, count(*) AS transactions, count(DISTINCT account_id) AS accounts
      FROM raw_transactions GROUP BY originalMcc),
s AS (SELECT mcc, avg(CASE WHEN handle_marker THEN 1.0 ELSE 0.0 END) AS share
      FROM staging GROUP BY mcc),
x AS (
  SELECT c.originalMcc, c.transactions, c.accounts,
         EXISTS (SELECT 1 FROM mcc_codes d WHERE d.lang = 'en'
                 AND d.mcc = CAST(c.originalMcc AS VARCHAR)) AS in_dictionary,
         (SELECT count(*) FROM rules r WHERE r.mcc = c.originalMcc) AS rules,
         CAST(s.share AS DOUBLE) AS pending_share
  FROM c LEFT JOIN s ON c.originalMcc IS NOT DISTINCT FROM s.mcc)
SELECT * FROM x WHERE NOT in_dictionary OR rules = 0"""

GROUP_MONTH_SPEND_SQL = f"""WITH {_LEDGER},
g AS (SELECT mcc, min(struct_extract("group", 'description')) AS grp FROM mcc_codes
      WHERE lang = 'en' GROUP BY mcc)
SELECT strftime(make_timestamp((l.time + 7200) * 1000000), '%Y-%m') AS month, g.grp AS "group",
       CAST(sum(-l.amount) * 0.01 AS DECIMAL(29,2)) AS spend, count(*) AS transactions,
       count(DISTINCT l.account_id) AS accounts
FROM ledger l LEFT JOIN g ON CAST(l.originalMcc AS VARCHAR) = g.mcc
WHERE l.amount < 0 GROUP BY ALL"""

_CURSORS = """
cursors AS (
  SELECT account_id, cursor, set_at, updates FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY set_at DESC, cursor DESC) AS rn,
           count(*) OVER (PARTITION BY account_id) AS updates
    FROM (SELECT DISTINCT account_id, cursor, set_at FROM ingest_cursors))
  WHERE rn = 1)"""

CURSORS_IN_FORCE_SQL = f"WITH {_CURSORS} SELECT * FROM cursors"

START_CURSORS_SQL = f"""WITH {_CURSORS}
SELECT account_id, cursor, CASE WHEN cursor > 0 THEN cursor ELSE 1733011200 END AS start
FROM cursors"""

_ACCOUNT_CURSORS = f"""{_CURSORS},
accounts AS (SELECT account_id FROM ingest_cursors UNION SELECT account_id FROM raw_transactions),
acur AS (SELECT a.account_id, coalesce(c.cursor, 0) AS cursor
         FROM accounts a LEFT JOIN cursors c USING (account_id))"""

REQUEST_RANGES_SQL = f"""WITH {_ACCOUNT_CURSORS},
s AS (SELECT account_id, CASE WHEN cursor > 0 THEN cursor ELSE 1733011200 END AS start FROM acur)
SELECT account_id, range_from, range_from + 2592000 AS range_to
FROM s, (SELECT unnest(range(s.start, 1735689600, 2592000)) AS range_from)
WHERE s.start < 1735689600"""

CURSOR_LAG_SQL = f"""WITH {_ACCOUNT_CURSORS}
SELECT a.account_id, a.cursor, m.last_loaded,
       CASE WHEN a.cursor = 0 THEN 'never' WHEN m.last_loaded >= a.cursor THEN 'behind' ELSE 'ok' END
         AS state,
       CASE WHEN a.cursor <> 0 THEN 1735689600 - a.cursor END AS age
FROM acur a LEFT JOIN (SELECT account_id, max(time) AS last_loaded FROM raw_transactions
                       GROUP BY account_id) m USING (account_id)"""

FLAT_DICTIONARY_SQL = """
SELECT lang, mcc, struct_extract("group", 'type') AS group_type,
       struct_extract("group", 'description') AS group_description,
       shortDescription AS short_description, fullDescription AS full_description
FROM mcc_codes"""

TYPED_RULES_SQL = f"""
SELECT mcc AS raw_mcc,
       CASE WHEN regexp_full_match({_trim('mcc')}, '[0-9]+') THEN TRY_CAST({_trim('mcc')} AS BIGINT) END
         AS mcc,
       NULLIF(category, '') AS category, NULLIF(comment, '') AS comment,
       CASE lower({_trim("coalesce(handle_marker, '')")}) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE
       END AS handle_marker,
       (regexp_full_match({_trim('mcc')}, '[0-9]+') AND TRY_CAST({_trim('mcc')} AS BIGINT) IS NOT NULL
        AND lower({_trim("coalesce(handle_marker, '')")}) IN ('true', 'false', '')) AS valid
FROM mcc_rules"""

DIMENSION_COUNTS_SQL = f"""WITH {_RULES}
SELECT 'mcc_en' AS table_name, count(*) AS rows FROM mcc_codes WHERE lang = 'en'
UNION ALL SELECT 'mcc_ua', count(*) FROM mcc_codes WHERE lang = 'uk'
UNION ALL SELECT 'mcc_handling', count(*) FROM rules"""

_ITEM_TYPE = ('{"id":"VARCHAR","time":"BIGINT","description":"VARCHAR","mcc":"BIGINT",'
              '"originalMcc":"BIGINT","hold":"BOOLEAN","amount":"BIGINT","operationAmount":"BIGINT",'
              '"currencyCode":"INTEGER","commissionRate":"BIGINT","cashbackAmount":"BIGINT",'
              '"balance":"BIGINT","comment":"VARCHAR","receiptId":"VARCHAR","counterName":"VARCHAR",'
              '"counterIban":"VARCHAR"}')

_ITEM_FIELDS = ("id, time, description, mcc, originalMcc, hold, amount, operationAmount, currencyCode, "
                "commissionRate, cashbackAmount, balance, comment, receiptId, counterName, counterIban")

_ITEMS = f"""
valid AS (SELECT * FROM statement_pages
          WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE FALSE END),
lists AS (SELECT page_id, account_id, fetched_at,
                 json_transform(body, '[{_ITEM_TYPE}]') AS items FROM valid),
items AS (SELECT page_id, account_id, fetched_at, unnest(items) AS item,
                 generate_subscripts(items, 1) AS pos FROM lists),
flat AS (SELECT page_id, account_id, fetched_at, pos, item.* FROM items)"""

PAGE_ITEMS_SQL = f"WITH {_ITEMS} SELECT page_id, account_id, {_ITEM_FIELDS} FROM flat"

_COMBINED = f"""{_ITEMS},
combined AS (SELECT account_id, {_ITEM_FIELDS} FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, id
                               ORDER BY fetched_at DESC, page_id DESC, pos) AS rn FROM flat)
  WHERE rn = 1)"""

COMBINED_ITEMS_SQL = f"WITH {_COMBINED} SELECT * FROM combined"

LATE_ITEMS_SQL = f"""WITH {_COMBINED}, {_CURSORS},
j AS (SELECT c.account_id, c.id, c.time,
             CASE WHEN coalesce(k.cursor, 0) > 0 THEN k.cursor ELSE 1733011200 END AS cursor
      FROM combined c LEFT JOIN cursors k USING (account_id))
SELECT account_id, id, time, cursor, cursor - time AS lag FROM j
WHERE time IS NULL OR time < cursor"""

_NEW_ROWS = f"""{_COMBINED}, {_CURSORS},
new_rows AS (
  SELECT c.* FROM combined c LEFT JOIN cursors k USING (account_id)
  WHERE c.time >= CASE WHEN coalesce(k.cursor, 0) > 0 THEN k.cursor ELSE 1733011200 END
    AND NOT EXISTS (SELECT 1 FROM raw_transactions r WHERE r.account_id = c.account_id AND r.id = c.id))"""

NEW_RAW_ROWS_SQL = f"WITH {_NEW_ROWS} SELECT * FROM new_rows"

ADVANCED_CURSORS_SQL = f"""WITH {_NEW_ROWS},
g AS (SELECT account_id, max(time) + 1 AS nxt FROM new_rows GROUP BY account_id),
o AS (SELECT account_id, cursor FROM cursors)
SELECT account_id, coalesce(o.cursor, 0) AS old_cursor,
       greatest(coalesce(o.cursor, 0), coalesce(g.nxt, coalesce(o.cursor, 0))) AS cursor,
       greatest(coalesce(o.cursor, 0), coalesce(g.nxt, coalesce(o.cursor, 0))) <> coalesce(o.cursor, 0)
         AS changed
FROM o FULL JOIN g USING (account_id)"""

EVOLVED_RAW_SQL = f"""WITH {_NEW_ROWS}
SELECT *, CAST(NULL AS VARCHAR) AS counterIban FROM raw_transactions
UNION ALL SELECT * FROM new_rows"""

STAGED_NEW_ROWS_SQL = f"""WITH {_NEW_ROWS}, {_RULES}, {_staging('en', 'new_rows')}
SELECT DISTINCT * FROM staging"""

BAD_PAGES_SQL = """
WITH kinds AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS kind
               FROM statement_pages),
bad AS (SELECT *, CASE WHEN kind = 'OBJECT' THEN body END AS obj FROM kinds
        WHERE kind IS DISTINCT FROM 'ARRAY'),
good AS (SELECT fetch_id, range_from, page_no, max(fetched_at) AS latest FROM kinds
         WHERE kind = 'ARRAY' GROUP BY ALL)
SELECT b.page_id, b.account_id, b.fetch_id, b.range_from, b.page_no,
       CASE WHEN coalesce(json_exists(b.obj, '$.errorDescription'), FALSE) THEN 'error'
            ELSE 'unparseable' END AS reason,
       CASE WHEN coalesce(json_exists(b.obj, '$.errorDescription'), FALSE)
            THEN json_extract_string(b.obj, '$.errorDescription') END AS message,
       coalesce(g.latest > b.fetched_at, FALSE) AS retried
FROM bad b LEFT JOIN good g USING (fetch_id, range_from, page_no)"""

APPENDED_AFTER_MARKS_SQL = f"""WITH {_RULES}, {_staging('en')},
first_load AS (SELECT * FROM staging WHERE trn_unix < 1719792000),
marks AS (SELECT account_id, max(trn_unix) AS mark FROM first_load GROUP BY account_id)
SELECT s.* FROM staging s LEFT JOIN marks m USING (account_id)
WHERE m.mark IS NULL OR s.trn_unix > m.mark"""

MONTHLY_BACKFILL_SQL = f"""WITH {_RULES}, {_staging('en')}
SELECT strftime(make_timestamp(trn_unix * 1000000), '%Y-%m') AS month, count(*) AS appended
FROM staging GROUP BY 1"""

RULE_REWRITE_IMPACT_SQL = f"""WITH {_RULES},
new_rules AS (SELECT mcc, CASE WHEN category = 'Groceries' THEN 'Food' ELSE category END AS new_category,
                     CASE WHEN handle_marker = FALSE AND mcc < 1000 THEN TRUE ELSE handle_marker END
                       AS new_marker, category, handle_marker FROM rules),
dict AS (SELECT mcc FROM mcc_codes WHERE lang = 'en'),
pairs AS (
  SELECT r.originalMcc AS mcc, coalesce(h.category, 'Other') AS old_category,
         coalesce(h.new_category, 'Other') AS new_category,
         coalesce(h.handle_marker, TRUE) AS old_marker, coalesce(h.new_marker, TRUE) AS new_marker
  FROM raw_transactions r
  LEFT JOIN dict d ON CAST(r.originalMcc AS VARCHAR) = d.mcc
  LEFT JOIN new_rules h ON r.originalMcc = h.mcc)
SELECT mcc, old_category, new_category,
       count(*) FILTER (WHERE old_category <> new_category) AS transactions,
       count(*) FILTER (WHERE old_marker <> new_marker) AS flag_changes
FROM pairs WHERE old_category <> new_category OR old_marker <> new_marker
GROUP BY ALL"""

PENDING_NOTICES_SQL = f"""WITH {_RULES}, {_staging('en')},
w AS (SELECT s.*, strftime(ts, '%Y-%m-%d %H:%M') AS dt FROM staging s
      WHERE handle_marker = TRUE AND NOT EXISTS (
        SELECT 1 FROM review_decisions d WHERE d.account_id = s.account_id AND d.trn_id = s.trn_id))
SELECT account_id, trn_id, dt, amount, bank_description, mcc_group_description, mcc_short_description,
       dt || ' ' || CAST(amount AS VARCHAR) || ' ' || coalesce(bank_description, 'None') || ', '
         || coalesce(mcc_group_description, 'None') || ' (' || coalesce(mcc_short_description, 'None')
         || ')' AS notice
FROM w"""

DAILY_SPEND_SQL = f"""WITH {_LEDGER}
SELECT account_id, CAST(make_timestamp((time + 7200) * 1000000) AS DATE) AS day,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) * 0.01 AS DECIMAL(29,2)) AS spend,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) * 0.01 AS DECIMAL(29,2)) AS income,
       count(*) AS transactions
FROM ledger GROUP BY ALL"""

DISTINCT_STAGING_SQL = f"WITH {_RULES}, {_staging('en')} SELECT DISTINCT * FROM staging"

MONTHLY_EXPORT_SQL = f"""{_CUR}
SELECT *, strftime(ts, '%Y-%m') AS month FROM cur"""

REFETCH_LIST_SQL = f"""WITH f AS ({BAD_PAGES_SQL}),
open AS (SELECT f.*, p.range_to, p.fetched_at FROM f JOIN statement_pages p USING (page_id)
         WHERE NOT f.retried)
SELECT any_value(account_id) AS account_id, fetch_id, range_from,
       arg_max(range_to, (fetched_at, page_id)) AS range_to, page_no, count(*) AS failures,
       arg_max(reason, (fetched_at, page_id)) AS last_reason
FROM open GROUP BY fetch_id, range_from, page_no"""

REVIEW_THROUGHPUT_SQL = """
WITH d AS (SELECT DISTINCT ON (account_id, trn_id, seq) account_id, trn_id, seq, decided_at
           FROM review_decisions),
f AS (SELECT account_id, trn_id, min(seq) AS first_seq FROM d GROUP BY ALL),
r AS (SELECT DISTINCT account_id, id AS trn_id FROM raw_transactions)
SELECT strftime(d.decided_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS decisions,
       count(DISTINCT (d.account_id, d.trn_id)) AS transactions,
       count(*) FILTER (WHERE d.seq > f.first_seq) AS revisions,
       count(*) FILTER (WHERE r.trn_id IS NULL) AS orphans
FROM d JOIN f USING (account_id, trn_id)
LEFT JOIN r ON r.account_id = d.account_id AND r.trn_id = d.trn_id
GROUP BY 1"""

RULE_PROPOSALS_SQL = f"""{_CUR}, {_LEDGER},
canon AS ({LABEL_CANONICAL_SQL}),
votes AS (SELECT l.originalMcc, c.canonical AS category, count(*) AS n
          FROM ledger l JOIN eff e ON l.account_id = e.account_id AND l.id = e.trn_id
          JOIN canon c ON c.label = e.category
          WHERE l.originalMcc IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY originalMcc) AS decided,
                  row_number() OVER (PARTITION BY originalMcc ORDER BY n DESC, category) AS rn FROM votes)
SELECT originalMcc, category, n AS agreeing, CAST(decided AS BIGINT) AS decided,
       (SELECT count(*) FROM rules WHERE mcc = originalMcc) AS rules,
       (SELECT count(*) FROM (SELECT DISTINCT account_id, trn_id, mcc FROM cur WHERE handle_marker) p
        WHERE p.mcc = originalMcc) AS pending
FROM ranked WHERE rn = 1"""

RESTAGED_ROWS_SQL = f"""WITH {_rules('old_rules', 'mcc_rules')}, {_rules('rules', 'mcc_rules_next')},
changed AS (SELECT mcc FROM (SELECT * FROM old_rules EXCEPT ALL SELECT * FROM rules)
            UNION SELECT mcc FROM (SELECT * FROM rules EXCEPT ALL SELECT * FROM old_rules)),
{_staging('en')}, {_EFFECTIVE}, {_CURRENT}
SELECT * FROM cur WHERE mcc IN (SELECT mcc FROM changed)"""

LOADS_BY_ACCOUNT_SQL = f"""WITH {_NEW_ROWS}, {_RULES}, {_staging('en', 'new_rows')},
p AS (SELECT account_id, CASE WHEN min(epoch(fetched_at)) < 1735691400 THEN 1 ELSE 2 END AS run,
             count(*) AS pages,
             count(*) FILTER (CASE WHEN json_valid(body) THEN json_type(body) <> 'ARRAY' ELSE TRUE END)
               AS quarantined
      FROM statement_pages GROUP BY account_id),
a AS (SELECT account_id, count(*) AS appended, max(time) + 1 AS nxt FROM new_rows GROUP BY account_id),
s AS (SELECT account_id, count(*) AS staged FROM staging GROUP BY account_id),
r AS (SELECT run, account_id, pages, quarantined, coalesce(appended, 0) AS appended,
             coalesce(staged, 0) AS staged, greatest(coalesce(cursor, 0), coalesce(nxt, 0)) AS cursor
      FROM p LEFT JOIN a USING (account_id) LEFT JOIN s USING (account_id)
      LEFT JOIN cursors USING (account_id))
SELECT * FROM r UNION ALL SELECT 3, account_id, pages, quarantined, 0, 0, cursor FROM r"""

STAGING_OF_ITS_TIME_SQL = f"""WITH {_rules('old_rules', 'mcc_rules')}, {_rules('next_rules', 'mcc_rules_next')},
rules AS (SELECT *, FALSE AS later FROM old_rules UNION ALL SELECT *, TRUE FROM next_rules),
{_staging('en').replace('r.originalMcc = h.mcc', 'r.originalMcc = h.mcc AND h.later = (r.time >= 1719792000)')}
SELECT * FROM staging"""

_TRANSACTIONS = f"""WITH {_RULES}, {_staging('en')},
t AS (SELECT account_id, trn_id, min(trn_unix) AS since, bool_or(handle_marker) AS flagged
      FROM staging GROUP BY ALL)"""

REMINDERS_SQL = f"""{_TRANSACTIONS}
SELECT account_id, trn_id, since + 604800 AS due FROM t
WHERE flagged AND NOT EXISTS (
  SELECT 1 FROM review_decisions d WHERE d.account_id = t.account_id AND d.trn_id = t.trn_id
    AND epoch(d.decided_at) <= t.since + 604800)"""

DECISION_DELAYS_SQL = f"""{_TRANSACTIONS}
SELECT t.account_id, t.trn_id, CAST(floor(min(epoch(d.decided_at) - t.since)) AS BIGINT) AS delay
FROM t LEFT JOIN review_decisions d ON d.account_id = t.account_id AND d.trn_id = t.trn_id
  AND epoch(d.decided_at) BETWEEN t.since AND t.since + 2592000
GROUP BY ALL"""

CATEGORY_DAYS_SQL = f"""WITH {_RULES}, {_staging('en')},
k AS (SELECT account_id, trn_id, category, count(*) AS n FROM staging GROUP BY ALL),
start AS (SELECT category, sum(n) AS n FROM k GROUP BY ALL),
days AS (SELECT DISTINCT CAST(decided_at AS DATE) AS day FROM review_decisions),
held AS (SELECT day, account_id, trn_id, arg_max(category, seq) AS category
         FROM days JOIN review_decisions ON CAST(decided_at AS DATE) <= day GROUP BY ALL),
grid AS (SELECT day, category, 0 AS n FROM days,
                (SELECT category FROM start UNION SELECT category FROM review_decisions)),
counts AS (
  SELECT day, category, sum(n) AS uses FROM (
    SELECT * FROM grid
    UNION ALL SELECT day, category, n FROM days, start
    UNION ALL SELECT held.day, k.category, -k.n FROM held JOIN k USING (account_id, trn_id)
    UNION ALL SELECT held.day, held.category, k.n FROM held JOIN k USING (account_id, trn_id)) GROUP BY ALL),
steps AS (
  SELECT c.day, c.category, c.uses, coalesce(lag(c.uses) OVER (PARTITION BY c.category ORDER BY c.day), s.n, 0) AS was
  FROM counts c LEFT JOIN start s USING (category))
SELECT day, category, CAST(uses AS BIGINT) AS uses FROM steps WHERE uses <> was"""

ITEM_FIELDS_SQL = """WITH items AS (
  SELECT account_id, fetched_at, unnest(from_json(body, '["JSON"]')) AS item
  FROM statement_pages WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE FALSE END),
fields AS (
  SELECT account_id, fetched_at, item, unnest(json_keys(item)) AS field
  FROM items WHERE json_type(item) = 'OBJECT'),
typed AS (SELECT *, json_type(json_extract(item, '$."' || field || '"')) AS t FROM fields)
SELECT field, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                     WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS type,
       count(*) AS items, count(DISTINCT account_id) AS accounts, min(fetched_at) AS first_fetched_at,
       field IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'raw_transactions') AS in_raw
FROM typed GROUP BY ALL"""

STAGING_PROGRESS_SQL = f"""WITH {_RULES}, {_staging('en')}
SELECT max(trn_unix) AS staged_until, count(*) AS rows FROM staging"""
